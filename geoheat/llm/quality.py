"""Text quality by a small convolutional network over bytes, in numpy.

Every byte of a text has a learned embedding. Filters slide over the bytes, and
their strongest responses are taken per segment; a chunk is two neighbouring
segments, so chunks overlap by half and every window of the text lies in one.
The chunks' responses are pooled over the whole document (largest, mean and
smallest) and a hidden layer turns them into one probability.

The network is trained with Adam on a bounded sample of labelled documents and
then applied to all documents where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.labelled import fold, labelled_sample

#: Most labelled documents that the network is trained on.
MAX_EXAMPLES = 3072
#: Score from which a text counts as good.
THRESHOLD = 0.3
EMBED, WIDTH, STRIDE, FILTERS, HIDDEN, SEGMENT = 8, 8, 4, 16, 16, 256
EPOCHS, BATCH, RATE = 12, 64, 0.01
#: Segments that are convolved at a time, which bounds memory on long texts.
_BLOCK = 1024

Weights = dict[str, np.ndarray]


def segments(text: str | None) -> np.ndarray:
    """The UTF-8 bytes as rows of ``SEGMENT`` bytes, each followed by the bytes its last window needs; zeros fill the end."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    rows = max(1, -(-len(data) // SEGMENT))
    padded = np.zeros(rows * SEGMENT + WIDTH - STRIDE, dtype=np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, SEGMENT + WIDTH - STRIDE)[::SEGMENT]


def initial_weights(seed: int = 0) -> Weights:
    draw = np.random.default_rng(seed)
    shapes = {"embed": (256, EMBED), "filters": (WIDTH * EMBED, FILTERS), "hidden": (3 * FILTERS, HIDDEN), "out": (HIDDEN, 1)}
    weights = {k: draw.normal(0, 1 / np.sqrt(s[0] if k != "embed" else EMBED), s).astype(np.float32) for k, s in shapes.items()}
    return weights | {"filters_bias": np.zeros(FILTERS, np.float32), "hidden_bias": np.zeros(HIDDEN, np.float32), "out_bias": np.zeros(1, np.float32)}


def _windows(rows: np.ndarray, weights: Weights) -> np.ndarray:
    """Embedded windows, ``(segments, windows, WIDTH * EMBED)``."""
    embedded = weights["embed"][rows].reshape(len(rows), -1)
    return np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * EMBED, axis=1)[:, :: STRIDE * EMBED]


def _convolve(rows: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Strongest response of each filter per segment, and the window that gave it."""
    peaks, places = [], []
    for i in range(0, len(rows), _BLOCK):
        windows = _windows(rows[i : i + _BLOCK], weights)
        flat = np.ascontiguousarray(windows).reshape(-1, WIDTH * EMBED)
        response = (flat @ weights["filters"]).reshape(*windows.shape[:2], FILTERS)
        places.append(response.argmax(axis=1))
        peaks.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
    return np.maximum(np.concatenate(peaks) + weights["filters_bias"], 0), np.concatenate(places)


def _pool(peaks: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Pool each document's overlapping chunks; also the segments that the three pools took their values from."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    here = np.arange(len(peaks))
    # A segment's partner in its chunk is the next one; the last of a document pairs with the one before.
    partner = here + 1
    partner[ends - 1] = np.maximum(ends - 2, starts)
    source = np.where(peaks >= peaks[partner], here[:, None], partner[:, None])
    chunks = np.take_along_axis(peaks, source, axis=0)
    most, least = np.maximum.reduceat(chunks, starts), np.minimum.reduceat(chunks, starts)
    mean = np.add.reduceat(chunks, starts) / lengths[:, None]
    return np.concatenate([most, mean, least], axis=1), [source, chunks, most, least]


def _head(pooled: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
    return 1 / (1 + np.exp(-(hidden @ weights["out"] + weights["out_bias"])[:, 0])), hidden


def predict(texts: list[str | None], weights: Weights) -> np.ndarray:
    """The probability of label 1 for each text, whole texts always."""
    if not texts:
        return np.zeros(0)
    peaks, lengths, waiting = [], [], []
    for text in texts:
        waiting.append(segments(text))
        lengths.append(len(waiting[-1]))
        if sum(map(len, waiting)) >= _BLOCK:
            peaks.append(_convolve(np.concatenate(waiting), weights)[0])
            waiting = []
    if waiting:
        peaks.append(_convolve(np.concatenate(waiting), weights)[0])
    return _head(_pool(np.concatenate(peaks), np.array(lengths))[0], weights)[0].astype(np.float64)


def _gradients(rows: np.ndarray, lengths: np.ndarray, labels: np.ndarray, weights: Weights) -> Weights:
    """Gradients of the mean cross-entropy over one batch."""
    peaks, places = _convolve(rows, weights)
    pooled, (source, chunks, most, least) = _pool(peaks, lengths)
    score, hidden = _head(pooled, weights)
    error = ((score - labels) / len(labels)).astype(np.float32)[:, None]
    back = error @ weights["out"].T * (1 - hidden**2)
    grads = {"out": hidden.T @ error, "out_bias": error.sum(0), "hidden": pooled.T @ back, "hidden_bias": back.sum(0)}
    to_most, to_mean, to_least = np.split(back @ weights["hidden"].T, 3, axis=1)
    spread = lambda x: np.repeat(x, lengths, axis=0)
    # A pool's gradient is shared by the chunks that tie for its value.
    to_chunks = spread(to_mean / lengths[:, None])
    for value, grad in ((most, to_most), (least, to_least)):
        hit = chunks == spread(value)
        ties = np.add.reduceat(hit, np.cumsum(lengths) - lengths, dtype=np.float32)
        to_chunks = to_chunks + hit * spread(grad / ties)
    to_peaks = np.zeros_like(peaks)
    np.add.at(to_peaks, (source, np.arange(FILTERS)), to_chunks)
    to_peaks *= peaks > 0
    grads["filters_bias"] = to_peaks.sum(0)
    # Only the window that gave a segment's strongest response has a gradient.
    taken = rows[np.arange(len(rows))[:, None, None], places[:, :, None] * STRIDE + np.arange(WIDTH)]
    seen = weights["embed"][taken].reshape(len(rows), FILTERS, WIDTH * EMBED)
    grads["filters"] = np.einsum("sf,sfk->kf", to_peaks, seen)
    grads["embed"] = np.zeros_like(weights["embed"])
    np.add.at(grads["embed"], taken, (to_peaks[:, :, None] * weights["filters"].T).reshape(*taken.shape, EMBED))
    return grads


def train(texts: list[str | None], labels: list[int], seed: int = 0) -> Weights:
    """Fit the network; the same texts in the same order give the same weights."""
    weights, draw = initial_weights(seed), np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    rows, target, step = [segments(t) for t in texts], np.array(labels, dtype=np.float32), 0
    for epoch in range(EPOCHS):
        order = draw.permutation(len(rows))
        for i in range(0, len(order), BATCH):
            batch, step = order[i : i + BATCH], step + 1
            grads = _gradients(np.concatenate([rows[j] for j in batch]), np.array([len(rows[j]) for j in batch]), target[batch], weights)
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                rate = RATE * (1 - epoch / EPOCHS)
                weights[k] = (weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-7)).astype(np.float32)
    return weights


def quality_scores(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document with a network trained on the labelled ones.

    ``labels`` holds ``doc_id`` and 0/1 labels that may be learned from; at most
    ``MAX_EXAMPLES`` of them are used. Returns ``id, score``, one row per input
    row. Null texts are scored as empty ones. Without labels the untrained
    network scores near 0.5. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sample = rows.join(F.broadcast(labelled_sample(labels, label_col, MAX_EXAMPLES)), "id").dropDuplicates(["id"]).toArrow().sort_by("id")
    weights = train(sample["text"].to_pylist(), sample["label"].to_pylist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(predict(batch.column(1).to_pylist(), weights))], ["id", "score"])

    return rows.mapInArrow(run, "id bigint, score double")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    held_out = fold("doc_id", 5) == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scored = quality_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels)
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
