"""Archives and nearest neighbours on small built rows."""

from __future__ import annotations

import hashlib

import numpy as np

from geoheat.llm import neighbours, warc
from geoheat.sources.store import new_run_dir


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 2000)
    monkeypatch.setattr(warc, "FILE_BYTES", 900)
    shared = "<p>é shared</p>" * 20
    pages = [(i, f"http://example.com/{i}", shared if i % 3 == 0 else f"<p>{i}</p>" * (i % 40)) for i in range(60)]
    pages += [(100, None, None), (101, "http://example.com/a b\r\nX: y", "short"), (102, "u", "short"), (3, "u", shared), (None, "u", "x")]
    df = spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id bigint, url string, html string, digest string, shard int")
    folder = new_run_dir(spark, "warc-test")
    manifest = warc.write_archives(df, folder).collect()
    assert len(manifest) > 3 and sum(m.records for m in manifest) == len(pages) - 1
    got = sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(spark, folder).collect())
    want = []
    for i, _, html in pages:
        if i is not None:
            data = (html or "").encode()
            again = html == shared and i != 0
            want.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", 0 if again else None))
    assert got == sorted(want)
    second = new_run_dir(spark, "warc-test")
    assert [tuple(m) for m in warc.write_archives(df.repartition(5), second).orderBy("file").collect()] == sorted(map(tuple, manifest))


def test_empty_table_gives_an_empty_archive(spark):
    folder = new_run_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), folder)
    assert warc.read_archives(spark, folder).collect() == []


def test_neighbours_of_built_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 12)).astype(np.float32)
    vectors[300:400] = vectors[0]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [1.0, None] * 6), (904, [1.0]), (None, [1.0] * 12), rows[7]]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id bigint, embedding array<float>, cell int")
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.id)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 20):
        cosines = np.round(unit @ unit[q], 12)
        want = [int(i) for i in np.lexsort((np.arange(600), -cosines)) if i != q][:5]
        hits += len(set(want) & set(got[q]))
    assert set(got) == set(range(0, 600, 20)) and hits >= 0.9 * 5 * 30
    assert got[0] == [300, 301, 302, 303, 304]


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], "vec_id bigint, embedding array<double>")
    assert [(r.rank, r.id) for r in neighbours.nearest_neighbours(df, df.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).collect() == []
