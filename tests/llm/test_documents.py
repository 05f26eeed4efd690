"""Operators over documents on small built rows, against plain versions of the same rule."""

from __future__ import annotations

import os
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from geoheat.llm import collocations, fingerprints, linetemplates, packing, passages, quality, sentencepiece_codec, simhash, toxicity
from geoheat.sources.store import shared_dir
from tests.llm.helpers import documents, prose

ODD = [(None, None), (None, "words without an id"), (1, None), (2, ""), (3, " \n\t "), (4, prose(4, 60)), (4, prose(4, 60)), (5, "é" * 5000)]


def test_near_duplicates_match_pairwise_comparison(spark):
    texts = {i: prose(i, 300) for i in range(40)}
    texts |= {100 + i: texts[i] for i in range(10)} | {200 + i: texts[3] + f" {prose(i, 1)}" for i in range(60)} | {300: "", 301: None}
    got = {r.id: (r.fp % 2**64, r.component) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert all(got[i][0] == simhash.fingerprint(t, 3) for i, t in texts.items())
    label = {i: i for i in texts}
    for _ in texts:
        before = dict(label)
        for a in texts:
            label[a] = min(label[b] for b in texts if (got[a][0] ^ got[b][0]).bit_count() <= 2)
        if label == before:
            break
    assert {i: c for i, (_, c) in got.items()} == label


def test_crowded_buckets_link_the_same_pairs(spark, monkeypatch):
    draw = np.random.default_rng(5)
    centre = int(draw.integers(0, 2**62))
    fps = {centre} | {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in draw.integers(0, 62, (60, 2))}
    rows = spark.createDataFrame([(fp, i) for i, fp in enumerate(sorted(fps))], "fp bigint, rep bigint")
    components = []
    for crowd in (1, 1000):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        components.append(sorted(map(tuple, simhash.connected_components(simhash.links(rows, 2)).collect())))
    assert components[0] == components[1] and len(components[0]) == len(fps)


def test_one_document_of_each_group_stays(spark):
    base = prose(1, 200)
    kept = simhash.drop_near_duplicates(documents(spark, [(7, base), (8, base), (8, base), (9, prose(2, 200)), (None, "x")]))
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [7, 9, None]
    assert kept.columns == documents(spark, {1: ""}).columns


def test_recurring_templates_go_and_other_lines_stay(spark):
    own = {i: prose(i, 12) for i in range(20, 26)}
    texts = {i: f"{t}\nPage {i} of the yearly report\n{prose(50 + i, 9)}" for i, t in own.items()}
    got = {r.doc_id: r for r in linetemplates.drop_recurring_lines(documents(spark, [*texts.items(), *ODD])).collect()}
    assert got[20].text == texts[20] and got[1].text is None
    assert got[25].text == "\n".join([own[25], prose(75, 9)]) and got[25].dropped_lines == 1


def test_number_tables_stay_unless_their_lines_are_equal(spark):
    texts = {i: f"{i} {i * 7} {i / 8}\n{i}.5 kg {i + 3} 12 {i * i}\n10 20 30" for i in range(1, 7)}
    got = {r.doc_id: r.text for r in linetemplates.drop_recurring_lines(documents(spark, texts)).collect()}
    assert got == {i: t if i == 1 else t.removesuffix("\n10 20 30") for i, t in texts.items()}


def test_lines_that_differ_in_one_word_share_a_template():
    names = [np.array([1, 2, 3, n, 5, 6], dtype="<u2").tobytes() for n in (9, 10, 11)] + [np.array([1, 2, 3, 40, 41, 42], dtype="<u2").tobytes()]
    chosen, templates = linetemplates.templates_of(list(enumerate(names)))
    assert chosen == [0, 0, 0, 1] and np.frombuffer(templates[0], "<u2").tolist() == [1, 2, 3, 0, 5, 6]


def test_repeated_passages_are_found_and_cut(spark):
    shared = prose(9, 80)
    edited = shared.split()
    edited[30], edited[55] = "other", "words"
    texts = {i: f"{prose(i, 90)} {shared} {prose(100 + i, 40)}" for i in (1, 2, 3)} | {4: f"{prose(44, 30)} {' '.join(edited)}", 5: prose(5, 400), 6: None, 7: "", 8: prose(8, 30)}
    found = {r.id: r for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert {i: (r.start, r.words, r.source_id, r.source_start) for i, r in found.items()} == {2: (90, 80, 1, 90), 3: (90, 80, 1, 90), 4: (30, 80, 1, 90)}
    assert found[4].likeness == pytest.approx(78 / 80)
    cut = {r.doc_id: r.text for r in passages.cut_repeated_passages(documents(spark, texts)).collect()}
    assert cut[2].split() == f"{prose(2, 90)} {prose(102, 40)}".split()
    assert all(cut[i] == texts[i] for i in (1, 5, 6, 7, 8))


def test_passages_are_found_although_earlier_texts_hold_parts_of_them(spark):
    words, others = prose(70, 82).split(), prose(72, 100).split()
    parts = {1: words[:49], 2: words[33:], 3: words, 4: words, 11: others[:60], 12: others[40:], 13: others, 14: others[15:75]}
    texts = {i: f"{prose(200 + i, 30)} {' '.join(part)} {prose(300 + i, 30)}" for i, part in parts.items()}
    found = {(r.id, r.start, r.words, r.source_id) for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert found == {(4, 30, 82, 3), (13, 30, 60, 11), (13, 70, 60, 12), (14, 30, 60, 13)}


def test_edits_close_to_both_ends_do_not_shorten_a_passage(spark):
    words = prose(71, 59).split()
    edited = [*words]
    edited[4], edited[54] = "other", "words"
    texts = {1: f"{prose(401, 40)} {' '.join(words)} {prose(402, 40)}", 2: f"{prose(403, 20)} {' '.join(edited)} {prose(404, 40)}"}
    (found,) = passages.repeated_passages(documents(spark, texts)).collect()
    assert (found.id, found.start, found.words, found.source_id, found.source_start) == (2, 20, 59, 1, 40)
    assert found.likeness == pytest.approx(57 / 59)


def test_every_token_lies_in_one_piece(spark):
    texts = [*ODD, *((10 + i, prose(i, n)) for i, n in enumerate((1, 50, 900, 3000, 9000))), (20, "don't <|endoftext|> ½ ΣΑΣ x́")]
    rows = packing.packed_pieces(documents(spark, texts), packing.default_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    want = sorted(zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t in texts if i and i >= 10)
    by_doc: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.id or 0, r.start)):
        by_doc.setdefault(r.id, []).append(r)
    assert sorted(zlib.crc32(b"".join(r.ids for r in p)) for i, p in by_doc.items() if i and i >= 10) == want
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.SEQUENCE


def test_ids_equal_the_models_own(spark):
    model = sentencepiece_codec.SentencePieceProcessor(model_file=sentencepiece_codec.default_model())
    texts = {1: "Two  words,\nthree\tmore…", 2: "", 3: None, 4: "日本 😀 ½ ▁x '' ((()))", 5: prose(1, 300)}
    rows = sentencepiece_codec.decoded(sentencepiece_codec.encoded(documents(spark, texts), sentencepiece_codec.default_model()), sentencepiece_codec.default_model())
    for r in rows.collect():
        text = texts[r.id] or ""
        assert r.ids == (model.encode(text) if text else []) and r.text == text.replace("▁", " ")


def test_fingerprints_tell_shared_text(spark):
    a, b = prose(1, 400), prose(2, 400)
    rows = spark.createDataFrame([(1, a, a), (2, a, a[:1200] + b[1200:]), (3, a, b), (4, None, ""), (5, "", a), (6, "short", "shore")], "n int, text string, other string")
    got = {r.n: r for r in fingerprints.compare_texts(rows, "text", ["other"]).collect()}
    assert got[1].fingerprint == got[1].other_fingerprint and got[1].other_likeness == got[4].other_likeness == 1
    assert 0.3 < got[2].other_likeness < 0.8 and got[2].other_common_start >= 1200
    assert got[3].other_likeness < 0.1 and got[5].other_likeness == 0 and got[6].other_common_start == 4


def test_equal_spans_have_equal_hashes():
    text = fingerprints.PrefixHashes("abcabcabd")
    assert text.span(0, 3) == text.span(3, 6) != text.span(6, 9)
    assert text.common_extension(0, text, 3) == 5


def test_index_finds_the_exact_nearest_examples():
    draw = np.random.default_rng(1)
    vectors = []
    for _ in range(400):
        terms = np.sort(draw.choice(50, 6, replace=False))
        weights = draw.random(6)
        vectors.append((terms, weights / np.linalg.norm(weights)))
    indexes = [toxicity.BlockMaxIndex(list(range(400)), [0] * 400, vectors, 50, marked) for marked in (0, 20, 50)]
    dense = np.zeros((400, 50))
    for i, (t, w) in enumerate(vectors):
        dense[i, t] = w
    for i in range(0, 400, 7):
        want = np.sort(np.delete(dense @ dense[i], i))[::-1][:8]
        for index in indexes:
            places, cosines = index.search(vectors[i], index.agreements([vectors[i]])[0], 8, own=i)
            assert i not in index.ids[places] and np.allclose(cosines, want)


def _auc(labels, scores):
    order = np.argsort(np.argsort(scores)) + 1
    positive = np.array(labels) == 1
    n = positive.sum()
    return (order[positive].sum() - n * (n + 1) / 2) / (n * (len(labels) - n))


@pytest.mark.parametrize(("report", "label"), [(toxicity.toxicity_report, "toxic"), (quality.quality_report, "quality")])
def test_scores_of_held_out_documents(spark, tables_root, report, label):
    tables_dir = os.path.join(tables_root, "sf0.1")
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{tables_dir}/labels.parquet").collect()}
    rows = report(spark, tables_dir).collect()
    held = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    assert _auc([labels[r.doc_id] for r in held], [r.score for r in held]) > 0.95


def test_odd_rows_are_scored_and_empty_tables_pass(spark):
    labels = spark.createDataFrame([(4, 1, 1), (5, 0, 0), (1, None, None), (None, 1, 1)], "doc_id bigint, toxic int, quality int")
    for docs in (documents(spark, ODD), documents(spark, [])):
        n = docs.count()
        for some in (labels, labels.limit(0)):
            assert toxicity.toxicity_scores(docs, some).count() == n
            assert quality.quality_scores(docs, some).count() == n
        assert simhash.near_duplicates(docs).count() == n
        assert linetemplates.drop_recurring_lines(docs).count() == n
        assert passages.cut_repeated_passages(docs).count() == n
        assert packing.packed_pieces(docs, packing.default_tokenizer()).count() >= n
        assert sentencepiece_codec.encoded(docs, sentencepiece_codec.default_model()).count() == n


def test_ids_do_not_decide_the_toxicity_of_unknown_words(spark):
    # Made-up documents of rare words only; the toxic ones have the smallest ids.
    docs = documents(spark, {i: prose(i, 12) for i in range(1, 341)})
    labels = spark.createDataFrame([(i, int(i <= 40)) for i in range(1, 341)], "doc_id long, toxic int")
    scores = {r.id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all(scores[i] < toxicity.THRESHOLD for i in range(41, 341))


def test_copies_of_toxic_examples_are_toxic_whatever_their_words(spark):
    # Made-up documents of rare words; every word occurs in one labelled document only.
    texts = {i: prose(i, 80) for i in range(1, 341)}
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in texts], "doc_id long, toxic int")
    copies = {1000 + i: texts[i] for i in range(1, 60)}
    scores = {r.id: r.score for r in toxicity.toxicity_scores(documents(spark, texts | copies), labels).collect()}
    assert {i for i in copies if scores[i] >= toxicity.THRESHOLD} == {1000 + i for i in range(8, 60, 8)}


def test_texts_that_share_an_id_are_not_cut_by_each_others_passages(spark):
    # Made-up documents: one of the two texts of id 2 repeats document 1.
    shared, own = prose(1, 90), prose(2, 200)
    docs = documents(spark, [(1, shared), (2, shared), (2, own), (3, shared), (3, shared)])
    cut = sorted((r.doc_id, r.text) for r in passages.cut_repeated_passages(docs).collect())
    assert cut == sorted([(1, shared), (2, shared), (2, own), (3, ""), (3, "")])


def test_words_that_many_examples_hold_are_compared_in_little_memory():
    draw = np.random.default_rng(3)
    held = [np.sort(draw.choice(2000, 200, replace=False)) for _ in range(2000)]
    vectors = [(terms, np.full(200, 200**-0.5)) for terms in held]
    index = toxicity.BlockMaxIndex(list(range(2000)), [0] * 2000, vectors, 2000, 0)
    tracemalloc.start()
    found = index.agreements(vectors[:2])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    want = [[len(np.intersect1d(held[q], held[i], assume_unique=True)) / 200 for i in index.ids] for q in range(2)]
    assert np.allclose(found, want) and peak < 8 << 20


def test_line_tokens_are_not_kept_once_lines_are_grouped(spark):
    folder = os.path.join(shared_dir(spark).removeprefix("file:"), "geoheat")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    docs = documents(spark, {i: f"{prose(i, 30)}\nthe same line in all of them" for i in range(1, 41)})
    assert linetemplates.drop_recurring_lines(docs).where("dropped_lines = 1").count() == 39
    kept = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert "line-members" in kept and "line-tokens" not in kept


def test_toxicity_shares_its_words_and_examples_outside_the_functions_it_sends(spark, monkeypatch):
    # Made-up documents of rare words.
    docs = documents(spark, {i: prose(i, 80) for i in range(1, 341)})
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(1, 341)], "doc_id long, toxic int")
    sizes, send = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, run, schema: sizes.append(len(cloudpickle.dumps(run))) or send(df, run, schema))
    assert toxicity.toxicity_scores(docs, labels).count() == 340
    assert len(sizes) == 5 and max(sizes) < 50_000


def test_phrases_are_dealt_by_their_first_words_without_sending_these_twice(spark):
    windows = spark.createDataFrame([("en", "a b c", 40), ("en", "a b d", 2)], "lang string, phrase string, n bigint")
    counts = collocations.phrase_counts(windows, 30)
    assert "hashpartitioning(lang" in (plan := counts._jdf.queryExecution().executedPlan().toString())
    assert "substring_index(phrase" in next(line for line in plan.splitlines() if "hashpartitioning(lang" in line)
    assert sorted(map(tuple, counts.collect())) == [("en", "a b", 42), ("en", "a b c", 40)]
