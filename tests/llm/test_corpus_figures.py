"""Phrases, filter interactions and languages of documents against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from geoheat.llm import collocations, filter_audit, language
from tests.llm.helpers import SCHEMA, documents, prose


def expected_phrases(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(small)):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        ranked = []
        for p, a in phrases.items():
            if 100 * inside[p] < 80 * a:
                score, cut = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_phrases_equal_a_full_count(spark, monkeypatch):
    draw = random.Random(5)
    words = ["The", "new", "york", "times", "\x01x", "of", "été", "a\x00b", "of"]
    texts = [(lang, "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(150))) for lang in ["en", "fr", None] for _ in range(6)]
    texts += [("en", None), ("en", ""), ("en", " \t. "), ("de", "kein"), texts[0], texts[0]]
    docs = spark.createDataFrame([(1, t, lang, "x", None, None) for lang, t in texts], SCHEMA)
    monkeypatch.setattr(collocations, "_CHUNK", 256)  # long texts are cut between pieces
    got = sorted(map(tuple, collocations.collocations(docs, top=40, least=4).collect()))
    want = expected_phrases(texts, 4, 40)
    assert len(want) > 60 and got == want
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_transducers_count_beginnings_and_compose():
    draw = random.Random(2)
    counted = sorted((tuple(draw.choices("abc", k=draw.randint(1, 4))), draw.randint(1, 9)) for _ in range(80))
    automaton = collocations.CountTransducer(counted)
    totals, exact = Counter(), Counter()
    for words, n in counted:
        exact[words] += n
        totals.update({words[:k]: n for k in range(1, len(words) + 1)})
    assert dict(automaton.beginnings()) == totals
    wanted = sorted({*list(exact)[::3], ("c", "x"), ("x",)})
    assert dict(automaton.compose(collocations.CountTransducer((w, 1) for w in wanted))) == {w: exact[w] for w in wanted if w in exact}


def test_audit_equals_running_every_order(spark):
    draw = random.Random(9)
    texts = [prose(i % 25, draw.choice([90, 120])) + draw.choice(["", " #", " THE WORDS" * 20, " same" * 60]) for i in range(120)]
    rows = [(i, t, draw.choice(["en", "fr", None]), "x", None, None) for i, t in enumerate(texts)]
    rows += [(200, None, "en", "x", None, None), (201, "", "en", "x", None, None), (5, texts[5], "en", "x", None, None)]
    labels = [(i, draw.randint(0, 1), draw.randint(0, 1)) for i in range(0, 150, 2)] + [(300, None, None), (None, 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    counts = filter_audit.failure_counts(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = sorted(map(tuple, filter_audit.filter_interactions(counts).collect()))

    smallest, marks = {}, {i: (q, t) for i, q, t in labels}
    for i, text, *_ in rows:
        smallest[text or ""] = min(smallest.get(text or "", i), i)
    failed = defaultdict(list)
    for i, text, lang, *_ in rows:
        text = text or ""
        words = text.split()
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": i > smallest[text],
        }
        failed[lang or ""].append((fails, *marks.get(i, (0, 0))))
    want, removed_over_all = [], Counter()
    for part, found in failed.items():
        for order in permutations("ABCDE"):
            left, gone = found, []
            for step, f in enumerate(order, 1):
                removed = [d for d in left if d[0][f]]
                redundant = sum(d[0][f] for d in gone)
                left, gone = [d for d in left if not d[0][f]], gone + removed
                alone = sum(d[0][f] and sum(d[0].values()) == 1 for d in found)
                want.append((part, "".join(order), step, len(left), len(removed), redundant, alone, sum(d[1] == 1 for d in removed), sum(d[2] == 1 for d in removed)))
                removed_over_all[part, f] += len(removed)
    assert got == sorted((*w, removed_over_all[w[0], w[1][w[2] - 1]]) for w in want)
    assert filter_audit.filter_interactions(counts.limit(0)).collect() == []


def test_languages_of_held_out_texts(spark):
    draw = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["que", "ção", "lha", "ndo"]}

    def text(lang, words):
        return " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 3))) for _ in range(words))

    learned = [(i, text(lang, 40), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    asked = [(100 + i, text(lang, 5), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    odd = [(900, None), (901, ""), (902, "12 ½ ² Ⅷ — !"), (None, "ein ungber"), (903, "ung " * 50_000), (903, "kalomi")]
    model = spark.createDataFrame([*learned, (950, "schein", None), (951, None, "zz")], "doc_id long, text string, lang string")
    got = language.predicted_languages(documents(spark, [(i, t) for i, t, _ in asked] + odd), model).collect()
    want = Counter([(i, lang) for i, _, lang in asked] + [(900, "und"), (901, "und"), (902, "und"), (None, "bb"), (903, "bb"), (903, "aa")])
    assert Counter((r.id, r.language) for r in got) == want
    assert all(0 <= r.score <= 1 for r in got)
    nothing = language.predicted_languages(documents(spark, {1: "ein"}), model.limit(0)).collect()
    assert [(r.language, r.score) for r in nothing] == [("und", pytest.approx(0))]
