"""Rows that the tests of the text operators share. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, id string, n int, component int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghiklmnoprstuvw", k=draw.randint(2, 8))) for _ in range(words))


def documents(spark, texts: dict[int, str | None] | list[tuple]):
    """Documents with further columns whose names clash with those that the operators use."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", "x", None, None) for i, t in pairs], SCHEMA)
