"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, ids string, keep_id int, block int, size string"


def documents(spark, texts, first_id=0):
    """Texts as documents, with extra columns whose names the operators use themselves."""
    rows = [(first_id + i, text, None if i % 7 == 3 else f"s{i % 3}", "x", 1, 2, "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank and very long texts, repeated texts, near copies and shared passages."""
    passage = prose(1, 60)
    base = prose(2, 300).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (10, 120, 250)]
    return [
        None, "", " \t\n", "one", "One", "two words", "two  words", prose(3, 20_000, 5000), " ".join(base), " ".join(base).upper(), *near,
        prose(4, 100) + " " + passage, passage + "\n" + prose(5, 90), passage, "spam " * 200, "ünïcode Ünïcode 中文 😀 " * 12, *[prose(6, 50)] * 4,
    ]
