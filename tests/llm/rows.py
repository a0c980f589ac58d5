"""Small document tables that the tests of corpus operators build, and plain word helpers."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], source: str | None = "made/up") -> DataFrame:
    """A documents table of (doc_id, text) pairs."""
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in texts], DOCUMENTS)


def prose(seed: int, n: int, vocabulary: int = 3000) -> list[str]:
    """``n`` invented words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Missing, empty and very long texts, repeated rows, a missing id, odd characters and white space."""
    long = " ".join(prose(seed, 30_000))
    return [
        (1, None), (2, ""), (3, " \t\n\r\x0b\x0c "), (4, "one"), (5, "one"), (5, "one"), (6, long), (7, long),
        (8, "café    你好 \U0001f600 a\x00b\x1c\x85 don't  stop   \n\n 12345 ١٢"),
        (None, "a row without an id"), (9, "x" * 5000), (10, "a b a b a b a b"), (11, "A B a b A B a b"),
    ]
