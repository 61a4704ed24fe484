"""Small document tables made up for the tests, with the odd rows that real ones hold."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, rank int, key string"
LETTERS = {"en": "the and ing tion wh er", "de": "sch ung keit ein ü ver", "es": "ción os ñ que rra do"}


def prose(lang: str, words: int, seed: int) -> str:
    """Invented words from a language's own syllables."""
    r = random.Random(seed)
    syllables = LETTERS[lang].split()
    return " ".join("".join(r.choices(syllables, k=r.randint(1, 3))) for _ in range(words))


def table(spark: SparkSession, texts: dict[int | None, str | None], source=lambda i: "web", lang=lambda i: "en") -> DataFrame:
    """Documents with more columns, whose names operators use for their own."""
    rows = [(i, t, lang(i), source(i), len(t or ""), "own", 7, "k") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)
