"""Documents made up for the tests: words drawn at random, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Columns that jobs might use themselves.
CLASHING = ["row", "key", "band", "node", "prior", "language", "text_hash", "_text", "_id", "_hash", "_rows", "_copies", "copies"]


def prose(seed: object, words: int) -> str:
    draw = random.Random(str(seed))
    return " ".join("".join(draw.choice("aeioustrn") for _ in range(draw.randint(2, 7))) for _ in range(words))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text) or of (doc_id, text, lang, source)."""
    full = [(*row, *("en", "s1")[len(row) - 2:], len(row[1] or ""))[:5] for row in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, repeated rows, repeated ids and ties."""
    text = prose("odd", 30)
    return [(1, text, "en", "b"), (1, text, "en", "b"), (2, text, "en", None), (None, text, None, "a"), (None, None, None, None),
            (3, None, "en", "a"), (4, "", "fr", "a"), (5, " \t\n ", "de", "b"), (6, "One", "en", "ü"), (1, prose(9, 12), "es", "b"),
            (7, prose("long", 30_000), "en", "b"), (-8, text.replace(" ", "\n", 3), "en", "a"), (9, "x" * 5_000, "??", "a"),
            (10, "Ünïcödé 漢字 🙂 ﷺ", "en", "b")]


def odd_documents(spark: SparkSession) -> DataFrame:
    """The odd rows with additional columns whose names clash with those that jobs use."""
    docs = documents(spark, odd_rows())
    return docs.selectExpr("*", *(f"doc_id AS {name}" for name in CLASHING))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Rows as sorted tuples, nulls first."""
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=lambda r: [(v is not None, v) for v in r])
