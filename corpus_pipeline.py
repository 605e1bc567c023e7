"""Prepares a corpus for training: five stages from raw documents to packed sequences.

Each stage takes the session, the documents its predecessor kept and the
folder of the tables.  All but the last return documents with the columns they
came with, whatever their names.

Documents without words, with a null or empty text, are in no language and go in
the first stage.  Null ids and sources are kept as values of their own, repeated
rows count as copies, and an empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.llm.exact_duplicates import exact_duplicates
from punctual.llm.language_id import identify_languages
from punctual.llm.mixing import mix_sources
from punctual.llm.near_duplicates import near_duplicates
from punctual.llm.packing import pack_documents
from punctual.llm.queries import tokenizer
from punctual.llm.shared import documents, taken_rows
from punctual.sources.feature_store import stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages."""
    return taken_rows(docs, identify_languages(docs), "accepted")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return taken_rows(docs, exact_duplicates(docs), "kept")


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return taken_rows(docs, near_duplicates(docs), "stays")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the sources' target weights ask for."""
    return taken_rows(docs, mix_sources(docs), "copies")


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents; each stage's documents are written before the next reads them."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
