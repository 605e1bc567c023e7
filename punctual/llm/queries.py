"""The corpus operators applied to whole tables with production settings, one function for each.

Each takes the session and the folder of the tables, and returns what the
operator finds in a compact form: counts, positions and checksums in place of
texts and ids.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm import (alignment, exact_duplicates, fingerprints, html_text, language_id, manifest, mixing, near_duplicates,
                          packing, secrets, token_counts, token_store, vector_search)
from punctual.llm.labelled_pages import labelled_pages
from punctual.llm.shared import documents
from punctual.sources.feature_store import new_path


def tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer file's path; the folder is TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in each document, with the number that are live by their spread and that are widely copied."""
    found = secrets.find_secrets(documents(spark, tables_dir))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secrets.joined_spans(F.filter("spans", lambda s: s["always"])), 256).alias("base_sha256"),
        secrets.joined_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["owners"] <= 2)).cast("long").alias("n_live"),
        F.size(F.filter("spans", lambda s: s["owners"] > 2)).cast("long").alias("n_widely_copied"))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    field = html_text.fit_field(labelled_pages())
    return html_text.extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"), field).select(
        "page_id", "url", "text", "n_chars")


def mix_to_target_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix weighted by source takes from each document."""
    return mixing.mix_sources(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return vector_search.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20, factor=1.3)


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-duplicate documents, and which document of each is kept."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept")


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text, and which of each group stays."""
    return exact_duplicates.exact_duplicates(documents(spark, tables_dir)).drop("text_hash")


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to a token store, reads it back and returns each one's place and checksum."""
    path = new_path(spark, "token-store")
    token_store.write_token_store(documents(spark, tables_dir), tokenizer("word_bpe_49k.json"), path)
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document by its text, declared language and source, and whether it is accepted."""
    found = language_id.identify_languages(documents(spark, tables_dir))
    return found.select("doc_id", "declared", F.col("address").alias("source"), "language", "probability", "accepted")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer("word_bpe_49k.json")).drop("ids")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and whether it exceeds a context of 1,024 tokens."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), limit=1024).drop("text")


def verify_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, and whether a received copy of each fits it.

    The copies stand for a faulty transfer that made a third of the texts lower case.
    """
    faulty = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    copy = F.when(faulty, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    found = manifest.build_manifest(documents(spark, tables_dir), received=manifest.leaf_hash(copy))
    siblings = F.array_join(F.transform("witness", lambda step: F.concat(step["before"], step["after"])), "")
    checked = found.withColumn("folded_root", manifest.folded("received"))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in each document, and how usual its links are in the corpus."""
    found = alignment.align_tokens(documents(spark, tables_dir), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"),
                                   hashed=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def group_similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the component of similar ones it belongs to."""
    return fingerprints.fingerprint_groups(documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
