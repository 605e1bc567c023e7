"""Exact duplicates by counting quotient filters.

A text's 48-bit fingerprint is split in two: its upper 16 bits, the quotient,
name a slot, and its lower 32 bits, the remainder, are kept in that slot in
sorted order with a counter.  Each partition builds the filter of its own
texts; filters merge without loss by merging the sorted remainders of each
slot and adding up counters.  Only texts whose fingerprint is counted more
than once are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.shared import near_key_filter, text_hash, whole_text
from punctual.sources.feature_store import stored

SLOT_BITS = 16
FILTER = "range long, run_lengths binary, remainders binary, counters binary"


def normalised(text: str = "text") -> Column:
    """The text with each run of white space replaced by one space."""
    # A single space already is what it would become; leaving it out spares most of the matches.
    return F.regexp_replace(whole_text(text), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def fingerprint(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - 32 - SLOT_BITS)


class QuotientFilter:
    """Counted fingerprints of 2**width neighbouring slots."""

    def __init__(self, run_lengths: np.ndarray, remainders: np.ndarray, counters: np.ndarray):
        self.run_lengths, self.remainders, self.counters = run_lengths, remainders, counters

    @classmethod
    def of(cls, slots: np.ndarray, remainders: np.ndarray, counters: np.ndarray, width: int) -> QuotientFilter:
        """From slot numbers and remainders in any order, equal ones added up."""
        keys, at = np.unique(slots.astype(np.int64) << 32 | remainders.astype(np.int64), return_inverse=True)
        counted = np.zeros(len(keys), np.int64)
        np.add.at(counted, at, counters)
        return cls(np.bincount(keys >> 32, minlength=1 << width), (keys & 0xFFFFFFFF), counted)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, remainder and count of each fingerprint, sorted."""
        return np.repeat(np.arange(len(self.run_lengths)), self.run_lengths), self.remainders, self.counters

    def merged(self, other: QuotientFilter) -> QuotientFilter:
        width = len(self.run_lengths).bit_length() - 1
        return self.of(*map(np.concatenate, zip(self.entries(), other.entries())), width)

    def to_row(self) -> tuple[bytes, bytes, bytes]:
        return tuple(a.astype("<u4").tobytes() for a in (self.run_lengths, self.remainders, self.counters))

    @classmethod
    def from_row(cls, *parts: bytes) -> QuotientFilter:
        return cls(*(np.frombuffer(p, "<u4").astype(np.int64) for p in parts))


def repeated_fingerprints(fingerprints: DataFrame, ranges: int) -> DataFrame:
    """Values of the one long column that occur more than once, from one filter per partition and slot range.

    ``ranges``, a power of two of at most 2**16, is the number of slot ranges,
    each merged in a task.
    """
    width = SLOT_BITS - (ranges.bit_length() - 1)
    schema = pa.schema([("range", pa.int64())] + [(n, pa.binary()) for n in ("run_lengths", "remainders", "counters")])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b.column(0).to_numpy(zero_copy_only=False) for b in batches]
        if not held:
            return
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        slots = values >> 32
        bounds = np.searchsorted(slots, np.arange(ranges + 1) << width)
        for i in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[i], bounds[i + 1])
            made = QuotientFilter.of(slots[own] - (i << width), values[own] & 0xFFFFFFFF, counts[own], width)
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int64()), *(pa.array([part], pa.binary()) for part in made.to_row())], schema=schema)

    def merge(key: tuple, filters: pa.Table) -> pa.Table:
        rows = [QuotientFilter.from_row(*row.values()) for row in filters.drop(["range"]).to_pylist()]
        while len(rows) > 1:
            rows = [a.merged(b) for a, b in zip(rows[::2], rows[1::2])] + rows[len(rows) & ~1:]
        slots, remainders, counters = rows[0].entries()
        values = (slots + (key[0].as_py() << width)) << 32 | remainders
        return pa.table({"fingerprint": pa.array(values[counters > 1], pa.int64())})

    return fingerprints.mapInArrow(build, FILTER).groupBy("range").applyInArrow(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame, texts_per_range: int = 500_000) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256 and text_hash.

    Texts are equal when their white-space-normalised bytes are; null counts
    as empty.  Of equal texts the row with the smallest doc_id stays (one of
    them, should that id be repeated; a null id only if there is no other).
    Other columns are not read; no documents give no rows.
    """
    text = normalised()
    rows = stored(docs.select(F.col("doc_id").cast("long"), F.sha2(text, 256).alias("text_sha256"),
                              fingerprint(text).alias("fingerprint"), text_hash(), F.monotonically_increasing_id().alias("row")),
                  "text-fingerprints")
    ranges = 1 << min(SLOT_BITS, max(4, (rows.count() // texts_per_range).bit_length()))
    repeated = stored(repeated_fingerprints(rows.select("fingerprint"), ranges), "repeated-fingerprints")

    # Grouping by the text itself compares whole texts, and adds up copies before they are shuffled.
    suspects = docs.select(text.alias("text")).withColumn("fingerprint", fingerprint(F.col("text")))
    equal = (near_key_filter(suspects, repeated, "fingerprint").join(repeated, "fingerprint", "left_semi")
             .groupBy("fingerprint", "text").count().filter("count > 1")
             .select(F.sha2("text", 256).alias("text_sha256")))
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")
    # Copies are added up where they are read, so a large group is few rows to the task that names it.
    counted = near_key_filter(rows, repeated, "fingerprint").groupBy("text_sha256").agg(first, F.count("*").alias("group_size"))
    # Stored, the groups take no part in how the rows are dealt, so Spark can split a large one.
    groups = stored(counted.join(stored(equal, "equal-texts"), "text_sha256", "left_semi"), "text-groups")
    single = F.isnull("first")
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == F.col("first.row"))).alias("kept"), "text_sha256", "text_hash")
