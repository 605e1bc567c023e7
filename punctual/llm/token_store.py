"""A binary token store: one concatenated id array with Elias-Fano coded document boundaries.

Documents are stored in ascending doc_id order in blocks.  A block is a row
of a Parquet table, so any file system that Spark writes to will do, and a
task that is repeated leaves no half-written file.  Each block holds:

- ``ids``: the ids of its documents in a row, two bytes each where the
  vocabulary allows, else four;
- ``ends``: the end of each document within the block, Elias-Fano coded;
- ``doc_ids``: the documents' ids less the block's smallest, coded likewise
  (documents without an id come last and have no entry).

A boundary takes about two bits more than the logarithm of the mean document
length, and any of them is found without decoding the others.
"""

from __future__ import annotations

import bisect
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.llm.pieces import encoder, library_tokenizer, read_tokenizer, texts_of

BLOCKS = ("part int, block int, part_start long, n_documents long, n_tokens long, id_width int, "
          "first_doc_id long, doc_ids binary, ends binary, ids binary")

# Set bits between two sampled positions of the select structure.
SAMPLE = 256


class EliasFano:
    """Non-decreasing non-negative integers; the i-th is found from the i-th set bit of the upper half."""

    HEADER = struct.Struct("<QBI")

    def __init__(self, coded: bytes):
        self.n, self.low_bits, upper = self.HEADER.unpack_from(coded)
        samples = -(-self.n // SAMPLE)
        at = self.HEADER.size
        self.samples = np.frombuffer(coded, "<u4", samples, at)
        self.upper = np.frombuffer(coded, np.uint8, upper, at + 4 * samples)
        self.lower = np.frombuffer(coded, np.uint8, offset=at + 4 * samples + upper)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, dtype=np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        upper = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        upper[ones] = 1
        lower = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)).astype(np.uint8) & 1
        upper, lower = np.packbits(upper), np.packbits(lower.ravel())
        return cls.HEADER.pack(n, low_bits, len(upper)) + ones[::SAMPLE].astype("<u4").tobytes() + upper.tobytes() + lower.tobytes()

    def select(self, places: np.ndarray) -> np.ndarray:
        """The values at ``places``, which ascend; only the stretches between samples that hold them are decoded."""
        stretches, first = np.unique(places // SAMPLE, return_index=True)
        high = np.empty(len(places), np.int64)
        for stretch, start, end in zip(stretches.tolist(), first, [*first[1:], len(places)]):
            begin = int(self.samples[stretch])
            until = int(self.samples[stretch + 1]) if stretch + 1 < len(self.samples) else 8 * len(self.upper)
            ones = np.flatnonzero(np.unpackbits(self.upper[begin // 8:-(-until // 8)])[begin % 8:])
            high[start:end] = begin + ones[places[start:end] % SAMPLE]
        at = places[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.lower[at // 8] >> (7 - at % 8).astype(np.uint8) & 1).astype(np.int64)
        return (high - places << self.low_bits) + low @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def first_at_least(self, value: int) -> int:
        """The place of the first value that is not smaller."""
        return bisect.bisect_left(range(self.n), value, key=lambda i: int(self.select(np.array([i]))[0]))


def write_token_store(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2,
                      block_tokens: int = 1_000_000) -> None:
    """Encodes every whole text, ends each document with ``end_id`` and writes the store at ``path``.

    The texts are dealt by ranges of doc_id, equal ids further by text, so a
    much repeated id does not meet in one task.  A null text counts as empty
    (its end id alone), null doc_ids come last, repeated rows are stored each,
    other columns are not read, and no rows give an empty store.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    width = 2 if library_tokenizer(spec.value).get_vocab_size() <= 1 << 16 else 4
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(spec.value) as known:
            yield from encoded(batches, known.encode)

    def encoded(batches: Iterator[pa.RecordBatch], encode: Callable[[bytes], bytes]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        number = written = held = 0

        def block() -> pa.RecordBatch:
            named = np.array([i for i in doc_ids if i is not None], dtype=np.int64)
            first = int(named[0]) if len(named) else 0
            tokens = np.frombuffer(b"".join(ids), "<u4")
            ends = np.cumsum([len(i) // 4 for i in ids])
            row = (part, number, written, len(ids), len(tokens), width, first, EliasFano.encode(named - first),
                   EliasFano.encode(ends), tokens.astype(f"<u{width}").tobytes())
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema=schema)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                doc_ids.append(doc)
                ids.append(encode(text) + end)
                held += len(ids[-1]) // 4
                if held >= block_tokens:
                    yield block()
                    number, written, held = number + 1, written + held, 0
                    doc_ids.clear()
                    ids.clear()
        if ids:
            yield block()

    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in BLOCKS.split(", "))])
    order = [F.col("doc_id").asc_nulls_last(), F.col("_text_hash")]
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("_text_hash"))
     .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it) and its ids.

    ``ids`` is binary, unsigned 32-bit little-endian.  Starts add up the sizes
    of the parts before, one number for each part, to those within the part.
    With ``doc_ids``, only those documents are looked up, and no other
    document's boundaries are decoded.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
              .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("store_start")))
    wanted = None if doc_ids is None else sorted(set(doc_ids))

    def places(names: EliasFano, first: int, count: int) -> np.ndarray:
        """The documents of a block to read, by their place in it."""
        if wanted is None:
            return np.arange(count)
        near = [i - first for i in wanted if i >= first]
        return np.array([p for i in near for p in range(names.first_at_least(i), names.first_at_least(i + 1))], np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names, boundaries = EliasFano(row["doc_ids"]), EliasFano(row["ends"])
                at = places(names, row["first_doc_id"], boundaries.n)
                ends = boundaries.select(at)
                starts = np.where(at > 0, boundaries.select(np.maximum(at - 1, 0)), 0) if wanted is not None else np.concatenate([[0], ends[:-1]])
                ids, named = np.frombuffer(row["ids"], f"<u{row['id_width']}"), names.select(at[at < names.n]) + row["first_doc_id"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(named.tolist() + [None] * (len(at) - len(named)), pa.int64()),
                    pa.array(starts.astype(np.int64) + row["start"]),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ], names=["doc_id", "start", "ids"])

    # Parts are as many as the write had partitions.
    placed = blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("store_start") + F.col("part_start"))
    return placed.select("start", "id_width", "first_doc_id", "doc_ids", "ends", "ids").mapInArrow(
        read, "doc_id long, start long, ids binary")
