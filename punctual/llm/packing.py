"""Packs tokenized documents into training sequences of fixed width.

Bounded-space online packing: a partition keeps a fixed number of open
windows.  A document's full-width stretches become sequences of their own;
its rest goes whole into the open window it fills best.  When none can hold
it and no further window may open, the fullest window is topped up with the
document's next tokens and emitted.  At the end of the partition the windows
left open are merged, so each partition pads one sequence at most.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.pieces import encoder, read_tokenizer, texts_of

PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")

Piece = tuple[object, int, int, bytes]  # document, its tokens, start within it, ids


class Windows:
    """Open windows of one partition.  Ids are held as bytes, four to an id."""

    def __init__(self, width: int, limit: int):
        self.width, self.limit = width * 4, limit
        self.open: list[tuple[int, list[Piece]]] = []

    def add(self, doc: object, ids: bytes) -> Iterator[list[Piece]]:
        """Places a document; yields each window that is full."""
        total, at = len(ids) // 4, 0
        while len(ids) - at >= self.width:
            yield [(doc, total, at // 4, ids[at:at + self.width])]
            at += self.width
        while at < len(ids):
            rest = len(ids) - at
            fits = [i for i, (used, _) in enumerate(self.open) if self.width - used >= rest]
            if fits:
                best = max(fits, key=lambda i: self.open[i][0])
            elif len(self.open) < self.limit:
                self.open.append((0, []))
                best = len(self.open) - 1
            else:
                best = max(range(len(self.open)), key=lambda i: self.open[i][0])
            used, pieces = self.open[best]
            part = ids[at:at + self.width - used]
            pieces.append((doc, total, at // 4, part))
            self.open[best] = (used + len(part), pieces)
            at += len(part)
            if used + len(part) == self.width:
                del self.open[best]
                yield pieces

    def close(self) -> Iterator[list[Piece]]:
        """Merges the windows left open, the fullest first; only the last one yielded can be short."""
        window, used = [], 0
        for _, pieces in sorted(self.open, key=lambda w: -w[0]):
            for doc, total, start, ids in pieces:
                while ids:
                    part, ids = ids[:self.width - used], ids[self.width - used:]
                    window.append((doc, total, start, part))
                    start += len(part) // 4
                    used += len(part)
                    if used == self.width:
                        yield window
                        window, used = [], 0
        self.open = []
        if window:
            yield window


def pack_documents(docs: DataFrame, tokenizer_path: str, width: int = 2048, open_windows: int = 64,
                   end_id: int = 1) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence and its ids.

    Every document's ids, followed by ``end_id``, lie in exactly one piece
    each; pieces fill a sequence without gaps from offset 0.  A null or empty
    text has the end id alone, repeated rows are packed once for each row, a
    null doc_id stays null, other columns are not read, and no rows give no
    pieces.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    names = PACKED.replace(" long", "").replace(" binary", "").split(", ")
    schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in names])
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(spec.value) as known:
            yield from packed(batches, known.encode)

    def packed(batches: Iterator[pa.RecordBatch], encode: Callable[[bytes], bytes]) -> Iterator[pa.RecordBatch]:
        windows = Windows(width, open_windows)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def place(window: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for doc, total, start, ids in window:
                rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset, ids))
                offset += len(ids) // 4
            sequence += 1

        def batch() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), schema.types)], schema=schema)
            rows.clear()
            return made

        for table in batches:
            for doc, text in zip(table.column(0).to_pylist(), texts_of(table.column(1))):
                for window in windows.add(doc, encode(text) + end):
                    place(window)
                if len(rows) >= 5_000:
                    yield batch()
        for window in windows.close():
            place(window)
        if rows:
            yield batch()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PACKED)
