"""Records of CSV files whose fields may hold line breaks, read by many tasks per file.

A line break ends a record only outside quotes, that is after an even number of
quotes since the start of the file.  So each block of a file is first
summed up: its quotes, and the records that start in it if it begins outside or
inside a quoted field.  Running sums over a file's blocks then tell how each
one begins and how many records lie before it, and blocks are cut into records
side by side.  What a record has in later blocks is added to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.sources.feature_store import stored


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch cut where another block begins."""
    changes = np.diff(batch.column("block").to_numpy()) != 0
    changes |= np.diff(batch.column("file").dictionary_encode().indices.to_numpy()) != 0
    edges = [0, *(np.flatnonzero(changes) + 1), len(batch)]
    return (batch.slice(start, end - start) for start, end in zip(edges, edges[1:]) if end > start)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(file, block, quotes, blank) of lines to each block's quotes and record starts, for parts of blocks."""
    now, quotes = None, 0
    for run in (run for batch in batches for run in _runs(batch)):
        place = run.column("file")[0].as_py(), run.column("block")[0].as_py()
        if place != now:
            now, quotes = place, 0
        own = run.column("quotes").to_numpy()
        odd = (quotes + np.cumsum(own) - own) % 2 == 1
        filled = ~run.column("blank").to_numpy(zero_copy_only=False)
        quotes += int(own.sum())
        yield pa.RecordBatch.from_pydict({"file": [place[0]], "block": [place[1]], "quotes": [int(own.sum())],
                                          "outside": [int((~odd & filled).sum())], "inside": [int((odd & filled).sum())]})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to the records that start in their block, the last one as far as the block has it."""
    now, odd, number, held = None, False, 0, None
    schema = None

    def whole(record: tuple) -> pa.RecordBatch:
        lines, line_no, names, more = record
        return pa.RecordBatch.from_arrays([pa.array(["\n".join(lines)]), pa.array([line_no]), pa.array([more]), *names], schema=schema)

    for run in (run for batch in batches for run in _runs(batch)):
        names = run.drop_columns(["value", "quotes", "blank", "block", "inside", "before"])
        schema = schema or pa.schema([("record", pa.string()), ("line_no", pa.int64()), ("more", pa.bool_()), *names.schema])
        place = run.column("file")[0].as_py(), run.column("block")[0].as_py()
        if place != now:
            if held:
                yield whole((*held[:3], True))
            now, odd, number, held = place, run.column("inside")[0].as_py(), run.column("before")[0].as_py(), None
        own = run.column("quotes").to_numpy()
        after = (odd + np.cumsum(own)) % 2 == 1
        inside = np.concatenate([[odd], after[:-1]])
        odd = bool(after[-1])
        starts = ~inside & ~run.column("blank").to_numpy(zero_copy_only=False)
        line_no = number + np.cumsum(starts)
        number = int(line_no[-1])
        # Records of one line leave as they are; those of several are put together.
        single = starts & ~after
        if single.any():
            mask = pa.array(single)
            yield pa.RecordBatch.from_arrays([run.column("value").filter(mask), pa.array(line_no[single]), pa.array(np.zeros(single.sum(), bool)),
                                              *(c.filter(mask) for c in names.columns)], schema=schema)
        for i in np.flatnonzero(inside | (starts & after)).tolist():
            value = run.column("value")[i].as_py()
            if starts[i]:
                held = [value], int(line_no[i]), [c.slice(i, 1) for c in names.columns]
            elif held:
                held[0].append(value)
                if not after[i]:
                    yield whole((*held, False))
                    held = None
    if held:
        yield whole((*held, True))


def _continued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of blocks that begin inside a field to what the record before has in them."""
    now, odd = None, False
    for run in (run for batch in batches for run in _runs(batch)):
        place = run.column("file")[0].as_py(), run.column("block")[0].as_py()
        if place != now:
            now, odd = place, True
        if odd:
            outside = np.flatnonzero((1 + np.cumsum(run.column("quotes").to_numpy())) % 2 == 0)
            odd = not len(outside)
            lines = run.column("value").slice(0, len(run) if odd else int(outside[0]) + 1).to_pylist()
            yield pa.RecordBatch.from_pydict({"file": [place[0]], "line_no": [run.column("before")[0].as_py()], "block": [place[1]],
                                              "line": [run.column("row")[0].as_py()], "text": ["\n".join(lines)]})


def csv_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(record, line_no, file) for each record of the files, and the columns that their folders name.

    ``line_no`` counts a file's records from 1, its header included; lines
    without any text between records are none.  ``record`` is the record's
    text, line breaks and quotes as they are.  Lines end with a line feed, and
    quotes within quoted fields are doubled.
    """
    text = spark.read.option("lineSep", "\n").text(paths)
    folders = [c for c in text.columns if c != "value"]
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = text.select("value", quotes.cast("int").alias("quotes"), (F.trim("value") == "").alias("blank"),
                        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), *folders)

    sums = (lines.select("file", "block", "quotes", "blank")
            .mapInArrow(_sums, "file string, block long, quotes long, outside long, inside long")
            .groupBy("file", "block").agg(*(F.sum(c).alias(c) for c in ("quotes", "outside", "inside"))))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begun = sums.withColumn("odd", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).withColumn(
        "starts", F.when(F.col("odd"), F.col("inside")).otherwise(F.col("outside")))
    blocks = stored(begun.select("file", "block", F.col("odd").alias("inside"),
                                 F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("before")), "csv-blocks")

    # One small row for each block, as many as the plan of the scan lists; lines keep their order in such a join.
    placed = lines.join(F.broadcast(blocks), ["file", "block"])
    names = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in text.schema if f.name in folders)
    records = placed.select("value", "quotes", "blank", "block", "inside", "before", "file", *folders).mapInArrow(
        _cut, f"record string, line_no long, more boolean, file string{names}")
    onward = placed.filter("inside").withColumn("row", F.monotonically_increasing_id()).select(
        "value", "quotes", "file", "block", "before", "row").mapInArrow(
            _continued, "file string, line_no long, block long, line long, text string")
    rest = stored(onward.groupBy("file", "line_no").agg(F.array_sort(F.collect_list(F.struct("block", "line", "text"))).alias("parts"))
                  .select("file", "line_no", F.array_join(F.col("parts.text"), "\n").alias("rest")), "csv-rest")
    return records.join(rest, ["file", "line_no"], "left").select(
        F.when(F.col("more"), F.concat_ws("\n", "record", "rest")).otherwise(F.col("record")).alias("record"), "line_no", "file", *folders)
