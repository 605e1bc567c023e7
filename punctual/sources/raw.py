"""Readers for the delivered departure tables and their lookups.

Departure deliveries are stored either as Parquet (text columns, as landed)
or as the original delimited monthly files.  Both readers use the declared
text schema; typing happens afterwards with lenient, never-failing parsing
(:mod:`punctual.operators.prepare`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.schema import RAW_COLUMNS, RAW_SCHEMA, RAW_SOURCE_COLUMNS, TYPED_COLUMNS
from punctual.sources.csv_records import csv_records

# Lines per block when locating the n-th row of a file-ordered table.
DEFAULT_BLOCK_LINES = 100_000


def read_departures(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw departure table (Parquet) with the declared text schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_departures_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read delivered CSV files (header line, 29 fields and an empty last one) as raw text rows.

    A bare empty field is null; fields may be quoted, with quotes doubled, and
    may hold line breaks.  Missing fields are null, surplus ones are ignored.
    ``source_file`` (and ``table``) come from the folders ``source_file=<name>``
    above the file where there are any, else from the last two parts of its
    path.  ``line_no`` counts a file's records, the header being line 1.  Large
    files are read by several tasks.
    """
    records = csv_records(spark, paths).filter("line_no > 1")
    if "source_file" not in records.columns:
        records = records.withColumn("source_file", F.regexp_extract("file", r"([^/]+/[^/]+)$", 1))
    # A null value that no text has: else a quoted empty text would count as null, too.
    options = {"mode": "PERMISSIVE", "nullValue": "\0", "quote": '"', "escape": '"', "lineSep": "\n"}
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA[: len(RAW_SOURCE_COLUMNS) + 1])
    # Exploded, a record is parsed once; as a plain column each use of a field, filters included, would parse it again.
    rows = records.withColumn("fields", F.explode(F.array(F.from_csv("record", fields, options))))
    return rows.select(*(F.col("fields")[c].alias(c) if c not in rows.columns else c for c in RAW_COLUMNS),
                       *(["table"] if "table" in rows.columns else []))


def read_carriers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


class DepartureTables:
    """The departure tables of one data folder, read lazily by name.

    ``root`` holds ``departures_<year>.parquet``, ``carriers.parquet`` and
    ``airports.parquet``.
    """

    def __init__(self, spark: SparkSession, root: str, years: tuple[int, ...] = (2015, 2016)):
        self.spark = spark
        self.root = root
        self.years = years

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def departures(self, year: int) -> DataFrame:
        return read_departures(self.spark, self.path(f"departures_{year}"))

    def all_departures(self, with_table: bool = False) -> DataFrame:
        """Both yearly tables as one bag of raw rows; optionally tagged with their table name."""
        frames = []
        for year in self.years:
            df = self.departures(year)
            if with_table:
                df = df.withColumn("table", F.lit(f"departures_{year}"))
            frames.append(df)
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df)
        return out

    def carriers(self) -> DataFrame:
        return read_carriers(self.spark, self.path("carriers"))

    def airports(self) -> DataFrame:
        return read_airports(self.spark, self.path("airports"))


def _boundary(counts: DataFrame, order: list[str], n: int):
    """The first row (in ``order``) of a small count table whose running total of ``rows`` reaches n."""
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("upto", F.sum("rows").over(running))
            .filter(F.col("upto") >= F.lit(n)).orderBy(*order).first())


def first_rows_in_file_order(df: DataFrame, n: int, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """The first ``n`` rows of a raw table in file order (source_file, then line_no).

    Repeated rows count one by one.  Instead of a global sort, rows are
    counted per delivered file (a partial aggregate; one row per file), a
    running total over the files finds the file holding the n-th row, the
    same is done over blocks of ``block_lines`` lines of that one file, and
    only the boundary block (at most ``block_lines`` lines and their copies)
    is ranked row by row.  Every window runs over a table bounded by the
    delivery layout (files, blocks of one file, lines of one block), never
    by the size of the data; the file filters can skip row groups at the scan.
    """
    if n <= 0:
        return df.limit(0)
    files = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    edge_file = _boundary(files, ["source_file"], n)
    if edge_file is None:
        return df
    name = edge_file["source_file"]
    need = n - (edge_file["upto"] - edge_file["rows"])
    block = F.floor(F.col("line_no") / F.lit(block_lines))
    in_file = df.filter(F.col("source_file") == F.lit(name))
    blocks = in_file.groupBy(block.alias("block")).agg(F.count(F.lit(1)).alias("rows"))
    edge_block = _boundary(blocks, ["block"], need)
    need_in_block = need - (edge_block["upto"] - edge_block["rows"])
    before = (F.col("source_file") < F.lit(name)) | (
        (F.col("source_file") == F.lit(name)) & (block < F.lit(edge_block["block"])))
    position = F.row_number().over(Window.orderBy("line_no"))
    edge = (in_file.filter(block == F.lit(edge_block["block"])).withColumn("_pos", position)
            .filter(F.col("_pos") <= need_in_block).drop("_pos"))
    return df.filter(before).unionByName(edge)


def capped_file_scan(df: DataFrame, n: int = 2_500_000) -> DataFrame:
    """First ``n`` rows of one raw table in file order, all columns unchanged."""
    return first_rows_in_file_order(df, n).select(*RAW_COLUMNS)


def positional_text_frame(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep the first 29 columns by position and name them as the analysis does.

    ``keep`` names further columns (for example the delivered line) to carry along.
    """
    first = df.columns[: len(TYPED_COLUMNS)]
    if len(first) != len(TYPED_COLUMNS):
        raise ValueError(f"expected at least {len(TYPED_COLUMNS)} columns, got {len(df.columns)}")
    return df.select(*[F.col(c).alias(n) for c, n in zip(first, TYPED_COLUMNS)], *(keep or []))


def concat_years(first_year: DataFrame, second_year: DataFrame, n: int = 2_500_000) -> DataFrame:
    """All rows of the first year, then the first ``n`` rows (file order) of the second.

    Only the 29 source fields are kept, renamed by position; values stay text.
    """
    return positional_text_frame(first_year).unionByName(
        positional_text_frame(first_rows_in_file_order(second_year, n))
    )
