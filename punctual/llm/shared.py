"""What the corpus operators share: the documents, their texts, and ways to pick rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.sources.feature_store import stored

# White space of the corpus: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"\x20\x09-\x0D"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def whole_text(column: str | Column = "text") -> Column:
    """The text, null as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def text_hash(text: str = "text") -> Column:
    """With doc_id, tells the rows of a repeated doc_id apart."""
    return F.xxhash64(text).alias("text_hash")


def taken_rows(docs: DataFrame, found: DataFrame, copies: str | Column) -> DataFrame:
    """``docs`` with each row as many times as ``found`` says, with its own columns.

    ``found`` has one row for each of ``docs``, with doc_id, text_hash and a
    number of ``copies`` (true counts as one).  Rows alike in id and text are
    interchangeable: one of them is taken as often as all of them should be.
    """
    number = (F.col(copies) if isinstance(copies, str) else copies).cast("int")
    # Stored, its size is known, and Spark spares the documents a shuffle where few of them change.
    changed = stored(found.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
                     .agg(F.sum(number).alias("_copies"), F.count("*").alias("_rows")).filter("_copies <> _rows"), "changed-rows")
    # The document travels as one value, so that its columns may have any name.
    whole = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", text_hash())
    joined = whole.join(changed, whole["doc_id"].eqNullSafe(changed["_id"]) & (whole["text_hash"] == changed["_hash"]), "left")
    rows = joined.filter("_rows IS NULL OR _rows = 1")
    if not changed.filter("_rows > 1 AND _copies > 0").isEmpty():
        rows = rows.unionByName(joined.filter("_rows > 1").dropDuplicates(["_id", "_hash"]))
    times = F.array_repeat(F.lit(True), F.coalesce("_copies", F.lit(1)).cast("int"))
    return rows.select("document", F.explode(times)).select("document.*")


def near_key_filter(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows whose long ``column`` may occur in ``keys``; none that does is lost.

    It spares wide rows a shuffle; an exact join on the key must follow.  The
    keys are marked in a bitmap of at least 16 bits for each of them, so that
    about one in 16 other rows passes.  Beyond 2**27 bits, 16 MB, it grows no
    further and lets more rows pass.
    """
    width = min(27, max(15, (16 * keys.count()).bit_length()))
    bit = F.pmod(F.xxhash64(column), F.lit(1 << width))
    # Bitmaps of 4 KB, each for 2**15 neighbouring bits.
    part, place = F.shiftright(bit, 15), bit % (1 << 15)
    marks = keys.select(part.alias("_part"), place.alias("_place")).groupBy("_part").agg(F.bitmap_construct_agg("_place").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_part", part).join(F.broadcast(marks), "_part")
            .filter(F.getbit(byte, (place % 8).cast("int")) == 1).drop("_part", "_marks"))
