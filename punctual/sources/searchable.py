"""A feature table laid out for searches: by origin, carrier and date at once.

Rows are dealt into slices of similar size by origin, each slice into slices by
carrier, and each of these by date into parts.  Every part is a file of its
own, and an index keeps the smallest and largest value of each column in it, so
a search reads only the parts whose range holds the value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.functions import flight_date
from punctual.sources.feature_store import stored

SEARCHED = ["Origin", "Carrier", "flight_date"]


def write_searchable_table(features: DataFrame, path: str, part_rows: int = 10_000) -> None:
    """Writes feature rows to ``path`` in parts of at most ``part_rows`` rows with their index, replacing an earlier table.

    Slices are cut on the counted values, never on rows.  Each column gets about
    the cube root of the number of parts as slices.  Values that few rows have
    share a slice, and a frequent one has a slice to itself.
    """
    rows = stored(features.withColumn("flight_date", flight_date("Year", "Month", "Day")), "features-to-lay-out")
    cells = stored(rows.groupBy(*SEARCHED).count(), "counted-values")
    total = cells.agg(F.sum("count")).first()[0] or 0
    slices = max(1, round((total / part_rows) ** (1 / 3)))

    def before(table: DataFrame, column: str, within: list[str]) -> DataFrame:
        """The values of a column within slices, with the rows before them and in the slice."""
        counts = table.groupBy(*within, column).agg(F.sum("count").alias("rows"))
        here = Window.partitionBy(*within)
        return counts.withColumn("before", F.coalesce(F.sum("rows").over(here.orderBy(column).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).withColumn("all", F.sum("rows").over(here))

    # Null values are values too when rows are dealt.
    placed = cells
    for name, column, within in (("by_origin", "Origin", []), ("by_carrier", "Carrier", ["by_origin"])):
        number = F.floor(F.col("before") * slices / F.col("all")).alias(name)
        place = before(placed, column, within).select(*(F.col(c).alias(f"_{c}") for c in [*within, column]), number)
        same = [placed[c].eqNullSafe(place[f"_{c}"]) for c in [*within, column]]
        placed = placed.join(place, same).drop(*(f"_{c}" for c in [*within, column]))
    # A quarter of each part stays free, so that the last date of a part rarely needs another.
    in_order = Window.partitionBy("by_origin", "by_carrier").orderBy("flight_date", "Origin", "Carrier")
    earlier = F.coalesce(F.sum("count").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = stored(placed.withColumn("part", F.floor(earlier / (0.75 * part_rows)))
                   .select(*(F.col(c).alias(f"_{c}") for c in SEARCHED), F.struct("by_origin", "by_carrier", "part").alias("part")), "parts")
    dealt = rows.join(parts, [rows[c].eqNullSafe(parts[f"_{c}"]) for c in SEARCHED]).select(*rows.columns, "part")
    # Numbered in order, so that rows dealt by ranges of parts rarely share a file with another part.
    numbered = parts.select("part").distinct().withColumn("number", F.row_number().over(Window.orderBy("part")))
    (dealt.join(numbered, "part").drop("part").withColumnRenamed("number", "part").repartition("part").sortWithinPartitions("part")
     .write.mode("overwrite").option("maxRecordsPerFile", part_rows).partitionBy("part").parquet(f"{path}/parts"))
    written = features.sparkSession.read.parquet(f"{path}/parts")
    ranges = [f(c).alias(f"{name}_{c}") for c in SEARCHED for name, f in (("least", F.min), ("most", F.max))]
    (written.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *ranges)
     .write.mode("overwrite").parquet(f"{path}/index"))


def read_searchable_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the table, with their flight_date."""
    return spark.read.parquet(f"{path}/parts").drop("part")


def find_flights(spark: SparkSession, path: str, column: str, value: object) -> DataFrame:
    """The flights with ``value`` in ``column`` (one of Origin, Carrier and flight_date), from the parts that can hold them."""
    index, wanted = spark.read.parquet(f"{path}/index"), F.lit(value)
    if column == "flight_date":
        wanted = wanted.cast("date")
    files = [r["file"] for r in index.filter(wanted.between(F.col(f"least_{column}"), F.col(f"most_{column}"))).select("file").collect()]
    rows = spark.read.schema(read_searchable_table(spark, path).schema).parquet(*files) if files else read_searchable_table(spark, path).limit(0)
    return rows.filter(F.col(column) == wanted)


def parts_read_by_value(spark: SparkSession, path: str) -> DataFrame:
    """For each value of each searched column: its flights, all parts, and the parts that a search for it reads.

    A part's range begins and ends with values of the table, so running sums of
    the ranges begun and ended give the parts that hold a value between.
    """
    table, index = read_searchable_table(spark, path), spark.read.parquet(f"{path}/index")

    def numbers(rows: DataFrame, column: str, value: str, kind: str) -> DataFrame:
        return rows.groupBy(F.lit(column).alias("column_name"), F.col(value).cast("string").alias("value")).agg(
            *(F.count(F.lit(1) if name == kind else F.lit(None)).alias(name) for name in ("flights", "begun", "ended")))

    values = reduce(DataFrame.union, (numbers(*of) for c in SEARCHED for of in (
        (table, c, c, "flights"), (index, c, f"least_{c}", "begun"), (index, c, f"most_{c}", "ended"))))
    values = values.filter("value IS NOT NULL").groupBy("column_name", "value").agg(*(F.sum(c).alias(c) for c in ("flights", "begun", "ended")))
    in_order = Window.partitionBy("column_name").orderBy("value")
    begun = F.sum("begun").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    ended = F.coalesce(F.sum("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return values.select("column_name", "value", "flights", F.lit(index.count()).cast("long").alias("parts"), (begun - ended).alias("parts_read"))
