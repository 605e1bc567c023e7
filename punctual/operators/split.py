"""Train/test splits of the feature rows and the label statistics behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^63, to turn a non-negative 64-bit hash into a number in [0, 1).
_TWO_63 = float(2 ** 63)


def split_by_year(features: DataFrame, train_year: int = 2015, test_year: int = 2016) -> DataFrame:
    """Rows, delayed rows and rate of the train year and the test year (both sides always present)."""
    aggs = []
    for side, year in (("train", train_year), ("test", test_year)):
        in_side = F.col("Year") == year
        aggs += [F.count_if(in_side).alias(f"{side}_rows"), F.count_if(in_side & (F.col("Delayed") == 1)).alias(f"{side}_delayed")]
    wide = features.agg(*aggs)
    long = wide.selectExpr(
        f"stack(2, 'train', {train_year}, train_rows, train_delayed, 'test', {test_year}, test_rows, test_delayed)"
        " AS (side, year, rows, delayed)")
    return long.select("side", F.col("year").cast("int").alias("year"), "rows", "delayed",
                       F.when(F.col("rows") > 0, F.col("delayed") / F.col("rows")).alias("rate"))


def uniform_draw(seed: int, *key_columns: str) -> F.Column:
    """A number in [0, 1) drawn from a seeded 64-bit hash of the row's key.

    Unlike ``rand``, the draw does not depend on how rows are partitioned,
    so the same seed gives the same split on any cluster layout.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_columns])
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(_TWO_63)


def split_70_30(features_with_lineage: DataFrame, seed: int = 42, test_fraction: float = 0.3) -> DataFrame:
    """Every row with a side 'train' or 'test', drawn with probability 1 - test_fraction / test_fraction.

    The draw hashes the delivered line (source_file, line_no) with the seed:
    rows are independent of their feature values, and both copies of a
    repeated delivery land on the same side, so no duplicate straddles the
    split.
    """
    u = uniform_draw(seed, "source_file", "line_no")
    return features_with_lineage.withColumn("side", F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))


def class_balance_by_split(split: DataFrame) -> DataFrame:
    """Rows per (side, Delayed)."""
    return split.groupBy("side", "Delayed").agg(F.count(F.lit(1)).alias("rows"))


def class_weights(features: DataFrame, year: int = 2015) -> DataFrame:
    """Balanced class weights n / (k * n_c) of the Delayed label within one year."""
    counts = features.filter(F.col("Year") == year).groupBy("Delayed").agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select(
        "Delayed", "rows",
        (F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows"))).alias("weight"))


def unseen_test_levels(features: DataFrame, columns: list[str] = ("Carrier", "Dest", "Origin"),
                       train_year: int = 2015, test_year: int = 2016) -> DataFrame:
    """Levels present in test-year rows but in no train-year row, with their test rows.

    One pass counts every level in both years.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    in_year = lambda year: F.count_if(F.col("Year") == year)
    levels = (features.filter(F.col("Year").isin(train_year, test_year)).select("Year", pairs.alias("p"))
              .filter("p.value IS NOT NULL").groupBy("p.column_name", "p.value")
              .agg(in_year(train_year).alias("train_rows"), in_year(test_year).alias("test_rows")))
    return levels.filter("train_rows = 0").select("column_name", "value", "test_rows")
