"""Positions in a sorted order without sorting in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.sources.feature_store import stored


def with_position(rows: DataFrame, *order: str | Column) -> DataFrame:
    """``rows`` with their ``position`` in ``order``, from 0 and without gaps; rows that tie take any order.

    Rows are dealt by ranges and sorted within them; only the number of rows in
    each range is added up over all.
    """
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()).withColumn("_range", F.shiftrightunsigned("_at", 33)), "ordered-rows")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows")).select(
        "_range", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(ranges, "_range").withColumn("position", F.col("_at") + F.col("_shift")).select(*rows.columns, "position")
