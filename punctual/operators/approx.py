"""Aggregates for scale: approximate quantiles and distinct counts, sampled rates, busiest routes.

All of them merge summaries of each partition (quantile sketches,
HyperLogLog++, counts), so a hot key never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions import parse_double, parse_int


def approx_delay_percentiles(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of Delay per carrier (rank error at most flights / accuracy).

    Each returned value is a Delay value of that carrier.
    """
    qs = F.percentile_approx("Delay", [0.5, 0.9, 0.99], accuracy)
    out = (features.filter(F.col("Carrier").isNotNull() & F.col("Delay").isNotNull())
           .groupBy("Carrier").agg(F.count(F.lit(1)).alias("flights"), qs.alias("q")))
    return out.select("Carrier", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_distinct_aircraft(raw: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Distinct aircraft (trimmed tail numbers) per (Year, Month, Carrier), by HyperLogLog++."""
    tail = F.regexp_replace(F.col("tail_num"), r"^\s+|\s+$", "")
    rows = raw.select(parse_int("year").alias("Year"), parse_double("month").alias("Month"),
                      F.col("unique_carrier").alias("Carrier"), F.when(tail != "", tail).alias("tail"))
    rows = rows.filter(F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("Carrier").isNotNull())
    return rows.groupBy("Year", "Month", "Carrier").agg(
        F.count(F.lit(1)).alias("flights"), F.approx_count_distinct("tail", relative_error).alias("aircraft"))


def sampled_delay_rate(sample: DataFrame) -> DataFrame:
    """Delay rate per carrier over a sample of the feature rows."""
    return (sample.filter(F.col("Carrier").isNotNull()).groupBy("Carrier")
            .agg(F.count(F.lit(1)).alias("sampled"), F.avg("Delayed").alias("rate")))


def busiest_routes(features: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (Origin, Dest) routes with their flights, ties by code.

    Each task counts its own routes before they are shuffled, so one pass
    gives exact counts for no more than a sketch would cost.
    """
    rows = features.filter(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    counts = rows.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("flights"))
    return counts.orderBy(F.desc("flights"), "Origin", "Dest").limit(k)
