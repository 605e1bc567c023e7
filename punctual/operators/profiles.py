"""Delay profiles over feature rows: rates by month, hour, carrier, day, route.

Every profile is a hash aggregation with a map-side partial step, so a hot
key (the hub airport, the largest carrier) is reduced to one row per input
partition before any shuffle.  Windows only ever run over already
aggregated groups, never over raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.operators.prepare import filter_origin


def rate_columns(flag: Column | None = None) -> list[Column]:
    """flights, delayed and rate of a group of feature rows."""
    flag = F.col("Delayed") == 1 if flag is None else flag
    return [F.count(F.lit(1)).alias("flights"), F.count_if(flag).alias("delayed")]


def with_rate(df: DataFrame, num: str = "delayed", den: str = "flights", out: str = "rate") -> DataFrame:
    return df.withColumn(out, F.when(F.col(den) > 0, F.col(num) / F.col(den)))


def rate_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """flights, delayed and rate per distinct key combination (nulls form groups)."""
    return with_rate(df.groupBy(*keys).agg(*rate_columns())).select(*keys, "flights", "delayed", "rate")


def delay_rate_by_month(features: DataFrame, origin: str | None = None) -> DataFrame:
    rows = filter_origin(features, origin).filter(F.col("Month").isNotNull())
    return rate_by(rows, ["Month"])


def delay_rate_by_hour(features: DataFrame, origin: str | None = None) -> DataFrame:
    rows = filter_origin(features, origin).filter(F.col("Hour").isNotNull())
    return rate_by(rows, ["Hour"])


def delay_rate_by_weekday(features: DataFrame, origin: str | None = None) -> DataFrame:
    """Rates per day of week (1 = Monday ... 7 = Sunday, as delivered)."""
    rows = filter_origin(features, origin).filter(F.col("Dow").isNotNull())
    return rate_by(rows, ["Dow"])


def delay_rate_by_holiday_distance(features: DataFrame, origin: str | None = None) -> DataFrame:
    """Rates per holiday distance; rows without one form the group HDays = null."""
    return rate_by(filter_origin(features, origin), ["HDays"])


def carrier_having(features: DataFrame, origin: str | None = None, min_rows: int = 10) -> DataFrame:
    """Rates per carrier (exact text, null is no group) with more than ``min_rows`` flights."""
    rows = filter_origin(features, origin).filter(F.col("Carrier").isNotNull())
    return rate_by(rows, ["Carrier"]).filter(F.col("flights") > F.lit(min_rows))


def top_carriers(features: DataFrame, origin: str | None = None, min_rows: int = 10, k: int = 15) -> DataFrame:
    """The ``k`` carriers with the highest delay rate, ties by carrier code.

    A distributed top-k (TakeOrderedAndProject) over the per-carrier groups;
    the rank is numbered over those k rows only.
    """
    top = carrier_having(features, origin, min_rows).orderBy(F.desc("rate"), F.asc("Carrier")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("rate"), F.asc("Carrier")))
    return top.select(rank.cast("int").alias("rank"), "Carrier", "flights", "rate")


def rows_of_large_groups(features: DataFrame, origin: str | None = None, min_rows: int = 10) -> DataFrame:
    """Feature rows whose carrier has more than ``min_rows`` rows, rows intact.

    The qualifying carriers are computed by a partial aggregate and joined
    back as a left-semi join (the planner broadcasts the short list), so a
    carrier holding a third of all rows is never gathered into one task.
    """
    rows = filter_origin(features, origin)
    large = carrier_having(rows, None, min_rows).select("Carrier")
    return rows.join(large, "Carrier", "left_semi").select(*rows.columns)


def rows_per_day(features: DataFrame, origin: str | None = None) -> DataFrame:
    """Rows and delayed rows per (Year, Month, Day) present, plus the rows of that Year."""
    days = filter_origin(features, origin).groupBy("Year", "Month", "Day").agg(*rate_columns())
    per_year = Window.partitionBy("Year")
    return days.select("Year", "Month", "Day", "flights", "delayed",
                       F.sum("flights").over(per_year).cast("bigint").alias("year_flights"))


def delay_profile_cube(features: DataFrame) -> DataFrame:
    """Rates for all eight groupings of (Month, Hour, Carrier), with a level name.

    Rows are counted per finest group first, so only those groups are copied
    for the other levels.
    """
    rows = features.filter(F.col("Month").isNotNull() & F.col("Hour").isNotNull() & F.col("Carrier").isNotNull())
    groups = rows.groupBy("Month", "Hour", "Carrier").agg(*rate_columns())
    cube = groups.cube("Month", "Hour", "Carrier").agg(
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"),
        F.grouping("Month").alias("g_m"), F.grouping("Hour").alias("g_h"), F.grouping("Carrier").alias("g_c"),
    )
    level = F.concat_ws(
        "+",
        F.when(F.col("g_m") == 0, F.lit("Month")),
        F.when(F.col("g_h") == 0, F.lit("Hour")),
        F.when(F.col("g_c") == 0, F.lit("Carrier")),
    )
    return with_rate(cube).select(level.alias("level"), "Month", "Hour", "Carrier", "flights", "delayed", "rate")


def carrier_rank_by_month(features: DataFrame, min_rows: int = 10, k: int = 3) -> DataFrame:
    """Top ``k`` carriers by delay rate within each (Year, Month), among those with > ``min_rows`` flights."""
    rows = features.filter(F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("Carrier").isNotNull())
    groups = rate_by(rows, ["Year", "Month", "Carrier"]).filter(F.col("flights") > F.lit(min_rows))
    order = Window.partitionBy("Year", "Month").orderBy(F.desc("rate"), F.asc("Carrier"))
    return (
        groups.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= F.lit(k))
        .select("Year", "Month", "rank", "Carrier", "flights", "rate")
    )


def daily_delay_series(spark: SparkSession, features: DataFrame,
                       start: dt.date = dt.date(2015, 1, 1), end: dt.date = dt.date(2016, 12, 31),
                       trailing_days: int = 7) -> DataFrame:
    """Flights, delays and rate per calendar day of [start, end], with a trailing rate.

    Rows are counted per (Year, Month, Day) first (a partial aggregate), and
    the day list of the span is left-joined to those counts on the three
    parts, so only real dates of the span match and days without flights
    appear with zeros.  The trailing window runs over the bounded day list.
    """
    counts = features.groupBy("Year", "Month", "Day").agg(*rate_columns())
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("flight_date")).select(
        "flight_date", F.year("flight_date").alias("d_year"), F.month("flight_date").cast("double").alias("d_month"),
        F.dayofmonth("flight_date").cast("double").alias("d_day"))
    on = ((days["d_year"] == counts["Year"]) & (days["d_month"] == counts["Month"])
          & (days["d_day"] == counts["Day"]))
    series = days.join(counts, on, "left").select(
        "flight_date",
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
        F.coalesce("delayed", F.lit(0)).cast("bigint").alias("delayed"),
    )
    trailing = Window.orderBy("flight_date").rowsBetween(-(trailing_days - 1), Window.currentRow)
    return series.select(
        "flight_date", "flights", "delayed",
        F.when(F.col("flights") > 0, F.col("delayed") / F.col("flights")).alias("rate"),
        F.when(F.sum("flights").over(trailing) > 0,
               F.sum("delayed").over(trailing) / F.sum("flights").over(trailing)).alias("rate_7d"),
    )


def year_over_year_by_month(features: DataFrame, first_year: int = 2015, second_year: int = 2016) -> DataFrame:
    """Per month, flights and rate of two years side by side and their difference (one aggregation)."""
    rows = features.filter(F.col("Year").isin(first_year, second_year) & F.col("Month").isNotNull())
    aggs = []
    for y in (first_year, second_year):
        in_year = F.col("Year") == y
        aggs += [F.count_if(in_year).alias(f"flights_{y}"), F.count_if(in_year & (F.col("Delayed") == 1)).alias(f"delayed_{y}")]
    out = rows.groupBy("Month").agg(*aggs)
    for y in (first_year, second_year):
        out = with_rate(out, f"delayed_{y}", f"flights_{y}", f"rate_{y}")
    return out.select(
        "Month", f"flights_{first_year}", f"rate_{first_year}", f"flights_{second_year}", f"rate_{second_year}",
        (F.col(f"rate_{second_year}") - F.col(f"rate_{first_year}")).alias("change"),
    )


def delay_histogram(features: DataFrame, width: float = 15.0) -> DataFrame:
    """Rows per (Year, delay bucket of ``width`` minutes); buckets floor toward minus infinity."""
    bucket = (F.floor(F.col("Delay") / F.lit(width)) * F.lit(width)).cast("double")
    return features.groupBy("Year", bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("flights"))


def route_delay_rates(features: DataFrame, origin: str | None = None, min_rows: int = 10) -> DataFrame:
    """Rate, mean delay and mean distance per (Origin, Dest) route with > ``min_rows`` flights."""
    rows = filter_origin(features, origin).filter(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    routes = rows.groupBy("Origin", "Dest").agg(
        *rate_columns(), F.avg("Delay").alias("mean_delay"), F.avg("Distance").alias("mean_distance"))
    return with_rate(routes).filter(F.col("flights") > F.lit(min_rows)).select(
        "Origin", "Dest", "flights", "delayed", "rate", "mean_delay", "mean_distance")


def hub_versus_rest(features: DataFrame, hub: str | None = None) -> DataFrame:
    """Monthly rates of the busiest origin ('hub', ties: smallest code) against all other origins ('rest').

    Flights are counted per month and origin once; the hub is found, and the
    rest added up, among those groups.
    """
    groups = features.groupBy("Month", "Origin").agg(*rate_columns())
    busiest = Window.orderBy(F.isnull("Origin"), F.desc("origin_flights"), "Origin")
    found = F.first("Origin").over(busiest) if hub is None else F.lit(hub)
    side = F.when(F.col("Origin") == F.col("hub_code"), F.lit("hub")).otherwise(F.lit("rest"))
    sides = (groups.withColumn("origin_flights", F.sum("flights").over(Window.partitionBy("Origin")))
             .withColumn("hub_code", found).filter(F.col("Month").isNotNull())
             .groupBy("Month", side.alias("side"), "hub_code").agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed")))
    return with_rate(sides).select("Month", "side", "hub_code", "flights", "delayed", "rate")


def taxi_out_by_origin_hour(features_with_taxi: DataFrame, min_rows: int = 10) -> DataFrame:
    """Mean taxi-out minutes and delay rate per (Origin, Hour) with > ``min_rows`` rows."""
    rows = features_with_taxi.filter(F.col("Origin").isNotNull() & F.col("Hour").isNotNull())
    groups = rows.groupBy("Origin", "Hour").agg(*rate_columns(), F.avg("TaxiOut").alias("mean_taxi_out"))
    return with_rate(groups).filter(F.col("flights") > F.lit(min_rows)).select(
        "Origin", "Hour", "flights", "mean_taxi_out", "rate")


def delay_rate_by_carrier_and_hour(features: DataFrame, min_rows: int = 10) -> DataFrame:
    """Rates per (Carrier, Hour) with more than ``min_rows`` flights.

    The interaction the separate carrier and hour profiles cannot show: a
    carrier may be late mainly in the evening bank.  One partial aggregate;
    the output has at most carriers x 25 rows.
    """
    rows = features.filter(F.col("Carrier").isNotNull() & F.col("Hour").isNotNull())
    return rate_by(rows, ["Carrier", "Hour"]).filter(F.col("flights") > F.lit(min_rows))


def feature_table_drift(features: DataFrame) -> DataFrame:
    """Per (Year, Month): feature rows and the share lacking holiday distance, hour or distance.

    A month whose share of missing values jumps points at a delivery that
    changed format or fell outside the holiday calendar.  Rows without a
    month form their own group, so no row is left out of the totals.
    """
    missing = {"hdays": "HDays", "hour": "Hour", "distance": "Distance"}
    counts = features.groupBy("Year", "Month").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"no_{k}") for k, c in missing.items()],
    )
    shares = [(F.col(f"no_{k}") / F.col("rows")).alias(f"share_no_{k}") for k in missing]
    return counts.select("Year", "Month", "rows", *[f"no_{k}" for k in missing], *shares)


def totals(frame: DataFrame) -> DataFrame:
    """Rows and delayed rows of the exploration frame (Delayed is boolean there)."""
    return frame.agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("Delayed")).alias("delayed"))
