"""Approximate profile queries over the departure tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.operators import approx
from punctual.operators.prepare import feature_rows
from punctual.plans.common import features, tables


def approx_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure delay per carrier."""
    return approx.approx_delay_percentiles(features(spark, tables_dir, hdays=False))


def approx_distinct_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct aircraft per carrier and month."""
    return approx.approx_distinct_aircraft(tables(spark, tables_dir).all_departures())


def sampled_delay_rate(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per-carrier delay rate estimated from a seeded 1 % sample, drawn before anything is parsed."""
    sample = tables(spark, tables_dir).all_departures().sample(withReplacement=False, fraction=fraction, seed=seed)
    return approx.sampled_delay_rate(feature_rows(sample, None))


def approx_top_routes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The busiest routes by flights."""
    return approx.busiest_routes(features(spark, tables_dir, hdays=False), k)
