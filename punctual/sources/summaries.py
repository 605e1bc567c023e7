"""Delay reports from stored summaries, one for each delivered file.

A summary counts a file's flights by airport and month and keeps sketches of
their delays and aircraft.  Counts add up and sketches merge, so a report never
reads the flights again, and a file delivered anew just replaces its summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions import delayed_flag
from punctual.operators.history import aircraft
from punctual.operators.prepare import typed_columns

GROUP = ["Origin", "Year", "Month"]

# Ranks of a delay sketch are off by about 0.7 %, numbers of aircraft by about 1.6 %.
DELAY_SKETCH, AIRCRAFT_SKETCH = 400, 12


def store_summaries(delivered: DataFrame, path: str) -> None:
    """Stores the summary of every file in ``delivered``, in place of any earlier one.

    ``delivered`` holds whole files as raw rows with their table.  Files without
    flights to report keep a summary too, so that they replace earlier ones.
    """
    names = [*GROUP, "DepDelay", "Cancelled", "TailNum"]
    typed = delivered.select("table", "source_file", *typed_columns(delivered, names))
    flown = F.col("DepDelay").isNotNull() & (F.col("Cancelled") == 0)
    kept = typed.select("table", "source_file", *GROUP, F.when(flown, F.col("DepDelay")).alias("delay"), F.when(flown, aircraft()).alias("aircraft"))
    summary = kept.groupBy("table", "source_file", *GROUP).agg(
        F.count("delay").alias("flights"), F.coalesce(F.sum(delayed_flag("delay")), F.lit(0)).cast("long").alias("delayed"),
        F.kll_sketch_agg_double("delay", DELAY_SKETCH).alias("delays"), F.hll_sketch_agg("aircraft", AIRCRAFT_SKETCH).alias("aircraft"))
    (summary.repartition("table", "source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table", "source_file").parquet(path))


def airport_reports(spark: SparkSession, path: str) -> DataFrame:
    """Flights, delays and aircraft by airport and month, from the stored summaries alone.

    Counts and rates are exact; the median and 90th percentile of the delay and
    the number of aircraft come from sketches.  Flights without an airport or
    month are left out.
    """
    merged = (spark.read.parquet(path).filter("flights > 0").dropna(subset=GROUP).groupBy(*GROUP)
              .agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"), F.kll_merge_agg_double("delays").alias("delays"),
                   F.hll_union_agg("aircraft").alias("aircraft")))
    quantile = lambda q: F.kll_sketch_get_quantile_double("delays", F.lit(q))
    return merged.select(*GROUP, "flights", "delayed", (F.col("delayed") / F.col("flights")).alias("rate"),
                         quantile(0.5).alias("delay_p50"), quantile(0.9).alias("delay_p90"), F.hll_sketch_estimate("aircraft").alias("aircraft"))
