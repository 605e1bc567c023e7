"""Each delivered line passes once, and a batch reads back only the lines of its own files."""

from __future__ import annotations

from pyspark.sql import functions as F

from punctual.schema import RAW_SCHEMA
from punctual.streaming.jobs import read_dedup, run_dedup


def test_repeated_deliveries_pass_once(spark, tmp_path):
    landing, out, progress = (str(tmp_path / name) for name in ("landing", "out", "progress"))

    def deliver(table: str, name: str, lines: range) -> None:
        fields = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA if f.name not in ("source_file", "line_no")]
        rows = spark.range(lines.start, lines.stop).select(*fields, F.lit(name).alias("source_file"), F.col("id").alias("line_no"))
        rows.withColumn("table", F.lit(table)).write.mode("append").partitionBy("table").parquet(landing)

    # File names made up for the test; one looks like a number, and two tables share it.
    for deliveries in ([("a", "007", range(30)), ("a", "007", range(20, 40))], [("a", "007", range(50)), ("b", "007", range(5))],
                       [("b", "x/y=z.csv", range(3)), ("b", "007", range(5))]):
        for delivery in deliveries:
            deliver(*delivery)
        run_dedup(spark, landing, out, progress)
    found = sorted(tuple(r)[:3] for r in read_dedup(spark, out).collect())
    assert found == [("a", "007", n) for n in range(50)] + [("b", "007", n) for n in range(5)] + [("b", "x/y=z.csv", n) for n in range(3)]


def test_lines_dealt_in_parts_of_files_pass_once(spark, tmp_path):
    landing, out, progress = (str(tmp_path / name) for name in ("landing", "out", "progress"))
    fields = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA if f.name not in ("source_file", "line_no")]
    lines = spark.range(200).select(*fields, F.lit("one.csv").alias("source_file"), (F.col("id") % 90).alias("line_no"))
    for _ in range(2):
        lines.withColumn("table", F.lit("a")).write.mode("append").partitionBy("table").parquet(landing)
        run_dedup(spark, landing, out, progress, part_lines=10)
    assert sorted(r["line_no"] for r in read_dedup(spark, out).collect()) == list(range(90))
