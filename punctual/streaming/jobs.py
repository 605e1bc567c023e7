"""Structured Streaming jobs over delivered departure files.

Deliveries land as Parquet files in a landing folder laid out as
``<landing>/table=<table name>/<file>.parquet``.  Each job reads the folder
as a file stream with the declared raw schema, turns rows into feature rows
(the same native expressions and broadcast calendar join as the batch job),
and keeps its progress in a checkpoint folder, so a stop and restart
resumes after the last committed batch without loss or repeats.

Sinks are either the exactly-once Parquet file sink (append) or a
``foreachBatch`` writer that stores every micro-batch under its batch id
with overwrite, which makes a replayed batch replace itself.  Aggregates use
update mode; readers take the latest row per key.

Each ``run_*`` function processes what has arrived (``availableNow``) and
returns when done; calling it again later picks up newly arrived files.
"""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctual.functions import flight_date
from punctual.operators.calendar import holiday_calendar
from punctual.operators.prepare import FEATURE_SOURCES, feature_rows
from punctual.operators.quality import RAW_NAME, quarantine_reasons
from punctual.schema import FEATURE_COLUMNS, RAW_SCHEMA
from punctual.sources.feature_store import FILE_COLUMNS, path_exists

STREAM_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("table", T.StringType(), True)])


def raw_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw departure rows as they arrive; ``files_per_batch`` bounds a micro-batch, else it takes all that is there."""
    reader = spark.readStream.schema(STREAM_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_available(writer, checkpoint: str) -> None:
    """Process what has arrived and return."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(path: str):
    """A foreachBatch function storing each batch under batch_id=<id>, replacing a replayed one."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
    return write


def _latest_per_key(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The row of the highest batch id for each key of a batch-keyed update log."""
    log = spark.read.parquet(path)
    latest = F.max_by(F.struct(*[c for c in columns if c not in keys]), "batch_id")
    return log.groupBy(*keys).agg(latest.alias("v")).select(*keys, "v.*")


def run_feature_ingest(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Append the feature rows of newly arrived files to the feature table (exactly once)."""
    features = feature_rows(raw_stream(spark, landing_dir, files_per_batch), holiday_calendar(spark))
    run_available(features.writeStream.format("parquet").option("path", table_path).outputMode("append"), checkpoint)


def read_ingested_features(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*FEATURE_COLUMNS)


def run_delay_rate_by_month(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep flights and delays per (Year, Month) in streaming state; write updated months per batch.

    Late rows count toward their flight month, whichever file brings them;
    the state holds one row per month, so it stays small without a watermark.
    """
    features = feature_rows(raw_stream(spark, landing_dir, files_per_batch), holiday_calendar(spark))
    counts = (features.filter(F.col("Month").isNotNull()).groupBy("Year", "Month")
              .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("Delayed") == 1).alias("delayed")))
    run_available(counts.writeStream.outputMode("update").foreachBatch(_batch_writer(out_path)), checkpoint)


def read_delay_rate_by_month(spark: SparkSession, out_path: str) -> DataFrame:
    latest = _latest_per_key(spark, out_path, ["Year", "Month"], ["Year", "Month", "flights", "delayed"])
    return latest.withColumn("rate", F.col("delayed") / F.col("flights"))


def run_carrier_counts(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep flights and delays per carrier in streaming state; write updated carriers per batch."""
    features = feature_rows(raw_stream(spark, landing_dir, files_per_batch), holiday_calendar(spark))
    counts = (features.filter(F.col("Carrier").isNotNull()).groupBy("Carrier")
              .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("Delayed") == 1).alias("delayed")))
    run_available(counts.writeStream.outputMode("update").foreachBatch(_batch_writer(out_path)), checkpoint)


def read_carrier_having(spark: SparkSession, out_path: str, min_rows: int = 10) -> DataFrame:
    """Current carrier rates, for carriers whose running count exceeds ``min_rows``."""
    latest = _latest_per_key(spark, out_path, ["Carrier"], ["Carrier", "flights", "delayed"])
    return (latest.filter(F.col("flights") > min_rows)
            .select("Carrier", "flights", "delayed", (F.col("delayed") / F.col("flights")).alias("rate")))


def _stored_lines(spark: SparkSession, path: str) -> DataFrame:
    # With declared types, file names that look like numbers stay text.
    return spark.read.schema(T.StructType(STREAM_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])).parquet(path)


def run_dedup(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str, files_per_batch: int | None = None,
              part_lines: int = 500_000) -> None:
    """Pass each delivered line (table, source_file, line_no) once, whenever its repeats arrive.

    New rows are compared with the lines already stored, so no state grows
    with the stream.  Lines are stored by file, and only those of the batch's
    own files are read.  A batch replayed after a restart ignores and replaces
    its own earlier output.
    """
    keys = FILE_COLUMNS + ["line_no"]

    def write(batch: DataFrame, batch_id: int) -> None:
        # Dealt once, by parts of files: repeats meet there, and one task writes one file's lines, or a part of them where they are many.
        part = F.floor(F.col("line_no") / part_lines).alias("part")
        rows = batch.select("*", part).repartition(*FILE_COLUMNS, "part").dropDuplicates([*keys, "part"]).drop("part")
        if path_exists(spark, out_path):
            names = batch.select("source_file").distinct().collect()
            earlier = _stored_lines(spark, out_path).filter((F.col("batch_id") < batch_id) & F.col("source_file").isin([n[0] for n in names]))
            rows = rows.join(earlier.select(*keys), keys, "left_anti")
        rows.write.mode("overwrite").partitionBy(*FILE_COLUMNS).parquet(os.path.join(out_path, f"batch_id={batch_id}"))

    run_available(raw_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(write), checkpoint)


def read_dedup(spark: SparkSession, out_path: str) -> DataFrame:
    return _stored_lines(spark, out_path).select("table", "source_file", "line_no", "dep_delay", "cancelled")


def run_quarantine(spark: SparkSession, landing_dir: str, quarantine_path: str, features_path: str,
                   checkpoint: str, files_per_batch: int | None = None) -> None:
    """Tag arriving rows; tagged rows go to the quarantine table, clean rows on as feature rows.

    Both tables are written per batch id, so a batch replayed after a
    restart replaces its own earlier output.
    """
    # Only what the two tables need is kept while both are written.
    needed = [RAW_NAME[c] for c in [*FEATURE_SOURCES, "Cancelled"]]
    tagged = quarantine_reasons(raw_stream(spark, landing_dir, files_per_batch)).select("source_file", "line_no", "reasons", *needed)
    calendar = holiday_calendar(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        bad = batch.filter(F.size("reasons") > 0).select("source_file", "line_no", "reasons")
        bad.write.mode("overwrite").parquet(os.path.join(quarantine_path, f"batch_id={batch_id}"))
        clean = feature_rows(batch.filter(F.size("reasons") == 0).drop("reasons"), calendar)
        clean.write.mode("overwrite").parquet(os.path.join(features_path, f"batch_id={batch_id}"))
        batch.unpersist()

    run_available(tagged.writeStream.foreachBatch(write), checkpoint)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).select("source_file", "line_no", "reasons")


def run_daily_counts(spark: SparkSession, landing_dir: str, out_path: str, arrivals_path: str,
                     checkpoint: str, files_per_batch: int | None = None) -> None:
    """Flights and delays per real flight date, plus the log of arrived files.

    Late rows sit at most two months later, so a day is final once all files
    of its month and the two after it have arrived; the log tells which have.
    """
    features = feature_rows(raw_stream(spark, landing_dir, files_per_batch), holiday_calendar(spark), lineage=True)
    rows = features.withColumn("flight_date", flight_date("Year", "Month", "Day")).filter(F.col("flight_date").isNotNull())
    counts = rows.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("Delayed") == 1).alias("delayed"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_path, f"batch_id={batch_id}"))

    run_available(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    arrived = raw_stream(spark, landing_dir, files_per_batch).select("source_file").dropDuplicates(["source_file"])
    run_available(arrived.writeStream.format("parquet").option("path", arrivals_path).outputMode("append"),
         checkpoint + "_arrivals")


def read_daily_counts(spark: SparkSession, out_path: str, arrivals_path: str | None = None,
                      expected: DataFrame | None = None) -> DataFrame:
    """Latest counts per flight date; with the arrivals and the ``expected`` files, also whether each day is closed.

    ``expected`` lists every source_file that is to be delivered.  A day stays
    open while one of its month or the two following months is missing.
    """
    latest = _latest_per_key(spark, out_path, ["flight_date"], ["flight_date", "flights", "delayed"])
    if arrivals_path is None or expected is None:
        return latest
    month = F.to_date(F.regexp_extract("source_file", r"/([0-9]{6})", 1), "yyyyMM")
    missing = expected.join(spark.read.parquet(arrivals_path), "source_file", "left_anti").select(month.alias("month"))
    open_months = missing.select(F.explode(F.array(*(F.add_months("month", -k) for k in range(3)))).alias("month")).distinct()
    joined = latest.withColumn("month", F.trunc("flight_date", "month")).join(
        open_months.withColumn("open", F.lit(True)), "month", "left")
    return joined.select("flight_date", "flights", "delayed", F.isnull("open").alias("closed"))


def run_scoring(spark: SparkSession, landing_dir: str, model, out_path: str, checkpoint: str,
                prepare=None, files_per_batch: int | None = None) -> None:
    """Score arriving departures with a fitted pipeline model and append the scored rows.

    ``prepare`` turns feature rows into the model's input columns (for
    example categorical columns as level text).
    """
    features = feature_rows(raw_stream(spark, landing_dir, files_per_batch), holiday_calendar(spark), lineage=True)
    rows = features.filter(F.col("Distance").isNotNull() & F.col("HDays").isNotNull())
    if prepare is not None:
        rows = prepare(rows)
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    out = (scored
           .select("source_file", "line_no", "Year", "Month", "Day", "Carrier", "Origin", "Dest", "Delayed",
                   p.alias("probability"), (p > 0.5).cast("double").alias("prediction")))
    run_available(out.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint)
