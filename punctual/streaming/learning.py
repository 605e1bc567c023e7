"""A delay model learned from departure files as they arrive.

Each micro-batch adds its counts of values that occur together to the learned
state and sets aside the rows that some split tests on.  Both are stored under
the batch id, so a batch replayed after a restart replaces its own part, and
no file is read again to learn from later ones.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession

from punctual.ml import ridge
from punctual.operators.prepare import feature_rows
from punctual.streaming.jobs import raw_stream, run_available

# First months of the test rows: a year and a half, a year, and half a year of the two years are tested.
TEST_STARTS = [(2015, 7), (2016, 1), (2016, 7)]


def run_ridge_learning(spark: SparkSession, landing_dir: str, learned_path: str, later_path: str, checkpoint: str,
                       starts: list[tuple[int, int]] = TEST_STARTS, files_per_batch: int | None = None) -> None:
    """Learn from newly arrived files, for one split by time at each of ``starts``, earliest first.

    Rows without a year or month belong to no split.  ``starts`` must stay the
    same as long as the stored state is used.
    """
    rows = feature_rows(raw_stream(spark, landing_dir, files_per_batch), None).dropna(subset=["Year", "Month"])
    terms = ridge.with_terms(rows.withColumn("period", ridge.period(starts)))

    def learn(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        ridge.pair_counts(batch).write.mode("overwrite").parquet(os.path.join(learned_path, f"batch_id={batch_id}"))
        batch.filter("period > 0").write.mode("overwrite").parquet(os.path.join(later_path, f"batch_id={batch_id}"))
        batch.unpersist()

    run_available(terms.writeStream.foreachBatch(learn), checkpoint)


def read_ridge_report(spark: SparkSession, learned_path: str, later_path: str,
                      starts: list[tuple[int, int]] = TEST_STARTS) -> DataFrame:
    """How well the model learned so far predicts the later rows of each split; null without training or test rows."""
    found = ridge.judge_splits(spark.read.parquet(learned_path), spark.read.parquet(later_path), len(starts))
    return spark.createDataFrame([(datetime.date(*start, 1), *row) for start, row in zip(starts, found)],
                                 "test_from date, train_rows bigint, test_rows bigint, squared_error double, accuracy double, auc double")
