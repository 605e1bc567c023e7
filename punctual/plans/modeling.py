"""Encoding, split and model queries: the predict job and the exploration's models.

Each function takes a session and the folder holding the tables.  Models are
fitted on the tables as they are at the time of the call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.ml import models
from punctual.operators import encode
from punctual.operators import split as splits
from punctual.plans.common import features
from punctual.plans.features import exploration_frame_with_order
from punctual.plans.sql_text import FEATURE_CTES_SQL, number_sql, with_features
from punctual.plans.store import stored_features, write_features
from punctual.sources import feature_store as store

def split_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the 2015 training part and the 2016 test part."""
    return splits.split_by_year(features(spark, tables_dir, hdays=False))


SPLIT_BY_YEAR_SQL = with_features("""
SELECT side, year, rows, delayed, CASE WHEN rows > 0 THEN delayed / rows END AS rate FROM (
  SELECT 'train' AS side, 2015 AS year, CAST(count(*) FILTER (WHERE Year = 2015) AS BIGINT) AS rows,
         CAST(count(*) FILTER (WHERE Year = 2015 AND Delayed = 1) AS BIGINT) AS delayed FROM features
  UNION ALL
  SELECT 'test', 2016, CAST(count(*) FILTER (WHERE Year = 2016) AS BIGINT),
         CAST(count(*) FILTER (WHERE Year = 2016 AND Delayed = 1) AS BIGINT) FROM features)
""")


def split_70_30(spark: SparkSession, tables_dir: str, seed: int = models.DEFAULT_SEED) -> DataFrame:
    """Every feature row with a seeded random side, about 70 % 'train' and 30 % 'test'."""
    rows = splits.split_70_30(features(spark, tables_dir, lineage=True), seed)
    return rows.drop("source_file", "line_no")


def class_balance_by_split(spark: SparkSession, tables_dir: str, seed: int = models.DEFAULT_SEED) -> DataFrame:
    """Label counts on each side of the seeded 70/30 split."""
    return splits.class_balance_by_split(splits.split_70_30(features(spark, tables_dir, lineage=True, hdays=False), seed))


def class_weights(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    """Balanced class weights of the delayed label in the training year."""
    return splits.class_weights(features(spark, tables_dir, hdays=False), year)


CLASS_WEIGHTS_SQL = with_features("""
SELECT Delayed, CAST(count(*) AS BIGINT) AS rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM features WHERE Year = 2015 GROUP BY Delayed
""")


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency rank of every level of the categorical feature columns."""
    return encode.category_index(features(spark, tables_dir, hdays=False))


_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM features WHERE {c} IS NOT NULL"
    for c in ["Month", "Day", "Dow", "Hour", "Carrier", "Dest"]
)

CATEGORY_INDEX_SQL = with_features(f"""
SELECT column_name, level, CAST(count(*) AS BIGINT) AS rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level) - 1 AS INTEGER) AS index
FROM ({_LEVELS_SQL}) GROUP BY column_name, level
""")


def one_hot_layout(spark: SparkSession, tables_dir: str, with_origin: bool = False) -> DataFrame:
    """Slot of every categorical level (all kept) and of the numeric columns in the feature vector."""
    columns = ["Month", "Day", "Dow", "Hour", "Carrier", "Dest"] + (["Origin"] if with_origin else [])
    index = encode.category_index(features(spark, tables_dir, hdays=False), columns)
    return encode.one_hot_layout(index, columns)


ONE_HOT_LAYOUT_SQL = with_features(f"""
, idx AS (
  SELECT column_name, level,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level) - 1 AS INTEGER) AS index
  FROM ({_LEVELS_SQL}) GROUP BY column_name, level
), blocks AS (
  SELECT column_name, count(*) AS width,
         list_position(['Month', 'Day', 'Dow', 'Hour', 'Carrier', 'Dest'], column_name) AS block
  FROM idx GROUP BY column_name
), offsets AS (
  SELECT column_name, width, coalesce(sum(width) OVER (ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM blocks
)
SELECT CAST(o.off + i.index AS INTEGER) AS slot, i.column_name, i.level, i.index
FROM idx i JOIN offsets o USING (column_name)
UNION ALL
SELECT CAST((SELECT sum(width) FROM blocks) + n.i AS INTEGER), n.c, NULL, NULL
FROM (VALUES (0, 'Delay'), (1, 'Distance'), (2, 'HDays')) n(i, c)
""")


def factorize_codes(spark: SparkSession, tables_dir: str, n: int = 2_500_000, origin: str | None = None) -> DataFrame:
    """First-appearance codes of carrier, origin and destination in the exploration frame."""
    return encode.factorize_codes(exploration_frame_with_order(spark, tables_dir, n, origin))


def numeric_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploration's numeric feature matrix with its label, side and completeness flag."""
    return encode.numeric_features(features(spark, tables_dir))


NUMERIC_FEATURES_SQL = with_features("""
SELECT CASE WHEN Year = 2015 THEN 'train' ELSE 'test' END AS side, Month, Day, Dow, Hour, Distance, HDays,
       Delayed AS label,
       (Month IS NOT NULL AND Day IS NOT NULL AND Dow IS NOT NULL AND Hour IS NOT NULL
        AND Distance IS NOT NULL AND HDays IS NOT NULL) AS complete
FROM features WHERE Year IN (2015, 2016)
""")


def feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature row as its label and dense one-hot plus numeric feature array."""
    return encode.feature_vector(features(spark, tables_dir))


def unseen_test_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier, destination and origin levels of the test year never seen in the training year."""
    return splits.unseen_test_levels(features(spark, tables_dir, hdays=False))


UNSEEN_TEST_LEVELS_SQL = with_features("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS test_rows FROM features "
    f"WHERE Year = 2016 AND {c} IS NOT NULL AND {c} NOT IN "
    f"(SELECT {c} FROM features WHERE Year = 2015 AND {c} IS NOT NULL) GROUP BY {c}"
    for c in ["Carrier", "Dest", "Origin"]
))


def _forest(spark: SparkSession, tables_dir: str, leaky: bool, seed: int) -> models.ForestRun:
    return models.encoded_forest(stored_features(spark, tables_dir, lineage=True), leaky=leaky, seed=seed)


def predict_job(spark: SparkSession, feature_table: str, leaky: bool = True, seed: int = models.DEFAULT_SEED,
                show: bool = True, feature_subset: str = "auto") -> DataFrame:
    """The predict job on a stored feature table: encode, split 70/30, fit ten trees, report accuracy.

    With ``show`` it prints five input rows, ten scored rows and the fitted
    forest's summary, as the job's log.
    """
    table = store.read_feature_table(spark, feature_table, lineage=True)
    if show:
        store.preview(table.drop("source_file", "line_no"), 5).show()
    run = models.encoded_forest(table, leaky=leaky, seed=seed, feature_subset=feature_subset)
    if show:
        run.scored.select("Delayed", "prediction", "p_delay", "features").show(10)
        print(run.model.stages[-1])
    return models.accuracy_summary(run, with_majority=not leaky)


def rf_delay_classifier(spark: SparkSession, tables_dir: str, seed: int = models.DEFAULT_SEED,
                        feature_subset: str = "auto") -> DataFrame:
    """The predict job end to end on the stored feature table of ``tables_dir``."""
    return predict_job(spark, write_features(spark, tables_dir), leaky=True, seed=seed, feature_subset=feature_subset)


def rf_honest_classifier(spark: SparkSession, tables_dir: str, seed: int = models.DEFAULT_SEED) -> DataFrame:
    """The predict job without the departure delay among the features."""
    return models.accuracy_summary(_forest(spark, tables_dir, False, seed), with_majority=True)


def rf_predictions(spark: SparkSession, tables_dir: str, seed: int = models.DEFAULT_SEED) -> DataFrame:
    """Scored test rows of the predict job's forest."""
    run = _forest(spark, tables_dir, True, seed)
    return run.scored.select("Delayed", "prediction", F.col("p_delay").alias("probability"), "Delay", "Carrier", "Dest")


def feature_importance(spark: SparkSession, tables_dir: str, seed: int = models.DEFAULT_SEED) -> DataFrame:
    """Importance of each slot of the predict job's forest, named by column and level."""
    run = _forest(spark, tables_dir, True, seed)
    return spark.createDataFrame(models.feature_importances(run),
                                 "slot int, column_name string, level string, importance double")


def _year_model(spark: SparkSession, tables_dir: str, model: str) -> models.YearSplitRun:
    if model == "lr":
        return models.balanced_logistic_regression(stored_features(spark, tables_dir))
    if model == "rf50":
        return models.numeric_forest(stored_features(spark, tables_dir))
    raise ValueError(f"unknown model {model!r}: use 'lr' or 'rf50'")


def lr_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2016 delays predicted by a balanced logistic regression fitted on 2015."""
    return _year_model(spark, tables_dir, "lr").scored


def rf50_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2016 delays predicted by a fifty-tree forest fitted on 2015."""
    return _year_model(spark, tables_dir, "rf50").scored


def confusion_matrix(spark: SparkSession, tables_dir: str, model: str = "lr") -> DataFrame:
    """Label-by-prediction counts of a year-split model's test rows."""
    return models.confusion_matrix(_year_model(spark, tables_dir, model).scored)


def classification_report(spark: SparkSession, tables_dir: str, model: str = "lr") -> DataFrame:
    """Micro and delayed-class precision, recall, F1 and accuracy of a year-split model."""
    return models.classification_report(confusion_matrix(spark, tables_dir, model))


FACTORIZE_CODES_SQL = f"""
WITH {FEATURE_CTES_SQL},
capped AS (
  SELECT *, 0 AS table_order FROM departures_2015
  UNION ALL
  SELECT *, 1 AS table_order FROM (SELECT * FROM departures_2016 ORDER BY source_file, line_no LIMIT 2500000)
),
frame AS (
  SELECT unique_carrier AS Carrier, origin AS Origin, dest AS Dest, table_order, source_file, line_no
  FROM capped
  WHERE origin = (SELECT origin FROM raw GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)
    AND {number_sql('dep_delay')} IS NOT NULL
)
, pairs AS (
  SELECT 'Carrier' AS column_name, Carrier AS value, table_order, source_file, line_no FROM frame
  UNION ALL SELECT 'Origin', Origin, table_order, source_file, line_no FROM frame
  UNION ALL SELECT 'Dest', Dest, table_order, source_file, line_no FROM frame
), firsts AS (
  SELECT column_name, value, min((table_order, source_file, line_no)) AS pos FROM pairs GROUP BY ALL
)
SELECT column_name, value,
       CAST(CASE WHEN value IS NULL THEN -1
            ELSE row_number() OVER (PARTITION BY column_name, value IS NULL ORDER BY pos) - 1 END AS INTEGER) AS code,
       CASE WHEN value IS NOT NULL THEN pos[2] END AS first_source_file,
       CASE WHEN value IS NOT NULL THEN pos[3] END AS first_line_no
FROM firsts
"""
