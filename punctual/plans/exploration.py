"""The exploration end to end, and its unfinished one-hot step, as Spark jobs.

The exploration works on one origin airport of a capped two-year read: it
counts flights and delays, profiles the delay rate by month, hour and
carrier, looks up each day's holiday distance, splits by year and fits a
balanced logistic regression and a fifty-tree forest.  Every step here runs
on Spark over the whole frame; results come back as one long report table.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions import hour_of_day
from punctual.ml import models
from punctual.operators import encode, profiles
from punctual.operators.calendar import attach_hdays
from punctual.operators.split import class_weights
from punctual.plans.common import calendar, features
from punctual.plans.features import exploration_frame_with_order
from punctual.sources.feature_store import stored

REPORT_SCHEMA = "section string, item string, metric string, value double"


def exploration_features(spark: SparkSession, tables_dir: str, n: int = 2_500_000,
                         origin: str | None = None) -> DataFrame:
    """The exploration frame with Hour, holiday distance and a 0/1 label, keeping its file order."""
    frame = exploration_frame_with_order(spark, tables_dir, n, origin)
    frame = frame.withColumn("Hour", hour_of_day("CRSDepTime")).withColumn("Delayed", F.col("Delayed").cast("double"))
    return attach_hdays(frame, calendar(spark))


def _long(df: DataFrame, section: str, item: F.Column, metrics: list[str]) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), pairs.alias("p")).select(
        "section", "item", "p.metric", "p.value")


def _model_sections(name: str, scored: DataFrame) -> list[DataFrame]:
    confusion = models.confusion_matrix(scored)
    report = models.classification_report(confusion)
    cells = F.concat_ws(",", F.col("label").cast("int").cast("string"), F.col("prediction").cast("int").cast("string"))
    return [
        _long(confusion, f"confusion_{name}", cells, ["rows"]),
        _long(report, f"report_{name}", F.col("average"), ["precision", "recall", "f1", "accuracy"]),
    ]


def exploration_report(spark: SparkSession, tables_dir: str, n: int = 2_500_000, origin: str | None = None,
                       forest_depth: int = 10) -> DataFrame:
    """Totals, profiles and year-split model reports of the exploration, as (section, item, metric, value)."""
    frame = exploration_features(spark, tables_dir, n, origin).cache()
    delayed_bool = frame.withColumn("Delayed", F.col("Delayed") == 1)
    parts = [
        _long(profiles.totals(delayed_bool), "totals", F.lit(None), ["flights", "delayed"]),
        _long(profiles.delay_rate_by_month(frame), "delay_rate_by_month", F.col("Month"), ["flights", "rate"]),
        _long(profiles.delay_rate_by_hour(frame), "delay_rate_by_hour", F.col("Hour"), ["flights", "rate"]),
        _long(profiles.top_carriers(frame), "top_carriers", F.col("Carrier"), ["rank", "flights", "rate"]),
        _long(profiles.delay_rate_by_holiday_distance(frame), "delay_rate_by_holiday_distance", F.col("HDays"),
              ["flights", "rate"]),
    ]
    parts += _model_sections("lr", models.balanced_logistic_regression(frame).scored)
    parts += _model_sections("rf50", models.numeric_forest(frame, max_depth=forest_depth).scored)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encoded_categorical_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-split logistic regression on one-hot calendar columns and factorized carrier/origin/destination.

    All feature rows take part.  Carrier, Origin and Dest get first-appearance
    codes (missing = -1), joined back to the rows.  Every categorical index is
    shifted by one so that a missing value is its own level 0.  The encoded
    rows are stored once and read for the weights, the fit and the scores.
    Returns the model's micro and delayed-class report.
    """
    frame = features(spark, tables_dir, lineage=True, hdays=False).withColumn("table_order", F.lit(0))
    codes = stored(encode.factorize_codes(frame), "value-codes")
    for c in ("Carrier", "Origin", "Dest"):
        table = codes.filter(F.col("column_name") == c).select(F.col("value").alias(f"{c}_value"), F.col("code").alias(f"{c}_code"))
        frame = frame.join(table, frame[c].eqNullSafe(table[f"{c}_value"]), "left").drop(f"{c}_value")
    cats = ["Month", "Day", "Dow", "Hour", "Carrier_code", "Origin_code", "Dest_code"]
    idx = [f"{c}_i" for c in cats]
    levels = [F.coalesce(F.col(c) + 1, F.lit(0)).cast("double").alias(i) for c, i in zip(cats, idx)]
    frame = stored(frame.filter(F.col("Year").isin(2015, 2016)).select("Year", "Delayed", *levels), "encoded-rows")
    train = frame.filter(F.col("Year") == 2015)
    test = frame.filter(F.col("Year") == 2016)
    weights = {r["Delayed"]: r["weight"] for r in class_weights(frame, 2015).collect()}
    total = train.count()
    train = models.dealt(train.select("Delayed", *idx))
    weight = F.lit(1.0)
    for label, value in weights.items():
        weight = F.when(F.col("Delayed") == label, F.lit(value)).otherwise(weight)
    encoder = OneHotEncoder(inputCols=idx, outputCols=[f"{c}_v" for c in cats], dropLast=False, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in cats], outputCol="features")
    enc_model = encoder.fit(train)
    train_v = assembler.transform(enc_model.transform(train)).select("features", "Delayed", weight.alias("w"))
    lr = LogisticRegression(featuresCol="features", labelCol="Delayed", weightCol="w",
                            regParam=1.0 / max(total, 1), elasticNetParam=0.0, maxIter=200)
    model = lr.fit(train_v)
    scored = model.transform(assembler.transform(enc_model.transform(test)))
    scored = scored.withColumn("prediction", (models.probability_of_delay() >= 0.5).cast("double"))
    return models.classification_report(models.confusion_matrix(scored))
