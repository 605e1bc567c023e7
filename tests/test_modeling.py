"""Encoding, split and model queries: reference SQL where the result is exact, bounds elsewhere."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from punctual.ml.models import dealt, encoded_forest, numeric_forest
from punctual.operators.split import split_70_30
from punctual.plans import modeling as mq
from punctual.plans import reports as rq
from punctual.plans.common import features
from punctual.plans.features import PREPARE_FEATURES_SQL
from punctual.schema import FEATURE_COLUMNS
from tests.conftest import compare_with_sql, duck

CASES = [
    (mq.split_by_year, mq.SPLIT_BY_YEAR_SQL),
    (mq.class_weights, mq.CLASS_WEIGHTS_SQL),
    (mq.category_index, mq.CATEGORY_INDEX_SQL),
    (mq.one_hot_layout, mq.ONE_HOT_LAYOUT_SQL),
    (mq.numeric_features, mq.NUMERIC_FEATURES_SQL),
    (mq.unseen_test_levels, mq.UNSEEN_TEST_LEVELS_SQL),
    (mq.factorize_codes, mq.FACTORIZE_CODES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, medium_dir, query, sql):
    compare_with_sql(spark, medium_dir, query, sql)


def test_split_70_30_is_whole_disjoint_and_near_30_percent(spark, medium_dir):
    df = mq.split_70_30(spark, medium_dir)
    total = duck(medium_dir).execute(f"SELECT count(*) FROM ({PREPARE_FEATURES_SQL})").fetchone()[0]
    counts = {r.side: r["count"] for r in df.groupBy("side").count().collect()}
    assert counts["train"] + counts["test"] == total
    assert abs(counts["test"] / total - 0.3) <= 4 * math.sqrt(0.21 / total)
    again = {r.side: r["count"] for r in mq.split_70_30(spark, medium_dir).groupBy("side").count().collect()}
    assert again == counts


def test_split_does_not_depend_on_partitioning(spark, small_dir):
    rows = features(spark, small_dir, lineage=True)
    a, b = split_70_30(rows), split_70_30(rows.repartition(3).orderBy("Delay"))
    key = ["Year", "Delay", "Month", "Day", "Hour", "Carrier", "Dest", "side"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))


def test_class_balance_sums_to_label_totals(spark, medium_dir):
    rows = mq.class_balance_by_split(spark, medium_dir).collect()
    totals = dict(duck(medium_dir).execute(f"SELECT Delayed, count(*) FROM ({PREPARE_FEATURES_SQL}) GROUP BY 1").fetchall())
    for label, n in totals.items():
        sides = [r["rows"] for r in rows if r.Delayed == label]
        assert sum(sides) == n
        test = [r["rows"] for r in rows if r.Delayed == label and r.side == "test"][0]
        assert abs(test - 0.3 * n) <= 4 * math.sqrt(0.21 * n)


def test_feature_vector_has_the_slots_of_the_layout(spark, small_dir):
    slots = {(r.column_name, r.level): r.slot for r in mq.one_hot_layout(spark, small_dir).collect()}
    rows = duck(small_dir).execute(
        f"SELECT {', '.join(FEATURE_COLUMNS)} FROM ({PREPARE_FEATURES_SQL}) WHERE Distance IS NOT NULL AND HDays IS NOT NULL").fetchall()
    expected = Counter()
    for row in (dict(zip(FEATURE_COLUMNS, r)) for r in rows):
        levels = [(c, None if row[c] is None else str(row[c])) for c in ("Month", "Day", "Dow", "Hour", "Carrier", "Dest")]
        vector = {slots[level]: 1.0 for level in levels if level[1] is not None}
        vector |= {slots[c, None]: row[c] for c in ("Delay", "Distance", "HDays") if row[c]}
        expected[row["Delayed"], tuple(sorted(vector.items()))] += 1
    found = mq.feature_vector(spark, small_dir).collect()
    assert {len(r.features) for r in found} == {len(slots)}
    assert Counter((r.label, tuple((i, v) for i, v in enumerate(r.features) if v)) for r in found) == expected


def test_forests_do_not_depend_on_the_layout_of_their_rows(spark, small_dir):
    rows = features(spark, small_dir, lineage=True)
    spread = rows.repartition(7).orderBy("Delay")
    shown = lambda scored: sorted(map(tuple, scored.select("Delay", "Distance", "probability_of_1", "prediction").collect()))
    first, second = (encoded_forest(r).scored.withColumnRenamed("p_delay", "probability_of_1") for r in (rows, spread))
    assert shown(first) == shown(second)
    first, second = (numeric_forest(r, num_trees=5).scored for r in (rows, spread))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_profiles_read_no_calendar(spark, small_dir):
    for query in (rq.carrier_having, rq.delay_rate_by_hour):
        plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "day_of_month" not in plan


def test_leaky_forest_beats_the_honest_one(spark, small_dir):
    leaky = mq.rf_delay_classifier(spark, small_dir).collect()[0]
    honest = mq.rf_honest_classifier(spark, small_dir).collect()[0]
    assert leaky.accuracy > honest.accuracy
    assert abs(leaky.test_error - (1 - leaky.accuracy)) < 1e-12
    assert leaky.train_rows == honest.train_rows and leaky.test_rows == honest.test_rows


def test_leak_is_near_perfect_when_every_split_sees_the_delay(spark, small_dir):
    out = mq.rf_delay_classifier(spark, small_dir, feature_subset="all").collect()[0]
    assert out.accuracy >= 0.95


def test_honest_forest_not_worse_than_majority(spark, small_dir):
    out = mq.rf_honest_classifier(spark, small_dir).collect()[0]
    assert out.accuracy >= out.majority - 0.005
    assert out.accuracy <= 0.95


def test_rf_predictions_consistent(spark, small_dir):
    df = mq.rf_predictions(spark, small_dir)
    bad = df.filter((F.col("prediction") == 1.0) != (F.col("probability") > 0.5)).count()
    assert bad == 0
    assert df.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_feature_importance_sums_to_one_and_delay_leads(spark, small_dir):
    rows = mq.feature_importance(spark, small_dir).collect()
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    top = max(rows, key=lambda r: r.importance)
    assert top.column_name == "Delay" and top.level is None
    assert [r.slot for r in rows] == list(range(len(rows)))


def test_confusion_and_report(spark, small_dir):
    cm = mq.confusion_matrix(spark, small_dir, model="lr").collect()
    assert len(cm) == 4
    cells = {(r.label, r.prediction): r["rows"] for r in cm}
    rep = {r.average: r for r in mq.classification_report(spark, small_dir, model="lr").collect()}
    tn, fp, fn, tp = cells[(0.0, 0.0)], cells[(0.0, 1.0)], cells[(1.0, 0.0)], cells[(1.0, 1.0)]
    acc = (tp + tn) / (tn + fp + fn + tp)
    assert rep["micro"].precision == pytest.approx(acc) and rep["micro"].f1 == pytest.approx(acc)
    assert rep["binary"].precision == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
    assert rep["binary"].recall == pytest.approx(tp / (tp + fn) if tp + fn else 0.0)
    complete = duck(small_dir).execute(
        f"SELECT Delayed, count(*) FROM ({PREPARE_FEATURES_SQL}) WHERE Year = 2016 AND Month IS NOT NULL AND Day IS NOT NULL"
        " AND Dow IS NOT NULL AND Hour IS NOT NULL AND Distance IS NOT NULL AND HDays IS NOT NULL GROUP BY 1").fetchall()
    for label, n in complete:
        assert cells[(label, 0.0)] + cells[(label, 1.0)] == n


def test_lr_balanced_accuracy(spark, medium_dir):
    df = mq.lr_predictions(spark, medium_dir)
    recalls = df.groupBy("Delayed").agg(F.avg((F.col("prediction") == F.col("Delayed")).cast("double")).alias("r")).collect()
    assert sum(r.r for r in recalls) / len(recalls) >= 0.55
    assert df.filter((F.col("prediction") == 1.0) != (F.col("probability") >= 0.5)).count() == 0


def test_rf50_not_worse_than_majority(spark, medium_dir):
    df = mq.rf50_predictions(spark, medium_dir)
    acc, rate = df.select(F.avg((F.col("prediction") == F.col("Delayed")).cast("double")), F.avg("Delayed")).first()
    assert acc >= max(rate, 1 - rate) - 0.01


HOUR_RULE_SQL = f"""
WITH f AS ({PREPARE_FEATURES_SQL}),
rates AS (SELECT Hour, avg(Delayed) AS rate FROM f WHERE Year = 2015 GROUP BY Hour),
overall AS (SELECT avg(Delayed) AS base FROM f WHERE Year = 2015),
scored AS (
  SELECT f.Delayed AS label,
         CASE WHEN coalesce(r.rate >= (SELECT base FROM overall), false) THEN 1.0 ELSE 0.0 END AS prediction
  FROM f LEFT JOIN rates r ON f.Hour IS NOT DISTINCT FROM r.Hour WHERE f.Year = 2016
)
SELECT l, p, (SELECT count(*) FROM scored WHERE label = l AND prediction = p)
FROM (VALUES (0.0), (1.0)) a(l), (VALUES (0.0), (1.0)) b(p)
"""


def _hour_rule_scores(spark, folder):
    """Test rows of the year split scored by a fixed rule: delayed when the hour's training rate is at least
    the overall training rate."""
    rows = features(spark, folder)
    train = rows.filter(F.col("Year") == 2015)
    everything = Window.partitionBy()
    rates = train.groupBy("Hour").agg(F.count(F.lit(1)).alias("n"), F.sum("Delayed").alias("d")).select(
        "Hour", (F.col("d") / F.col("n")).alias("rate"),
        (F.sum("d").over(everything) / F.sum("n").over(everything)).alias("base"))
    test = rows.filter(F.col("Year") == 2016)
    scored = test.join(rates, test["Hour"].eqNullSafe(rates["Hour"]), "left")
    above = F.coalesce(F.col("rate") >= F.col("base"), F.lit(False))
    return scored.select("Delayed", F.when(above, 1.0).otherwise(0.0).alias("prediction"))


def test_metrics_of_a_rule_predictor_match_sql_and_spark_evaluator(spark, medium_dir):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    from punctual.ml.models import classification_report, confusion_matrix
    scored = _hour_rule_scores(spark, medium_dir).cache()
    cm = confusion_matrix(scored)
    cells = {(r.label, r.prediction): r["rows"] for r in cm.collect()}
    expected = {(l, p): n for l, p, n in duck(medium_dir).execute(HOUR_RULE_SQL).fetchall()}
    assert cells == expected
    assert cells[(1.0, 1.0)] > 0 and cells[(0.0, 0.0)] > 0
    rep = {r.average: r for r in classification_report(cm).collect()}
    evaluate = MulticlassClassificationEvaluator(labelCol="Delayed", predictionCol="prediction")
    assert rep["micro"].accuracy == pytest.approx(evaluate.evaluate(scored, {evaluate.metricName: "accuracy"}))
    for metric, field in (("precisionByLabel", "precision"), ("recallByLabel", "recall")):
        value = evaluate.evaluate(scored, {evaluate.metricName: metric, evaluate.metricLabel: 1.0})
        assert rep["binary"][field] == pytest.approx(value)
    p, r = rep["binary"].precision, rep["binary"].recall
    assert rep["binary"].f1 == pytest.approx(2 * p * r / (p + r))
    scored.unpersist()


def test_rows_packed_in_one_file_are_fitted_in_bounded_partitions(spark, tmp_path):
    spark.range(10_000).coalesce(1).write.parquet(str(tmp_path / "rows"))
    sizes = dealt(spark.read.parquet(str(tmp_path / "rows")), 1_000).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) <= 1_100
