"""Nearest events, delay chains, out-of-fold rates, rankings, searches and importances."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from punctual.ml.models import fit_numeric_forest
from punctual.ml.permutation import permutation_importance
from punctual.operators import rates
from punctual.operators.events import with_nearest_events
from punctual.operators.ordering import with_position
from punctual.plans import features as fq
from punctual.plans import insights as iq
from punctual.plans.common import features
from punctual.schema import EXPLORATION_FEATURES
from punctual.sources import searchable
from tests.conftest import compare_with_sql, data_root, duck


@pytest.mark.parametrize("name", ["cancellations_around_departure", "delay_chains", "out_of_fold_delay_rates"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_match_their_sql(spark, folder, name):
    compare_with_sql(spark, os.path.join(data_root(), folder), getattr(iq, name), getattr(iq, f"{name.upper()}_SQL"))


def test_nearest_events_equal_brute_force(spark):
    draw = random.Random(1)
    # One key holds a third of all rows; some have no key or no time.
    keys = lambda: draw.choice(["hot", "hot", "a", "b", "c", None])
    times = lambda: draw.choice([None, *range(-60, 60)])
    rows, events = [(i, keys(), times()) for i in range(600)], [(keys(), times()) for _ in range(60)]
    found = with_nearest_events(spark.createDataFrame(rows, "id int, key string, time long"),
                                spark.createDataFrame(events, "key string, time long"), "key", "time", stretch=7)
    expected = {}
    for i, key, time in rows:
        near = [t - time for k, t in events if k == key and None not in (k, t, time)] if key else []
        expected[i] = (min((-t for t in near if t <= 0), default=None), min((t for t in near if t >= 0), default=None))
    assert {r["id"]: (r["since"], r["until"]) for r in found.collect()} == expected


def test_positions_have_no_gaps(spark):
    rows = spark.range(1000).select((F.col("id") * 37 % 101).alias("key")).repartition(7)
    found = sorted(with_position(rows, F.desc("key")).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in found] == list(range(1000))
    assert [r["key"] for r in found] == sorted((r["key"] for r in found), reverse=True)


def test_own_label_never_changes_own_rate(spark):
    rows = [(i, i % 5 if i < 80 else None, float(i % 3 == 0), f"c{i % 7}") for i in range(100)]
    schema = "id int, fold int, Delayed double, Carrier string"
    coded = lambda rows: {r["id"]: r["rate"] for r in rates.with_out_of_fold_rates(
        spark.createDataFrame(rows, schema), {"rate": ["Carrier"]}).collect()}
    flipped = lambda one: coded([(i, fold, 1 - late if i == one else late, c) for i, fold, late, c in rows])
    before, after = coded(rows), flipped(10)
    assert before[10] == after[10] and before[11] != after[11]
    # Test rows change nobody's rate.
    assert flipped(90) == before
    assert set(coded([(1, None, 1.0, "a")]).values()) == {None}


def test_beta_prior_is_the_most_likely(spark):
    draw = random.Random(7)
    groups = []
    for i in range(400):
        flights, rate = draw.choice([1, 2, 5, 40, 300]), draw.betavariate(6, 18)
        groups.append((f"r{i}", flights, sum(draw.random() < rate for _ in range(flights)), rate))
    table = spark.createDataFrame(groups, "name string, flights long, delayed long, real double").cache()
    alpha, beta = rates.fit_beta_prior(table)

    def likelihood(a: float, b: float) -> float:
        log_beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
        return sum(log_beta(a + d, b + n - d) - log_beta(a, b) for _, n, d, _ in groups)

    best = max(likelihood(a / 4, b / 2) for a in range(4, 60) for b in range(10, 80))
    assert likelihood(alpha, beta) > best - 0.01
    # Fewer punctual routes lead the ranking than by the raw rate.
    real = {name: rate for name, _, _, rate in groups}
    ranked = [r["name"] for r in sorted(rates.rank_by_lower_bound(table.drop("real"), ["name"]).collect(), key=lambda r: r["rank"])]
    raw = [g[0] for g in sorted(groups, key=lambda g: -g[2] / g[1])]
    top = lambda names: sum(real[n] for n in names[:40])
    assert len(ranked) == 400 and top(ranked) > top(raw)
    assert rates.rank_by_lower_bound(table.drop("real").limit(0), ["name"]).count() == 0


def test_searchable_table_keeps_rows_and_reads_few_parts(spark, medium_dir, tmp_path):
    path = str(tmp_path / "searchable")
    searchable.write_searchable_table(features(spark, medium_dir).limit(10), path, 5)
    found = iq.searchable_feature_table(spark, medium_dir, path, part_rows=400).collect()
    stored, expected = searchable.read_searchable_table(spark, path), fq.prepare_features(spark, medium_dir)
    assert stored.drop("flight_date").exceptAll(expected).isEmpty() and stored.count() == expected.count()
    parts = {r["parts"] for r in found}.pop()
    assert parts <= 10 + 2 * expected.count() / 400
    assert spark.read.parquet(f"{path}/index").filter("rows > 400").isEmpty()
    for column in searchable.SEARCHED:
        shares = [r["parts_read"] / parts for r in found if r["column_name"] == column]
        assert sum(shares) / len(shares) <= 2.5 / parts ** (1 / 3)
        value = max((r for r in found if r["column_name"] == column), key=lambda r: r["flights"])
        rows = searchable.find_flights(spark, path, column, value["value"])
        assert rows.count() == value["flights"] and len(rows.inputFiles()) == value["parts_read"]
    assert searchable.find_flights(spark, path, "Origin", "nowhere").count() == 0


def test_permutation_importance(spark, medium_dir):
    model, test = fit_numeric_forest(features(spark, medium_dir), num_trees=20, max_depth=6)
    found = {name: row for name, *row in permutation_importance(model, test, EXPLORATION_FEATURES)}
    assert list(found) == EXPLORATION_FEATURES
    assert max(found, key=lambda name: found[name][2]) == "Hour" and found["Hour"][2] > 0.03
    assert len({auc for auc, *_ in found.values()}) == 1
    same = {name: row for name, *row in permutation_importance(model, test.withColumn("Month", F.lit(3.0)), EXPLORATION_FEATURES)}
    assert abs(same["Month"][2]) < 1e-9
    assert permutation_importance(model, test.filter("Delayed = 1"), EXPLORATION_FEATURES)[0][1:] == (None, None, None)
