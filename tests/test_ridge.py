"""The model learned from a stream equals a plain ridge regression over all rows at once."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctual.ml.ridge import CATEGORIES, CONSTANT, pair_counts
from punctual.plans.features import PREPARE_FEATURES_SQL
from punctual.sources.raw import DepartureTables
from punctual.streaming.learning import TEST_STARTS, read_ridge_report, run_ridge_learning
from tests.conftest import duck


def plain_ridge(rows: list[tuple], start: tuple[int, int]) -> tuple:
    """Sizes, squared error, accuracy and AUC with one dense system over all values; rows are (Year, Delayed, *CATEGORIES)."""
    train, test = [r for r in rows if (r[0], r[2]) < start], [r for r in rows if (r[0], r[2]) >= start]
    if not train or not test:
        return len(train), len(test), None, None, None
    place = {term: i + 1 for i, term in enumerate(sorted({(c, v) for r in train for c, v in enumerate(r[2:]) if v is not None}, key=str))}

    def matrix(part: list[tuple]) -> np.ndarray:
        x = np.zeros((len(part), len(place) + 1))
        x[:, 0] = 1
        for i, row in enumerate(part):
            x[i, [place[term] for term in enumerate(row[2:]) if term in place]] = 1
        return x

    x, labels = matrix(train), np.array([r[1] for r in test])
    weights = np.linalg.solve(x.T @ x + np.diag([0] + [1] * len(place)), x.T @ np.array([r[1] for r in train]))
    scores = matrix(test) @ weights
    late, punctual = np.round(scores[labels == 1], 9), np.round(scores[labels == 0], 9)
    area = np.mean((late[:, None] > punctual) + 0.5 * (late[:, None] == punctual)) if len(late) and len(punctual) else None
    return len(train), len(test), np.mean((scores - labels) ** 2), np.mean((scores >= 0.5) == (labels == 1)), area


def assert_report(found, wanted: list[tuple]) -> None:
    for row, expected in zip(found.collect(), wanted, strict=True):
        assert tuple(row[1:3]) == expected[:2]
        assert tuple(row[3:]) == tuple(v if v is None else pytest.approx(v, abs=1e-6) for v in expected[2:])


def test_learned_in_parts_equals_all_at_once(spark, small_dir, tmp_path):
    landing, learned, later, progress = (str(tmp_path / name) for name in ("landing", "learned", "later", "progress"))
    raw = DepartureTables(spark, small_dir).all_departures(with_table=True)
    # The second part arrives after a restart, earlier flights among it.
    for part in range(2):
        raw.filter(F.pmod(F.xxhash64("source_file"), F.lit(2)) == part).write.mode("append").partitionBy("table").parquet(landing)
        run_ridge_learning(spark, landing, learned, later, progress, files_per_batch=3)
    rows = duck(small_dir).execute(f"""SELECT Year, Delayed, {', '.join(CATEGORIES)} FROM ({PREPARE_FEATURES_SQL})
                                       WHERE Year IS NOT NULL AND Month IS NOT NULL""").fetchall()
    assert_report(read_ridge_report(spark, learned, later), [plain_ridge(rows, start) for start in TEST_STARTS])


def test_splits_without_training_or_test_rows(spark, small_dir, tmp_path):
    raw = DepartureTables(spark, small_dir).all_departures(with_table=True).filter("trim(year) = '2016'")
    starts = [(2016, 1), (2017, 1)]
    for case, table in enumerate((raw, raw.limit(0))):
        landing, learned, later, progress = (str(tmp_path / f"{name}{case}") for name in ("landing", "learned", "later", "progress"))
        table.write.parquet(landing)
        run_ridge_learning(spark, landing, learned, later, progress, starts=starts)
        for row in read_ridge_report(spark, learned, later, starts=starts).collect():
            assert 0 in (row["train_rows"], row["test_rows"]) and tuple(row[3:]) == (None, None, None)


def test_pairs_are_added_up_before_they_are_shuffled(spark):
    rows = [(i % 3, float(i % 2), *(None if (i + c) % 5 == 0 else f"{name}={i % (c + 2)}" for c, name in enumerate(CATEGORIES))) for i in range(200)]
    wanted, late = Counter(), Counter()
    for period, delayed, *terms in rows:
        for a, b in [(CONSTANT, CONSTANT), *combinations([CONSTANT, *terms], 2)]:
            if a is not None and b is not None:
                wanted[period, a, b] += 1
                late[period, a, b] += delayed
    terms = spark.createDataFrame(rows, "period int, Delayed double, " + ", ".join(f"{name} string" for name in CATEGORIES)).repartition(3)
    counts = pair_counts(terms, most_pending=100)
    assert sorted(map(tuple, counts.collect())) == sorted((*pair, n, late[pair]) for pair, n in wanted.items())
    assert "Generate" not in counts._jdf.queryExecution().executedPlan().toString()
