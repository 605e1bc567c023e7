"""Ridge regression of the delayed flag on categories, fitted from counts that can be added up.

Each value of a category is a 0/1 column, so the products of columns that the
least-squares solution needs are counts of rows holding two values together.
Such counts, unlike fitted weights, can be taken from any part of the rows, in
any order, and summed later.  They grow with the pairs of values, not with the
rows.

Several splits by time share one set of counts: each row has a ``period``, the
number of test starts it does not precede.  A row of period p is a test row of
the first p splits and a training row of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.ml.forecasting import aucs
from punctual.sources.feature_store import stored

CATEGORIES = ["Month", "Day", "Dow", "Hour", "Carrier", "Origin", "Dest"]

# Stands for the constant, the column that every row has.
CONSTANT = ""


def period(starts: list[tuple[int, int]]) -> Column:
    """How many of the (year, month) ``starts``, earliest first, a row's month has reached."""
    reached = [(F.col("Year") > year) | ((F.col("Year") == year) & (F.col("Month") >= month)) for year, month in starts]
    return sum((r.cast("int") for r in reached), F.lit(0))


def with_terms(rows: DataFrame) -> DataFrame:
    """``rows`` as their period, label and one term such as ``Hour=7.0`` for each category, null where it is missing."""
    types = dict(rows.dtypes)
    # Zero added makes -0.0 and 0.0 one text.
    value = lambda name: (F.col(name) + 0.0).cast("string") if types[name] == "double" else F.col(name)
    return rows.select("period", "Delayed", *(F.concat(F.lit(f"{name}="), value(name)).alias(name) for name in CATEGORIES))


def pair_counts(terms: DataFrame, most_pending: int = 2_000_000) -> DataFrame:
    """(period, a, b, rows, delayed) for each pair of terms that occur together, the constant being one of them.

    Each task numbers the terms it meets and adds its pairs up as numbers, at
    most about ``most_pending`` at once, so that only its sums are shuffled.
    """
    pairs = [(0, 0)] + [(i, j) for i in range(len(CATEGORIES) + 1) for j in range(i + 1, len(CATEGORIES) + 1)]

    def add_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, sums, pending = {CONSTANT: 0}, [], 0

        def summed() -> list[tuple]:
            keys, rows, delayed = map(np.concatenate, zip(*sums))
            at, found = pd.factorize(keys)
            return [(found, np.bincount(at, rows, len(found)), np.bincount(at, delayed, len(found)))]

        for part in parts:
            codes = [np.zeros(len(part), np.int64)]
            for name in CATEGORIES:
                local, values = pd.factorize(part[name])
                codes.append(np.array([places.setdefault(value, len(places)) for value in values] + [-1], np.int64)[local])
            first, second = (np.concatenate([codes[pair[side]] for pair in pairs]) for side in (0, 1))
            both = (first >= 0) & (second >= 0)
            periods, late = (np.tile(part[name].to_numpy(), len(pairs))[both] for name in ("period", "Delayed"))
            # One number holds the period and the places of both terms.
            sums.append((periods.astype(np.int64) << 56 | first[both] << 28 | second[both], np.ones(both.sum()), late))
            pending += both.sum()
            if pending > max(most_pending, len(sums[0][0])):
                sums, pending = summed(), 0
        if sums:
            names, (keys, rows, delayed) = np.array(list(places), object), summed()[0]
            for at in range(0, len(keys), 100_000):
                some = slice(at, at + 100_000)
                yield pd.DataFrame({"period": keys[some] >> 56, "a": names[keys[some] >> 28 & (1 << 28) - 1], "b": names[keys[some] & (1 << 28) - 1],
                                    "rows": rows[some].astype(np.int64), "delayed": delayed[some]})

    parts = terms.select("period", "Delayed", *CATEGORIES).mapInPandas(add_up, "period int, a string, b string, rows bigint, delayed double")
    return parts.groupBy("period", "a", "b").agg(F.sum("rows").alias("rows"), F.sum("delayed").alias("delayed"))


def ridge_weights(counts: pd.DataFrame, penalty: float = 1.0, tolerance: float = 1e-13) -> pd.DataFrame:
    """(term, weight) with the least squared error plus ``penalty`` times the squared weights, the constant's left out.

    ``counts`` has one row (a, b, rows, delayed) for each pair.  The normal
    equations are solved by conjugate gradients over the counted pairs alone,
    so no square matrix over all terms is built.
    """
    places, terms = pd.factorize(pd.concat([counts["a"], counts["b"]]))
    a, b, size = places[:len(counts)], places[len(counts):], len(terms)
    rows, with_constant = counts["rows"].to_numpy(float), (counts["a"] == CONSTANT).to_numpy()
    # A term's product with itself is its count, which its pair with the constant holds.
    own = np.bincount(b[with_constant], rows[with_constant], size) + penalty * (terms != CONSTANT)
    target = np.bincount(b[with_constant], counts["delayed"].to_numpy(float)[with_constant], size)
    a, b, rows = a[a != b], b[a != b], rows[a != b]

    def product(x: np.ndarray) -> np.ndarray:
        return own * x + np.bincount(a, rows * x[b], size) + np.bincount(b, rows * x[a], size)

    weights, rest = np.zeros(size), target.copy()
    step = scaled = rest / own
    left = first = rest @ scaled
    for _ in range(20 * size):
        if left <= tolerance ** 2 * first:
            break
        moved = product(step)
        length = left / (step @ moved)
        weights, rest = weights + length * step, rest - length * moved
        scaled = rest / own
        left, before = rest @ scaled, left
        step = scaled + left / before * step
    return pd.DataFrame({"term": terms, "weight": weights})


def fit_splits(counts: DataFrame, splits: int) -> DataFrame:
    """(split, term, weight): the model of each split that has training rows, from counts of any number of parts."""
    training = counts.filter(F.col("period") < splits).withColumn("split", F.explode(F.sequence("period", F.lit(splits - 1))))
    summed = training.groupBy("split", "a", "b").agg(F.sum("rows").alias("rows"), F.sum("delayed").alias("delayed"))

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return ridge_weights(group).assign(split=key[0])

    return summed.groupBy("split").applyInPandas(fit, "split int, term string, weight double")


def scored_rows(terms: DataFrame, weights: DataFrame, splits: int) -> DataFrame:
    """(split, Delayed, score) of each test row in each split that has a model; terms unseen in training weigh nothing."""
    names = [f"w{split}" for split in range(splits)]
    by_split = [F.max(F.when(F.col("split") == split, F.col("weight"))).alias(name) for split, name in enumerate(names)]
    # Stored, its size is known, and Spark broadcasts it while it is small.
    wide = stored(weights.groupBy("term").agg(*by_split), "ridge-weights")
    rows = terms.withColumn("constant", F.lit(CONSTANT))
    scores = [F.lit(0.0)] * splits
    for column in ["constant", *CATEGORIES]:
        own = wide.select(F.col("term").alias(column), *(F.col(name).alias(f"{column}_{name}") for name in names))
        rows = rows.join(own, column, "left")
        scores = [score + F.coalesce(f"{column}_{name}", F.lit(0.0)) for score, name in zip(scores, names)]
    # Without a weight for the constant a split has no model.
    of_split = F.array(*(F.struct(F.lit(split).alias("split"), F.when(F.isnotnull(f"constant_{name}"), score).alias("score"))
                         for split, (name, score) in enumerate(zip(names, scores))))
    return (rows.select("period", "Delayed", F.explode(of_split).alias("of")).select("period", "Delayed", "of.*")
            .filter("split < period AND score IS NOT NULL").select("split", "Delayed", "score"))


def judge_splits(counts: DataFrame, later: DataFrame, splits: int) -> list[tuple[int, int, float | None, float | None, float | None]]:
    """(train_rows, test_rows, squared_error, accuracy, auc) of each split; the last three are None without training or test rows.

    ``later`` holds the terms of all rows that are test rows in some split.
    """
    sizes = {r["period"]: r["rows"] for r in
             counts.filter((F.col("a") == CONSTANT) & (F.col("b") == CONSTANT)).groupBy("period").agg(F.sum("rows").alias("rows")).collect()}
    scored = stored(scored_rows(later, fit_splits(counts, splits), splits), "ridge-scores")
    right = (F.col("score") >= 0.5) == (F.col("Delayed") == 1)
    errors = {r["split"]: (r["error"], r["accuracy"]) for r in scored.groupBy("split").agg(
        F.avg((F.col("score") - F.col("Delayed")) ** 2).alias("error"), F.avg(right.cast("double")).alias("accuracy")).collect()}
    areas = aucs(scored, "split", "score")
    return [(sum(n for p, n in sizes.items() if p <= split), sum(n for p, n in sizes.items() if p > split),
             *errors.get(split, (None, None)), areas.get(split))
            for split in range(splits)]
