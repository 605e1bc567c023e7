"""Delay rates that allow for how little is known: out-of-fold rates as features, and rankings by a lower bound."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.operators.ordering import with_position

# The one-sided 95 % point of the normal distribution.
NORMAL_95 = 1.645


def with_out_of_fold_rates(rows: DataFrame, columns: dict[str, list[str]], folds: int = 5, weight: float = 20.0) -> DataFrame:
    """``rows`` with a delay rate for each entry of ``columns``: a new name, and the columns whose values make a level.

    Rows with a ``fold`` (0 to ``folds`` - 1) are training rows.  A row's rates
    come from the training rows of all other folds, for rows without a fold from
    all, so its own ``Delayed`` never enters them.  Rates of rare levels are
    drawn towards the overall rate, as if each level had ``weight`` more rows of
    it; a level never met has just that rate.  Without such rows rates are null.
    """
    known = rows.filter("fold IS NOT NULL")

    def others(columns: list[str]) -> DataFrame:
        """Training rows of each level outside each fold, and how many are delayed; fold -1 is outside none."""
        own = known.groupBy(*columns, "fold").agg(F.count(F.lit(1)).alias("own"), F.sum("Delayed").alias("own_delayed"))
        every = own.groupBy(*columns).agg(F.sum("own").alias("rows"), F.sum("own_delayed").alias("delayed"))
        each = every.withColumn("fold", F.explode(F.array(*map(F.lit, range(-1, folds)))))
        left_out = lambda all_, own: F.col(all_) - F.coalesce(own, F.lit(0))
        return each.join(own, [*columns, "fold"], "left").select(
            *columns, F.col("fold").alias("outside"), left_out("rows", "own").alias("n"), left_out("delayed", "own_delayed").alias("d"))

    outside = F.coalesce("fold", F.lit(-1))
    overall = others([]).select("outside", F.when(F.col("n") > 0, F.col("d") / F.col("n")).alias("overall"))
    found = rows.withColumn("outside", outside).join(overall, "outside", "left")
    for name, level in columns.items():
        rate = (F.coalesce("d", F.lit(0)) + weight * F.col("overall")) / (F.coalesce("n", F.lit(0)) + weight)
        found = found.join(others(level), [*level, "outside"], "left").withColumn(name, rate).drop("n", "d")
    return found.select(*rows.columns, *columns)


def fit_beta_prior(groups: DataFrame, most: float = 1e6) -> tuple[float, float]:
    """The beta distribution (alpha, beta) that best explains the groups' ``delayed`` out of ``flights``.

    Each group has a rate of its own drawn from it; alpha + beta is at most
    ``most``.  The likelihood only depends on how many groups have each number
    of flights, of delayed and of punctual ones.  All flights together bound how
    many different numbers there can be, and only these counts are gathered.
    """
    kinds = {"flights": F.col("flights"), "late": F.col("delayed"), "punctual": F.col("flights") - F.col("delayed")}
    counts = (groups.select(F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), c.alias("number")) for k, c in kinds.items()))).alias("of"))
              .select("of.*").groupBy("kind", "number").count().collect())
    table = {k: np.array([(r["number"], r["count"]) for r in counts if r["kind"] == k], float).reshape(-1, 2) for k in kinds}
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def rising(start: float, kind: str) -> float:
        """Sum over all groups of the logarithm of start * (start + 1) * ... with as many factors as the group's number."""
        number, many = table[kind].T
        return float(many @ (log_gamma(start + number) - math.lgamma(start)))

    def likelihood(log_size: float, odds: float) -> float:
        size, share = math.exp(log_size), 1 / (1 + math.exp(-odds))
        return rising(size * share, "late") + rising(size * (1 - share), "punctual") - rising(size, "flights")

    def best(function, low: float, high: float, steps: int) -> tuple[float, float]:
        """The largest value between two points, and where, by golden sections."""
        section = (math.sqrt(5) - 1) / 2
        a, b = high - section * (high - low), low + section * (high - low)
        at_a, at_b = function(a), function(b)
        for _ in range(steps):
            if at_a < at_b:
                low, a, at_a = a, b, at_b
                b = low + section * (high - low)
                at_b = function(b)
            else:
                high, b, at_b = b, a, at_a
                a = high - section * (high - low)
                at_a = function(a)
        return max((function(x), x) for x in (low, a, b, high))

    of_size = lambda log_size: best(lambda odds: likelihood(log_size, odds), -18.0, 18.0, 32)
    # A coarse look first, as the likelihood may rise towards both ends.
    sizes = np.linspace(-9.0, math.log(most), 24)
    top = int(np.argmax([of_size(s)[0] for s in sizes]))
    log_size = best(lambda s: of_size(s)[0], sizes[max(top - 1, 0)], sizes[min(top + 1, len(sizes) - 1)], 22)[1]
    size, share = min(math.exp(log_size), most), 1 / (1 + math.exp(-of_size(log_size)[1]))
    return size * share, size - size * share


def rank_by_lower_bound(groups: DataFrame, names: list[str], z: float = NORMAL_95) -> DataFrame:
    """``groups`` (``names``, flights, delayed) ranked by how surely they run late, 1 being the surest.

    A group's rate is drawn towards that of all groups, the more the fewer
    flights it has, and it is ranked by the lower end of what its rate may be.
    Ties go by name.  No groups give no rows.
    """
    alpha, beta = fit_beta_prior(groups) if not groups.isEmpty() else (1.0, 1.0)
    size = F.lit(alpha + beta) + F.col("flights")
    rated = (groups.withColumn("alpha", F.lit(alpha)).withColumn("beta", F.lit(beta)).withColumn("rate", (F.col("alpha") + F.col("delayed")) / size)
             .withColumn("low", F.col("rate") - z * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (size + 1))))
    return with_position(rated, F.desc("low"), *names).select(
        (F.col("position") + 1).alias("rank"), *names, "flights", "delayed", "alpha", "beta", "rate", "low")
