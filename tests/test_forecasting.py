"""Forecasting queries: reference SQL for the histories, counts, bounds and laws for the models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from punctual.ml.histories import RATES, fit_histories
from punctual.plans.features import PREPARE_FEATURES_SQL
from punctual.schema import EXPLORATION_FEATURES


def invented_flights(spark, months):
    """Flights invented for the test, of 2015 and of the first ``months`` of 2016; some lack a rate."""
    draw = lambda seed, values: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(values)).cast("double")
    rows = spark.range(0, 6_000, 1, 2).select(
        F.when(F.col("id") % 2 == 0, 2015).otherwise(2016).alias("Year"), (draw(1, months) + 1).alias("Month"), (draw(2, 28) + 1).alias("Day"),
        (draw(3, 7) + 1).alias("Dow"), draw(4, 24).alias("Hour"), (draw(5, 2_000) + 100).alias("Distance"), draw(6, 30).alias("HDays"),
        F.when(draw(7, 5) > 0, draw(8, 40) / 100).alias("carrier_rate"), (draw(9, 40) / 100).alias("origin_rate"), draw(10, 30).alias("chance"))
    return rows.withColumn("Delayed", (F.col("Hour") + F.col("chance") > 35).cast("double")).drop("chance")


def test_models_fitted_together_equal_models_fitted_alone(spark):
    rows = invented_flights(spark, 3).filter("Year = 2015").withColumn("time", F.col("Day")).cache()
    parts = [rows.filter(F.col("time") < end) for end in (10, 29)]
    sizes = [(part.count(), part.filter("Delayed = 1").count()) for part in parts]
    for part, (n, late), weights in zip(parts, sizes, fit_histories(rows, [10.0, 29.0], sizes), strict=True):
        weight = F.when(F.col("Delayed") == 1, n / late / 2).otherwise(n / (n - late) / 2)
        known = VectorAssembler(inputCols=[*EXPLORATION_FEATURES, *RATES], outputCol="features").transform(part.fillna(late / n, RATES))
        model = LogisticRegression(labelCol="Delayed", weightCol="weight", tol=1e-12).fit(known.withColumn("weight", weight))
        assert weights[:9] == pytest.approx(np.array([model.intercept, *model.coefficients]), rel=1e-3, abs=1e-4)
        assert weights[9] == pytest.approx(weights[7] * late / n)
    rows.unpersist()
