"""Delay classifiers on Spark ML and their evaluation.

* the predict job's forest: one-hot encoded calendar, hour, carrier and
  destination plus numeric columns, random 70/30 split, ten trees;
* the exploration's year-split models on six numeric features: logistic
  regression with balanced class weights and a fifty-tree forest.

Both fits keep their training rows packed while they run and release them
afterwards.
Metrics come from the confusion counts, computed in one aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.ml.forest import Forest, ForestLearner
from punctual.operators.encode import one_hot_stages, with_string_levels
from punctual.operators.split import class_weights, split_70_30
from punctual.schema import CATEGORICAL_COLUMNS, EXPLORATION_FEATURES, NUMERIC_FEATURE_COLUMNS

DEFAULT_SEED = 42


def dealt(rows: DataFrame, rows_per_partition: int = 250_000) -> DataFrame:
    """The rows in partitions of bounded size, for fits that hold them unpacked: files pack millions of rows into a few megabytes."""
    return rows.repartition(max(1, -(-rows.count() // rows_per_partition)))


def probability_of_delay(col: str = "probability") -> F.Column:
    """Probability of class 1 from an ML probability vector."""
    return vector_to_array(col)[1]


@dataclass
class ForestRun:
    """A fitted encoded forest with its split and scored test rows."""

    model: PipelineModel
    train_rows: int
    test: DataFrame
    scored: DataFrame
    numeric: list[str]


def encoded_forest(features_with_lineage: DataFrame, leaky: bool = True, num_trees: int = 10, max_depth: int = 5,
                   max_bins: int = 32, seed: int = DEFAULT_SEED, feature_subset: str = "auto") -> ForestRun:
    """Fit the predict job's forest on the training side of the 70/30 split and score the test side.

    The whole encoding is learned from training rows only; levels first met
    in test rows leave their block empty instead of failing.  With ``leaky``
    the departure delay itself is a feature (as in the original job), which
    makes the label a threshold of an input.  ``feature_subset``
    says how many slots each split may choose from ('auto' = square root of
    their number); with hundreds of one-hot slots it rarely offers the delay
    column to a split, while 'all' lets every split see it.
    """
    numeric = list(NUMERIC_FEATURE_COLUMNS) if leaky else [c for c in NUMERIC_FEATURE_COLUMNS if c != "Delay"]
    rows = features_with_lineage.filter(F.col("Distance").isNotNull() & F.col("HDays").isNotNull())
    split = with_string_levels(split_70_30(rows, seed))
    train = split.filter(F.col("side") == "train").select(*CATEGORICAL_COLUMNS, *numeric, "Delayed")
    test = split.filter(F.col("side") == "test")
    forest = ForestLearner([f"{c}_idx" for c in CATEGORICAL_COLUMNS], numeric, trees=num_trees, depth=max_depth, bins=max_bins,
                           all_features=feature_subset == "all", seed=seed)
    model = Pipeline(stages=one_hot_stages(CATEGORICAL_COLUMNS, numeric) + [forest]).fit(train)
    scored = model.transform(test).withColumn("p_delay", probability_of_delay())
    scored = scored.withColumn("prediction", (F.col("p_delay") > 0.5).cast("double"))
    return ForestRun(model, model.stages[-1].train_rows, test, scored, numeric)


def accuracy_summary(run: ForestRun, with_majority: bool = False) -> DataFrame:
    """train_rows, test_rows, accuracy, test_error (and majority share) in one row."""
    aggs = [
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("Delayed")).cast("double")).alias("accuracy"),
    ]
    if with_majority:
        aggs.append(F.greatest(F.avg("Delayed"), 1 - F.avg("Delayed")).alias("majority"))
    out = run.scored.agg(*aggs).select(F.lit(run.train_rows).cast("bigint").alias("train_rows"), "*")
    out = out.withColumn("test_error", 1 - F.col("accuracy"))
    cols = ["train_rows", "test_rows", "accuracy", "test_error"] + (["majority"] if with_majority else [])
    return out.select(*cols)


def forest_slot_names(run: ForestRun) -> list[tuple[int, str, str | None]]:
    """(slot, column_name, level) of every slot of the fitted forest's feature vector."""
    indexer = run.model.stages[0]
    slots = []
    for column, labels in zip(CATEGORICAL_COLUMNS, indexer.labelsArray):
        offset = len(slots)
        slots += [(offset + i, column, level) for i, level in enumerate(labels)]
    offset = len(slots)
    slots += [(offset + i, c, None) for i, c in enumerate(run.numeric)]
    return slots


def feature_importances(run: ForestRun) -> list[tuple[int, str, str | None, float]]:
    """Importance of each slot of the fitted forest (zero where it never splits)."""
    importances = run.model.stages[-1].importances
    return [(slot, col, level, float(importances[slot])) for slot, col, level in forest_slot_names(run)]


@dataclass
class YearSplitRun:
    """Scored complete test-year rows of a year-split model."""

    scored: DataFrame


def _year_split_rows(features: DataFrame, train_year: int, test_year: int) -> tuple[DataFrame, DataFrame]:
    complete = F.lit(True)
    for c in EXPLORATION_FEATURES:
        complete = complete & F.col(c).isNotNull()
    rows = features.filter(complete).select(*EXPLORATION_FEATURES, "Delayed", "Year")
    assembler = VectorAssembler(inputCols=EXPLORATION_FEATURES, outputCol="features")
    rows = assembler.transform(rows)
    return rows.filter(F.col("Year") == train_year), rows.filter(F.col("Year") == test_year)


def _scored_columns(scored: DataFrame, at_half_is_delay: bool) -> DataFrame:
    p = probability_of_delay()
    prediction = (p >= 0.5) if at_half_is_delay else (p > 0.5)
    return scored.select(*EXPLORATION_FEATURES, "Delayed", prediction.cast("double").alias("prediction"),
                         p.alias("probability"))


def balanced_logistic_regression(features: DataFrame, train_year: int = 2015, test_year: int = 2016,
                                 inverse_regularisation: float = 1.0, max_iter: int = 100,
                                 tol: float = 1e-6) -> YearSplitRun:
    """Logistic regression with an L2 penalty and balanced class weights, on unscaled features.

    The penalty ``0.5 * |w|^2 / C`` on a weighted sum of losses corresponds to
    Spark's ``regParam = 1 / (C * sum of weights)`` with a pure L2 penalty.
    The weights are those of all rows of the training year, complete or not:
    two numbers, applied as a column expression.
    """
    weights = {r["Delayed"]: r["weight"] for r in class_weights(features, train_year).collect()}
    train, test = _year_split_rows(features, train_year, test_year)
    weight = F.lit(1.0)
    for label, value in weights.items():
        weight = F.when(F.col("Delayed") == label, F.lit(value)).otherwise(weight)
    n = train.agg(F.sum(weight)).first()[0]
    assembler = VectorAssembler(inputCols=EXPLORATION_FEATURES, outputCol="features")
    train = assembler.transform(dealt(train.select(*EXPLORATION_FEATURES, "Delayed"))).select("features", "Delayed", weight.alias("w"))
    lr = LogisticRegression(featuresCol="features", labelCol="Delayed", weightCol="w",
                            regParam=1.0 / (inverse_regularisation * n), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    model = lr.fit(train)
    return YearSplitRun(_scored_columns(model.transform(test), at_half_is_delay=True))


def fit_numeric_forest(features: DataFrame, train_year: int = 2015, test_year: int = 2016, num_trees: int = 50,
                       max_depth: int = 10, least_rows: int = 10,
                       seed: int = DEFAULT_SEED) -> tuple[Forest, DataFrame]:
    """A forest on the six numeric features of the training year, and the test year's rows.

    No leaf has fewer than ``least_rows`` training rows, so that deep trees do not learn small tables by heart.
    """
    train, test = _year_split_rows(features, train_year, test_year)
    learner = ForestLearner([], EXPLORATION_FEATURES, trees=num_trees, depth=max_depth, least_rows=least_rows, seed=seed)
    return learner.fit(train), test


def numeric_forest(features: DataFrame, train_year: int = 2015, test_year: int = 2016, **settings: int) -> YearSplitRun:
    """The test year's rows scored by the forest of :func:`fit_numeric_forest`."""
    model, test = fit_numeric_forest(features, train_year, test_year, **settings)
    return YearSplitRun(_scored_columns(model.transform(test), at_half_is_delay=False))


def confusion_matrix(scored: DataFrame, label: str = "Delayed", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) over {0, 1} x {0, 1}, empty cells as 0 (one aggregation, no join)."""
    cells = [(lab, pred) for lab in (0, 1) for pred in (0, 1)]
    wide = scored.agg(*[
        F.count_if((F.col(label) == lab) & (F.col(prediction) == pred)).alias(f"c{lab}{pred}") for lab, pred in cells
    ])
    pairs = ", ".join(f"CAST({lab} AS DOUBLE), CAST({pred} AS DOUBLE), c{lab}{pred}" for lab, pred in cells)
    return wide.selectExpr(f"stack(4, {pairs}) AS (label, prediction, rows)")


def classification_report(confusion: DataFrame) -> DataFrame:
    """Micro and positive-class precision, recall, F1 and accuracy from confusion counts."""
    def cell(lab: int, pred: int):
        return F.sum(F.when((F.col("label") == lab) & (F.col("prediction") == pred), F.col("rows")).otherwise(0))

    c = confusion.agg(cell(0, 0).alias("tn"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(1, 1).alias("tp"))
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    acc = F.when(total > 0, (F.col("tp") + F.col("tn")) / total).otherwise(F.lit(0.0))
    prec = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(F.lit(0.0))
    rec = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(F.lit(0.0))
    c = c.select(acc.alias("acc"), prec.alias("p"), rec.alias("r"))
    f1 = F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(F.lit(0.0))
    return c.select("acc", "p", "r", f1.alias("f1")).selectExpr(
        "stack(2, 'micro', acc, acc, acc, acc, 'binary', p, r, f1, acc)"
        " AS (average, precision, recall, f1, accuracy)")
