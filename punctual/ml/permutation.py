"""What a fitted model loses on unseen rows when one feature is shuffled among them."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.ml.forecasting import auc
from punctual.ml.models import DEFAULT_SEED, probability_of_delay
from punctual.operators.ordering import with_position
from punctual.sources.feature_store import stored


def permutation_importance(model: Transformer, test: DataFrame, features: list[str], seed: int = DEFAULT_SEED) -> list[tuple]:
    """(feature, auc, shuffled_auc, loss) for each of ``features``; all None where the test rows lack a label.

    Rows are put in two random orders, and each row meets the one that has its
    place in the other.  For every feature, the model scores the rows once more
    with that feature's value taken from the row met.
    """
    in_random_order = lambda rows, by: with_position(rows.withColumn("_draw", F.xxhash64(F.lit(by), *rows.columns)), "_draw").drop("_draw")
    own = F.array(*features).alias("own")
    rows = stored(test.select(own, "Delayed"), "test-rows")
    met = in_random_order(rows, seed).join(in_random_order(rows.select(F.col("own").alias("other")), seed + 1), "position")
    places = range(len(features))
    values = lambda shuffled: F.array(*(F.col("other" if at == shuffled else "own")[at] for at in places))
    versions = [F.struct(F.lit(i).alias("shuffled"), values(i).alias("values")) for i in range(-1, len(features))]
    asked = met.select("Delayed", F.explode(F.array(*versions)).alias("as")).select(
        "Delayed", "as.shuffled", *[F.col("as.values")[at].alias(name) for at, name in enumerate(features)])
    scored = stored(model.transform(asked).select("shuffled", "Delayed", probability_of_delay().alias("probability")), "shuffled-scores")
    whole, *shuffled = [auc(scored.filter(F.col("shuffled") == i)) for i in range(-1, len(features))]
    return [(name, whole, area, None if whole is None else whole - area) for name, area in zip(features, shuffled)]
