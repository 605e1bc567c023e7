"""Mixes documents of several sources to target sizes by Pareto order sampling.

A source's target over its size is the number of times each of its documents
should be taken.  The whole part of it is certain: every document gets that
many copies.  The rest is taken once more by unequal chances: longer documents
carry more connected text, so their inclusion odds grow with their size, up to
a limit.  Documents are ranked by random odds over inclusion odds, and the first
in that order are taken until the source's target is reached.

The order is never sorted as a whole.  Sizes are added up in narrow bands of
the order, running sums over the bands find the one in which the target is
reached, and only that band's documents are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.shared import SPACES, text_hash, whole_text
from punctual.sources.feature_store import stored

WEIGHTS = (5.0, 2.0, 1.0)

# Bands of the random order, and neighbouring bands whose sums are added up first.
BANDS, GROUPED = 1 << 16, 1 << 8


# Words up to which a document's inclusion odds grow.
LONG = 1_000


def word_count(text: str = "text") -> Column:
    return F.regexp_count(whole_text(text), F.lit(f"[^{SPACES}]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Adds a target to a table of source and source_size, one row per source.

    The sources, in code point order and null last, take the weights in turn
    and split ``share`` times all sizes by them.  No target exceeds ``most``
    times its source's size; what is cut off goes to the others by weight.
    In the end the uncapped targets have one level per unit of weight: sources
    are capped in the order of their cap per weight, as far as the level
    reached without them is above that.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name)
    ranked = sizes.withColumn("turn", turn).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") - 1) % len(weights) + 1))
    cap = F.col("source_size") * most
    order = Window.orderBy("cap_per_weight", "turn")
    everywhere = Window.partitionBy()
    capped_before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everywhere) * share
    levels = (ranked.withColumn("cap_per_weight", cap / F.col("weight"))
              .withColumn("level", (total - capped_before) / weight_left))
    level = F.max(F.when(F.col("level") <= F.col("cap_per_weight"), F.col("level"))).over(everywhere)
    return levels.select(*sizes.columns, F.least(cap, level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, seed: int = 7, **targets) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, copies, source and text_hash.

    Sizes are words; ``taken`` is size times copies.  A null text has size 0,
    null is a source of its own, repeated rows are drawn each, an empty table
    gives no rows, other columns are not read.  The draw hangs on seed, doc_id
    and text alone, so reruns agree.  ``targets`` goes to `source_targets`.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    rows = stored(docs.select(F.col("doc_id").cast("long"), "source", word_count().alias("size"), draw.alias("draw"),
                              text_hash(), F.monotonically_increasing_id().alias("row")), "document-sizes")
    # Within a source, odds that all documents share do not change the order.
    ratio = F.col("draw") / (1 - F.col("draw")) / F.greatest(F.lit(1), F.least("size", F.lit(LONG)))
    # Joins need a key that is never null.
    rows = rows.withColumns({"key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "ratio": ratio}).withColumn(
        "band", F.floor(F.col("ratio") * LONG / (1 + F.col("ratio") * LONG) * BANDS))
    sizes = rows.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    sources = (stored(source_targets(sizes, **targets), "source-targets").drop("source")
               .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
               .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size")))
    # Stored, the few rows about sources have a known size, and the planner need not deal documents by source.
    placed = rows.join(stored(_edge_bands(rows, sources), "source-edges"), "key")

    ranked = Window.partitionBy("key").orderBy("ratio", "doc_id", "size", "row")
    middle = F.col("before") + F.sum("size").over(ranked) - F.col("size") / 2
    drawn = stored(placed.filter("band <> edge").withColumn("more", F.col("band") < F.col("edge"))
                   .unionByName(placed.filter("band = edge").withColumn("more", middle < F.col("wanted"))), "drawn-documents")
    copies = F.col("whole") + (F.col("more") != F.coalesce("swapped", F.lit(False))).cast("int")
    return drawn.join(_closing_swaps(drawn), ["key", "row"], "left").withColumn("copies", copies.cast("int")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source",
        "text_hash")


def _edge_bands(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with the band in which each reaches what is wanted, and the words before it.

    Sums run over groups of bands first and then within a group, so no window
    holds more than a few hundred rows.
    """
    def sum_before(column: str, order: str, *keys: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    bands = (rows.groupBy("key", "band").agg(F.sum("size").alias("words"))
             .withColumn("group", F.floor(F.col("band") / GROUPED)))
    groups = (bands.groupBy("key", "group").agg(F.sum("words").alias("words"))
              .select("key", "group", sum_before("words", "group", "key").alias("group_before")))
    summed = (bands.withColumn("within", sum_before("words", "band", "key", "group")).join(groups, ["key", "group"])
              .select("key", "band", (F.col("group_before") + F.col("within")).alias("before")))
    last = (summed.join(sources.select("key", "wanted"), "key").filter("before < wanted")
            .groupBy("key").agg(F.max(F.struct("band", "before")).alias("last")))
    return sources.join(last, "key", "left").withColumns({
        "edge": F.coalesce("last.band", F.lit(-1)), "before": F.coalesce("last.before", F.lit(0))}).drop("last")


def _closing_swaps(drawn: DataFrame) -> DataFrame:
    """For each source the one document that, drawn or dropped instead, brings it nearest to its target."""
    words = F.when(F.col("more"), F.col("size")).otherwise(0)
    gaps = stored(drawn.groupBy("key").agg((F.max("wanted") - F.sum(words)).alias("gap")), "source-gaps")
    left = F.abs(F.col("gap") - F.when(F.col("more"), -F.col("size")).otherwise(F.col("size")))
    tried = drawn.select("key", "row", "doc_id", "size", "more").join(gaps, "key").filter(left < F.abs("gap"))
    return (tried.groupBy("key").agg(F.min(F.struct(left.alias("left"), "doc_id", "row")).alias("best"))
            .select("key", "best.row", F.lit(True).alias("swapped")))
