"""A manifest of a dataset: one hash tree over all documents, with a witness for each.

Every document is a leaf.  The leaves of a language form a tree in which eight
neighbours become their common hash, level by level; the roots of the languages
form a further tree whose root stands for the whole dataset.  A witness lists
the hashes beside a document's way to the root, so that one document can be
checked without any other.

Trees grow by appending.  An appended node gives all leaves below it a partial
witness, the siblings before it, and every sibling that is completed later
extends the witnesses of those before it.  Leaves are appended in aligned
blocks, each on its own; the blocks' roots are then appended to the tree above.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.sources.feature_store import stored

WIDTH = 8
# Levels of an aligned block, which so has up to 4,096 leaves.
LEVELS = 4

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_WITNESS = "array<struct<before: string, after: string>>"


class _Step:
    """One level of a witness: the hashes before a node and, as they are completed, those after it."""

    __slots__ = ("before", "after")

    def __init__(self, before: str):
        self.before, self.after = before, ""


class GrowingTree:
    """A hash tree that is appended to; all witnesses grow with it."""

    def __init__(self):
        self.witnesses: list[list[_Step]] = []
        # By level: the nodes of the run that is still open as (hash, first leaf, step), and how many nodes there were.
        self.open: list[list[tuple[str, int, _Step]]] = []
        self.nodes: list[int] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        if level == len(self.open):
            self.open.append([])
            self.nodes.append(0)
        run, step = self.open[level], _Step("")
        for sibling, _, partial in run:
            step.before += sibling
            partial.after += digest
        for witness in self.witnesses[first:]:
            witness.append(step)
        run.append((digest, first, step))
        self.nodes[level] += 1
        if len(run) == WIDTH:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        self._add(level + 1, hashlib.sha256("".join(d for d, _, _ in run).encode()).hexdigest(), run[0][1])

    def finish(self, levels: int | None = None) -> str:
        """Closes what is open and returns the root: the only node of its level, or that after so many ``levels``."""
        level = 0
        while level < levels if levels is not None else self.nodes[level] > 1:
            if self.open[level]:
                self._close(level)
            level += 1
        for witness in self.witnesses:
            witness.pop()  # the root has no siblings here
        return self.open[level][0][0]


def _grown(block: pa.Table, levels: int) -> tuple[GrowingTree, str]:
    """The tree over a block's rows, which are sorted by position, and its root."""
    tree = GrowingTree()
    for digest in block["digest"].to_pylist():
        tree.append(digest)
    # A block that is only part of a tree ends at the level where the others do.
    return tree, tree.finish(levels if block["leaves"][0].as_py() > WIDTH ** levels else None)


def positioned(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` (with ``tree``) and each one's ``position`` in its tree and the tree's number of ``leaves``.

    Rows are sorted in ranges; a range only needs to know how many rows of its
    trees lie in earlier ones, so no tree passes through one task.
    """
    at, part = F.monotonically_increasing_id(), F.shiftrightunsigned("at", 33)
    rows = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", at)
                  .withColumn("part", part), "ordered-nodes")
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
            .select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                    F.sum("rows").over(Window.partitionBy("tree")).alias("leaves")))
    return rows.join(runs, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of those, and so on until each tree has a single node."""
    size, tiers = WIDTH ** levels, [nodes]

    def root(key: tuple, block: pa.Table) -> pa.Table:
        tree, number = key
        leaves = -(-block["leaves"][0].as_py() // size)
        return pa.table({"tree": [tree.as_py()], "position": [number.as_py()], "leaves": [leaves],
                         "digest": [_grown(block.sort_by("position"), levels)[1]]})

    while len(tiers) == 1 or not tiers[-1].filter("leaves > 1").isEmpty():
        narrow = tiers[-1].select("tree", "position", "leaves", "digest", F.expr(f"position div {size}").alias("block"))
        tiers.append(stored(narrow.groupBy("tree", "block").applyInArrow(
            root, "tree string, position long, leaves long, digest string"), "block-roots"))
    return tiers


def _witnessed(tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The first tier's rows with their whole witness, and subroot and root.

    ``above`` has (tree, position, onward, subroot, root) for the last tier: how
    its nodes' witnesses go on.  From there each tier hands its witnesses down.
    """
    def extended(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree, _ = _grown(block, levels)
        onward = above["onward"][0].as_py()
        steps = [(s.before, s.after) for witness in tree.witnesses for s in witness]
        further = [(s["before"], s["after"]) for s in onward]
        depth, ends, every = len(tree.witnesses[0]), [0], []
        for i in range(len(block)):
            every += steps[i * depth:(i + 1) * depth] + further
            ends.append(len(every))
        sides = pa.StructArray.from_arrays([pa.array([s[i] for s in every], pa.string()) for i in (0, 1)], names=["before", "after"])
        block = block.drop(["block"]).append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), sides))
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.array(above[name].to_pylist() * len(block), pa.string()))
        return block

    for nodes in reversed(tiers[:-1]):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        above = above.select(F.col("tree").alias("of"), F.col("position").alias("number"), "onward", "subroot", "root")
        found = (nodes.withColumn("block", F.expr(f"position div {WIDTH ** levels}")).groupBy("tree", "block")
                 .cogroup(above.groupBy("of", "number")).applyInArrow(
                     extended, f"{columns}, witness {_WITNESS}, subroot string, root string"))
        above = found.withColumnRenamed("witness", "onward")
    return above.withColumnRenamed("onward", "witness")


def leaf_hash(text: str | Column = "text") -> Column:
    """SHA-256 over a document's fields, each led by its length in bytes, null as a dash; ``text`` may stand in for its text."""
    def field(value: str | Column) -> Column:
        value = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS[:-1]), field(text)), 256)


def folded(digest: str | Column, witness: str | Column = "witness") -> Column:
    """The root that a leaf's hash and its witness lead to."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(witness, digest, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def build_manifest(docs: DataFrame, received: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """One row per document: doc_id, lang, leaf, witness, subroot (of its language) and root.

    ``witness`` has one step for each level from the leaf to the root, with the
    joined hashes before and after.  Documents ascend by doc_id, a null one
    first; rows with the same doc_id by their hash.  A null language comes
    before all others.  ``received``, an expression over ``docs``, is carried
    along under that name, for example the leaf hash of a copy to be checked.
    Columns other than the hashed fields are not read; no documents give no rows.
    """
    tree = F.coalesce(F.concat(F.lit(":"), F.col("lang")), F.lit("-"))
    leaves = positioned(docs.select("doc_id", "lang", tree.alias("tree"), leaf_hash().alias("digest"),
                                    (leaf_hash() if received is None else received).alias("received")), "doc_id", "digest")
    tiers = _tiers(leaves, levels)
    names = positioned(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    above = _tiers(names, levels)
    none = F.array().cast(_WITNESS).alias("onward")
    top = above[-1].select("tree", "position", none, F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    languages = _witnessed(above, top, levels).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("witness").alias("onward"),
        F.col("digest").alias("subroot"), "root")
    return _witnessed(tiers, stored(languages, "language-roots"), levels).select(
        "doc_id", "lang", F.col("digest").alias("leaf"), *([] if received is None else ["received"]), "witness", "subroot", "root")
