"""Connected components of a large set of links, by union-find within partitions and across them.

Each partition joins its own links with union-find and hands on one link from
every node to the root it found.  Across partitions, each node then takes the
smallest root it knows of, and the roots it gives up are linked to that one.
Rounds repeat until every node hangs on a root that hangs on nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.sources.feature_store import stored

LINKS = "node long, root long"


def joined(nodes: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union-find over the links of one partition: each node and the smallest node it reaches."""
    names, at = np.unique(np.concatenate([nodes, roots]), return_inverse=True)
    parent = list(range(len(names)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for a, b in zip(at[:len(nodes)].tolist(), at[len(nodes):].tolist()):
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    found = np.array([find(i) for i in range(len(names))], dtype=np.int64)
    linked = found != np.arange(len(names))
    return names[linked], names[found[linked]]


def _unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes, roots = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        nodes = np.concatenate([nodes, batch.column(0).to_numpy()])
        roots = np.concatenate([roots, batch.column(1).to_numpy()])
        if len(nodes) > 2_000_000:
            nodes, roots = joined(nodes, roots)
    if len(nodes):
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in joined(nodes, roots)], names=["node", "root"])


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` that reaches a smaller one; root is the smallest it reaches.

    ``links`` has two long columns without nulls; order, repeats and links of
    a node to itself do not matter.  No links give no rows.
    """
    links = links.toDF("node", "root")
    while True:
        # Small sets of links meet in few partitions, where one round settles them.
        found = stored(links.distinct().mapInArrow(_unite, LINKS), "linked-nodes")
        least = stored(found.groupBy("node").agg(F.min("root").alias("root")), "least-roots")
        given_up = (found.join(least.withColumnRenamed("root", "least"), "node").filter("root <> least")
                    .select(F.col("root").alias("node"), F.col("least").alias("root")))
        # A root that is itself a node has a smaller root: its nodes move on to that.
        onward = least.select(F.col("node").alias("root"), F.col("root").alias("next"))
        if given_up.isEmpty() and least.join(onward, "root", "left_semi").isEmpty():
            return least
        links = (least.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
                 .union(given_up))
