"""Nearest neighbours by inner product with a vantage-point tree for each shard.

The largest inner product is the smallest distance once every vector gets one
more component that brings all to the same length, so a metric tree serves.
Next to a much longer vector that component would drown all others, so vectors
lie in bands of length with a tree for each, and queries are brought to the
length of the band.
A tree splits its vectors at the median distance from a vantage point.  A
search that has found its neighbours within some distance skips a side whose
least possible distance, by the triangle inequality, is larger.  ``factor``
relaxes this: above one, sides are skipped sooner and a few neighbours may be
missed; at one the search is exact.  Only bands of vectors of about one length
are searched with a factor above one.

The candidates are dealt to shards by their direction: each lies in the cell of
the nearest of a few sampled pivots, and cells with many vectors are several
shards.  A query first searches the cell it would lie in itself, then only
those that may hold a nearer vector than its last one.  Where directions are
spread evenly over many dimensions those are nearly all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.sources.feature_store import stored

SHARD, QUERY_BLOCK, LEAF = 8_192, 4_096, 64

# There are at most this many cells, and as many sampled vectors are read to make them.
PIVOTS = 1_024

# Lengths are about the same when the shorter is at least this share of the longer.
ALIKE = 0.999


class VantagePointTree:
    """A tree over the rows of a float64 matrix."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points, self.leaf = points, leaf
        self.root = self._split(np.arange(len(points)), np.random.default_rng(len(points)))

    def _split(self, rows: np.ndarray, random: np.random.Generator):
        if len(rows) <= self.leaf:
            return rows
        vantage = self.points[random.choice(rows)]
        far = np.linalg.norm(self.points[rows] - vantage, axis=1)
        middle = np.median(far)
        inner = far <= middle
        if inner.all():  # all alike from here
            return rows
        return vantage, middle, self._split(rows[inner], random), self._split(rows[~inner], random)

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Distances and rows of the k nearest found for each query, nearest first; missing ones are infinite and -1."""
        near = np.full((len(queries), k), np.inf)
        rows = np.full((len(queries), k), -1)

        def visit(node, asking: np.ndarray) -> None:
            if not len(asking):
                return
            if isinstance(node, np.ndarray):
                points = self.points[node]
                squares = (queries[asking] ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * queries[asking] @ points.T
                every = np.concatenate([near[asking], np.sqrt(np.maximum(squares, 0))], axis=1)
                names = np.concatenate([rows[asking], np.broadcast_to(node, squares.shape)], axis=1)
                best = np.argsort(every, axis=1, kind="stable")[:, :k]
                near[asking], rows[asking] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
                return
            vantage, middle, inner, outer = node
            gap = np.linalg.norm(queries[asking] - vantage, axis=1) - middle
            for side, first, second in ((gap <= 0, inner, outer), (gap > 0, outer, inner)):
                visit(first, asking[side])
                # A hair of slack, as distances are rounded.
                visit(second, asking[side][np.abs(gap[side]) * factor <= near[asking[side], -1] + 1e-9])

        visit(self.root, np.arange(len(queries)))
        return near, rows


def _lengths(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1)
    return largest * np.linalg.norm(vectors / largest[:, None], axis=1)


def _lengthened(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one at most, with a component more that makes it one."""
    missing = np.sqrt(np.maximum(1 - (vectors ** 2).sum(axis=1), 0))
    return np.concatenate([vectors, missing[:, None]], axis=1)


def _length_bands(lengths: np.ndarray, least: int = LEAF) -> list[tuple[np.ndarray, bool]]:
    """Rows in bands of length, longest first, and whether a band's lengths are about the same.

    More than ``least`` rows of about one length are a band; of the others,
    those are together whose lengths differ by less than a factor of two.
    """
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order]
    ends = np.searchsorted(-falling, -ALIKE * falling, side="right")
    bands, others, at = [], [], 0
    while at < len(order):
        if ends[at] - at > least:
            bands.append((order[at:ends[at]], True))
            at = ends[at]
        else:
            others.append(at)
            at += 1
    halvings = np.floor(np.log2(falling[0]) - np.log2(falling[others]))
    bands += [(order[others][halvings == h], False) for h in np.unique(halvings)]
    return sorted(bands, key=lambda band: -lengths[band[0][0]])


def _nearest_rows(points: np.ndarray, queries: np.ndarray, k: int, factor: float) -> np.ndarray:
    """Rows of the ``k`` points found with the largest inner product for each query, largest first; missing ones are -1."""
    lengths = _lengths(points)
    asked = np.concatenate([queries / _lengths(queries)[:, None], np.zeros((len(queries), 1))], axis=1)
    products, rows = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
    for band, alike in _length_bands(lengths):
        longest = lengths[band[0]]
        # No inner product with a query of length one exceeds the vector's length.
        asking = np.flatnonzero(products[:, -1] <= longest * (1 + 1e-9))
        if not len(asking):
            break
        tree = VantagePointTree(_lengthened(points[band] / longest))
        near, found = tree.search(asked[asking], k, factor if alike else min(factor, 1.0))
        every = np.concatenate([products[asking], longest * (1 - near ** 2 / 2)], axis=1)
        names = np.concatenate([rows[asking], np.where(found < 0, -1, band[found])], axis=1)
        best = np.argsort(-every, axis=1, kind="stable")[:, :k]
        products[asking], rows[asking] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
    return rows


def _search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                  factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query_id, vec_id, score) of the k nearest in one shard, the query's own id left out."""
    # Of equal vectors the k + 1 smallest ids are enough: one may be the query, and ties go to smaller ids.
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    distinct, group = np.unique(vectors, axis=0, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[by_group], np.arange(len(distinct) + 1))

    found = []
    for query_id, query, near in zip(query_ids, queries, _nearest_rows(distinct, queries, k + 1, factor)):
        near = near[near >= 0]
        scores = (distinct[near] * query).sum(axis=1)
        members = [by_group[starts[g]:min(starts[g + 1], starts[g] + k + 1)] for g in near]
        names, scores = ids[np.concatenate(members)], np.repeat(scores, [len(m) for m in members])
        other = names != query_id
        names, scores = names[other], scores[other]
        best = np.lexsort([names, -scores])[:k]
        found.append((np.full(len(best), query_id), names[best], scores[best]))
    return tuple(map(np.concatenate, zip(*found)))


def _distances(directions: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * directions @ pivots.T, 0))


def cells_to_search(pivots: np.ndarray, longest: np.ndarray, queries: np.ndarray, last: np.ndarray, factor: float = 1.0) -> np.ndarray:
    """For each query and each pivot's cell, whether it may hold an inner product of at least ``last``.

    Queries and pivots have length one; ``longest`` is the greatest length of
    each cell's vectors, zero where it has none.
    """
    far, between = _distances(queries, pivots), _distances(pivots, pivots)
    own = far.argmin(axis=1)
    # The cell lies beyond the plane halfway between its pivot and the query's own; this is the distance to that plane.
    least = (far ** 2 - far[np.arange(len(far)), own][:, None] ** 2) / (2 * np.maximum(between[own], 1e-6))
    # A little slack, as distances are rounded.
    least = np.clip(least * factor - 1e-6, 0, 2)
    return (longest * np.maximum(1 - least ** 2 / 2, 0) * (1 + 1e-9) >= last[:, None]) & (longest > 0)


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _by_size(batches: Iterator[pa.RecordBatch], rows: int = 1_024) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Small batches whose vectors all have one number of components, with that number and the vectors."""
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes):
            alike = batch.filter(pa.array(sizes == size))
            for at in range(0, alike.num_rows, rows):
                part = alike.slice(at, rows)
                yield int(size), part, _matrix(part["embedding"], part.num_rows)


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / _lengths(vectors)[:, None]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0, shard: int = SHARD) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` found for each of ``queries``.

    Both tables have (vec_id, embedding); score is the inner product in double
    precision, ties go to the smaller vec_id, and a query never finds its own
    id.  Vectors that are null, zero, or hold null or non-finite components
    take no part, nor do rows without an id.  Repeated rows count once.  Of
    vectors of several sizes, each query meets those of its own.  An empty
    table on either side gives no rows.  A shard has about ``shard`` vectors.
    """
    def usable(table: DataFrame) -> DataFrame:
        embedding = F.col("embedding").cast("array<double>")
        finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        return (table.select(F.col("vec_id").cast("long"), embedding.alias("embedding"))
                .filter(F.isnotnull("vec_id") & finite & F.exists("embedding", lambda x: x != 0))
                .withColumn("size", F.size("embedding")))

    wanted = min(PIVOTS, -(-vectors.count() // shard))
    sample: dict[int, list] = {}
    if wanted > 1:
        for row in usable(vectors).orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).collect():
            sample.setdefault(row["size"], []).append(row["embedding"])
    pivots = {size: _directions(np.array(rows)) for size, rows in sample.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch, points in _by_size(batches):
            # Sizes that the sample lacks are rare and share a cell.
            cell = _distances(_directions(points), pivots[size]).argmin(axis=1) if size in pivots else np.zeros(len(points), int)
            length = _lengths(points)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(length)],
                                             [*batch.schema.names, "cell", "length"])

    columns = "vec_id long, embedding array<double>, size int, cell int, length double"
    held, asked = (stored(usable(table).distinct().mapInArrow(place, columns), name)
                   for table, name in ((vectors, "search-vectors"), (queries, "search-queries")))
    # One row for each cell, so at most PIVOTS for vectors of one size.
    filled = stored(held.groupBy("size", "cell").agg(F.ceil(F.count("*") / shard).cast("int").alias("shards"),
                                                     F.max("length").alias("longest")), "search-cells")

    def search(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        if not candidates.num_rows or not asking.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found = _search_shard(candidates["vec_id"].to_numpy(), _matrix(candidates["embedding"], candidates.num_rows),
                              asking["vec_id"].to_numpy(), _matrix(asking["embedding"], asking.num_rows), k, factor)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    def searched(asked: DataFrame) -> DataFrame:
        """What queries find in the cell they are given with; each block of a cell's queries meets each of its shards in one task."""
        blocks = asked.groupBy("size", "cell").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("blocks"))
        met = F.broadcast(filled.join(blocks, ["size", "cell"]))
        own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        place = ["size", "cell", "shard", "block"]
        rows = lambda table, shard, block: table.join(met, ["size", "cell"]).select(
            "size", "cell", "vec_id", "embedding", shard.alias("shard"), "blocks").select("*", block.alias("block")).drop("blocks")
        left, right = rows(held.drop("length"), own("shards"), every("blocks")), rows(asked, every("shards"), own("blocks"))
        return left.groupBy(*place).cogroup(right.groupBy(*place)).applyInArrow(search, "query_id long, vec_id long, score double")

    near = best(searched(asked))
    if pivots:
        near = stored(near, "search-nearest")
        longest = {size: np.zeros(len(own)) for size, own in pivots.items()}
        for row in filled.collect():
            if row["size"] in longest:
                longest[row["size"]][row["cell"]] = row["longest"]

        def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for size, batch, points in _by_size(batches):
                if size not in pivots:
                    continue
                lengths = batch["length"].to_numpy()
                last = batch["last"].to_numpy(zero_copy_only=False) / lengths
                worth = cells_to_search(pivots[size], longest[size], points / lengths[:, None], np.where(np.isnan(last), -np.inf, last), factor)
                worth[np.arange(len(points)), batch["cell"].to_numpy()] = False
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], batch["size"],
                                                  pa.array([np.flatnonzero(row) for row in worth], pa.list_(pa.int32()))],
                                                 ["vec_id", "embedding", "size", "cells"])

        last = near.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("last"))
        further = stored(asked.join(last, "vec_id", "left").mapInArrow(
            others, "vec_id long, embedding array<double>, size int, cells array<int>"), "search-further")
        near = best(near.drop("rank").unionByName(searched(further.withColumn("cell", F.explode("cells")).drop("cells"))))
    return near.select("query_id", "rank", "vec_id", "score")
