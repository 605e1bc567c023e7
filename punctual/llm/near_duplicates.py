"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

1. A document is the set of its five-word shingles.  Documents with the same
   set form a class, and one of each class goes on.
2. SuperMinHash gives every shingle a random permutation of the signature's
   places and a rank in each; a place keeps the least rank.  Ranks of one
   shingle differ from place to place, which lowers the variance, and once
   every place is taken, later ranks cannot win, so most shingles stop at their
   first.
3. Signatures are cut into bands.  Documents that agree on a band share a
   bucket, and each is compared with the bucket's smallest document.
4. Buckets whose documents are then not all connected are searched in full:
   their documents are compared with all others of the same bucket, or of
   buckets around the same component, in blocks of bounded size.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.components import LINKS, components, joined
from punctual.llm.shared import near_key_filter, text_hash
from punctual.sources.feature_store import stored

WORDS = 5
BANDS, ROWS = 40, 5
PLACES = BANDS * ROWS

# Shingles of the documents that are held together as one block of a search.
BLOCK_SHINGLES = 100_000

# An odd number without pattern in its bits.
_BASE = 0x9E3779B97F4A7C15
_ODD = np.uint64(_BASE)


def _mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(count, base, np.uint64))])


_STRETCH = 1 << 18
_UP, _DOWN = _powers(_BASE, _STRETCH), _powers(pow(_BASE, -1, 1 << 64), _STRETCH)


def _word_hashes(text: bytes) -> np.ndarray:
    """A hash of each white-space-separated word, A-Z lower-cased."""
    codes = np.frombuffer(text.lower(), np.uint8)
    edges = np.flatnonzero(np.diff((codes == 32) | ((codes >= 9) & (codes <= 13)), prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    hashes, i = [np.empty(0, np.uint64)], 0
    while i < len(starts):
        # A polynomial over the codes; running sums give every word's at once, for a stretch of text at a time.
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _STRETCH, "right")))
        first, size = int(starts[i]), int(ends[j - 1] - starts[i])
        up, down = (_UP, _DOWN) if size <= _STRETCH else (_powers(_BASE, size), _DOWN)
        sums = np.concatenate([[np.uint64(0)], np.cumsum((codes[first:first + size] + np.uint64(1)) * up[:size])])
        hashes.append((sums[ends[i:j] - first] - sums[starts[i:j] - first]) * down[starts[i:j] - first])
        i = j
    return _mixed(np.concatenate(hashes))


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles; a shorter text is one shingle, one without words none."""
    words = _word_hashes(text)
    if not len(words):
        return words
    count = max(1, len(words) - WORDS + 1)
    hashes = np.full(count, min(WORDS, len(words)), np.uint64)
    for i in range(min(WORDS, len(words))):
        hashes = _mixed(hashes * _ODD + words[i:i + count])
    return np.unique(hashes)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row for each non-empty set: in each place the least (round, random number).

    In round j every shingle draws the j-th place of its own random
    permutation.  A document whose places are all taken is done: later rounds
    only bring larger numbers.
    """
    free = np.iinfo(np.uint64).max
    taken = np.full(len(sets) * PLACES, free, np.uint64)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate(sets)
    order = None
    for j in range(PLACES):
        drawn = _mixed(hashes + np.uint64((j + 1) * _BASE % (1 << 64)))
        swap = j + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(PLACES - j) >> np.uint64(32)).astype(np.int64)
        if order is None:
            place = swap
        else:
            rows = np.arange(len(hashes))
            place = order[rows, swap].astype(np.int64)
            order[rows, swap] = order[:, j]
        np.minimum.at(taken, owners * PLACES + place, np.uint64(j << 32) | drawn >> np.uint64(32))
        going = (taken.reshape(-1, PLACES) == free).any(axis=1)[owners]
        if not going.any():
            break
        if not going.all():
            owners, hashes = owners[going], hashes[going]
            order = order if order is None else order[going]
            swap = swap[going]
        if order is None:
            order = np.tile(np.arange(PLACES, dtype=np.uint8), (len(hashes), 1))
            order[np.arange(len(hashes)), swap] = 0
    return taken.reshape(-1, PLACES)


def _bands(signature: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    parts = signature.reshape(len(signature), BANDS, ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for i in range(ROWS):
        keys = _mixed(keys * _ODD + parts[:, :, i])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to (n_shingles, set_hash, bands), other columns in front staying as they are."""
    for batch in batches:
        for part in _by_size(batch):
            sets = [shingles(t.as_py() or b"") for t in part.column("text").cast(pa.binary())]
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            bands, whole = np.zeros((len(sets), BANDS), np.int64), np.zeros(len(sets), np.uint64)
            if len(full):
                bands[full] = _bands(signatures([sets[i] for i in full]))
                whole[full] = _mixed(np.array([_mixed(sets[i]).sum() for i in full], np.uint64) + sizes[full].astype(np.uint64))
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*part.drop_columns(["text"]).columns, pa.array(sizes, pa.int64()), pa.array(whole.view(np.int64)), listed],
                names=[*part.drop_columns(["text"]).schema.names, "n_shingles", "set_hash", "bands"])


def _by_size(batch: pa.RecordBatch, most: int = 300_000) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``most`` bytes of text, a longer text on its own."""
    ends = np.cumsum([len(t.as_py() or b"") for t in batch.column("text").cast(pa.binary())])
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) to (node, shingles), the set as sorted 64-bit numbers."""
    for batch in batches:
        for part in _by_size(batch):
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.array([shingles(t.as_py()).tobytes() for t in part.column("text").cast(pa.binary())])],
                names=["node", "shingles"])


class _Block:
    """Shingle sets searched together: one sorted list of all shingles, with the set that each belongs to."""

    def __init__(self, nodes: list[int], sets: list[np.ndarray]):
        self.nodes, self.sizes = np.array(nodes), np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self.shingles, self.owners = every[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def similar(self, asked: np.ndarray, percent: int) -> np.ndarray:
        """Nodes whose set has a Jaccard similarity of at least ``percent`` to ``asked``."""
        first = np.searchsorted(self.shingles, asked, "left")
        many = np.searchsorted(self.shingles, asked, "right") - first
        at = np.arange(many.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(many)[:-1]]), many)
        common = np.bincount(self.owners[at], minlength=len(self.nodes))
        return self.nodes[100 * common >= percent * (self.sizes + len(asked) - common)]


def _confirmed(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (node, root) within groups, each confirmed on the full sets.

    ``members`` has (group, node, n_shingles, held, asks): every document that
    asks is compared with all of its group that are held.  Large groups are
    dealt out: held sets in blocks, those that ask in as many parts as needed,
    each block meeting each part in one place.
    """
    parts = lambda role: F.ceil(F.sum(F.when(F.col(role), F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES).cast("int")
    sizes = members.groupBy("group").agg(parts("held").alias("blocks"), parts("asks").alias("askers"))
    spread = members.join(sizes, "group").filter("blocks > 0 AND askers > 0")
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    held = spread.filter("held").select("group", "node", own("blocks").alias("block"), every("askers").alias("part"), F.lit(False).alias("asks"))
    asks = spread.filter("asks").select("group", "node", every("blocks").alias("block"), own("askers").alias("part"), F.lit(True).alias("asks"))
    place = ["group", "block", "part"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, nodes, kept, block = None, [], [], None
        found: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for group, number, part, asking, node, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if now != (group, number, part):
                    now, nodes, kept, block = (group, number, part), [], [], None
                own_set = np.frombuffer(packed, np.uint64)
                if not asking:
                    nodes.append(node)
                    kept.append(own_set)
                elif nodes:
                    block = block or _Block(nodes, kept)
                    alike = block.similar(own_set, percent)
                    found.append(np.stack([np.full(len(alike), node), alike]))
                    size += len(alike)
                    if size > 500_000:
                        found = [np.stack(joined(*np.concatenate(found, axis=1)))]
                        size = found[0].shape[1]
        if size:
            linked = joined(*np.concatenate(found, axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in linked], names=["node", "root"])

    return (held.unionByName(asks).join(sets, "node").select(*place, "asks", "node", "shingles")
            .repartition(*place).sortWithinPartitions(*place, "asks").mapInArrow(compare, LINKS))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, stays and text_hash.

    Documents are linked when their five-word shingle sets have a Jaccard
    similarity of at least ``percent``; component_id is the smallest doc_id
    that links lead to, and kept marks the document that has it.  ``stays``
    marks exactly one row of each component, also where that doc_id is
    repeated.  Null and empty texts have no shingles and no links, a null
    doc_id never names a component that has another, other columns are not
    read, and no documents give no rows.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_hash())
    rows = stored(source.select("doc_id", "text_hash", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        _sketch, "doc_id long, text_hash long, row long, n_shingles long, set_hash long, bands array<long>"), "signatures")

    # Each distinct set is a node, named by its hash; one of its texts stands for it.
    classes = rows.filter("n_shingles > 0").groupBy(F.col("set_hash").alias("node")).agg(F.min("row").alias("row"))
    bands = (rows.join(classes, "row").select("node", "text_hash", "n_shingles", F.explode("bands").alias("band")))
    buckets = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    shared = stored(bands.join(buckets.select("band", "first"), "band"), "shared-buckets")

    chosen = stored(shared.select("node", "text_hash").distinct(), "compared-texts")
    texts = near_key_filter(source.select("text_hash", "text"), chosen, "text_hash").join(chosen, "text_hash")
    sets = stored(texts.select("node", "text").distinct().mapInArrow(_sets, "node long, shingles binary"), "shingle-sets")

    is_first = F.col("node") == F.col("first")
    stars = shared.select(F.col("first").alias("group"), "node", "n_shingles", is_first.alias("held"), (~is_first).alias("asks")).distinct()
    linked = components(_confirmed(sets, stars, percent))

    # What the first comparison left apart in a bucket may be linked by others: compare those with all around them.
    placed = shared.join(linked, "node", "left").withColumn("component", F.coalesce("root", "node"))
    apart = placed.groupBy("band").agg(F.min("component").alias("group"), F.max("component").alias("other")).filter("group < other")
    around = (placed.join(apart, "band").select("group", "node", "n_shingles", F.lit(True).alias("held"),
                                                (F.col("component") != F.col("group")).alias("asks")).distinct())
    linked = components(linked.select("node", "root").union(_confirmed(sets, around, percent)))

    named = rows.join(linked.withColumnRenamed("node", "set_hash"), "set_hash", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_hash")))
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")
    # Stored, it takes no part in how the rows are dealt, so Spark can split a large component.
    smallest = stored(named.filter("component IS NOT NULL").groupBy("component").agg(first, F.count("*").alias("rows"))
                      .filter("rows > 1").drop("rows"), "component-names")
    result = named.join(smallest, "component", "left")
    alone = F.isnull("first")
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"),
                         (alone | (F.col("row") == F.col("first.row"))).alias("stays"), "text_hash")
