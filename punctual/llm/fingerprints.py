"""Near-duplicate documents by SimHash fingerprints and an inverted index over their bytes.

A document's 64 bits say for each bit of its shingles' hashes whether most
shingles have it set, so similar documents differ in few bits.  Four differing
bits touch at most four of the eight bytes: a pair worth linking shares four
bytes or more, each at its own position.

The index lists fingerprints by three bytes and their positions.  Any four
positions hold one of 20 chosen triples, so every such pair meets in a list.
Within a list, the bytes that two fingerprints share are tallied, and only
pairs that reach the guaranteed number have their bits compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from punctual.llm.components import LINKS, components
from punctual.sources.feature_store import stored

WORDS, SEED = 4, 42
BYTES, MOST_BITS = 8, 4
LEAST_SHARED = BYTES - MOST_BITS

# Words of a long text looked at together, and fingerprints compared with others at once.
_STRETCH, _COMPARED = 100_000, 2_000_000

# The largest list searched in one piece; larger ones are searched as pairs of blocks.
LIST_SIZE = 250_000

# Lists of up to this size are searched side by side.
_SHORT = 24


def position_triples() -> list[tuple[int, ...]]:
    """Triples of byte positions such that any four positions hold at least one of them.

    Positions form three groups in a ring.  A triple counts if it lies in one
    group, or has two in one group and one in the next: four positions that
    avoid the first kind leave some group with two and its next with one.
    """
    group = [p * 3 // BYTES for p in range(BYTES)]
    return [t for t in combinations(range(BYTES), 3)
            if any(sorted((group[p] - g) % 3 for p in t) in ([0, 0, 0], [0, 0, 1]) for g in range(3))]


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of all shingles of a text, repeats included, a stretch at a time; A-Z is lower-cased.

    A text of fewer words is one shingle, one without words has none.
    """
    rest, before = text.lower(), []
    while rest:
        words = rest.split(None, _STRETCH)
        rest = words.pop() if len(words) > _STRETCH else b""
        words = before + words
        runs = [words[i:] for i in range(WORDS)] if len(words) >= WORDS else [[w] for w in words]
        shingles = map(b" ".join, zip(*runs)) if words else ()
        if hashes := [xxhash.xxh64_intdigest(s, SEED) for s in shingles]:
            yield np.array(hashes, "<u8")
        before = words[1 - WORDS:]


def simhash(text: bytes) -> int:
    """The bits set in over half of the shingles' hashes, as a signed 64-bit number; 0 without words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text):
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total).view("<i8")[0])


@arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([simhash(t.as_py() or b"") for t in texts.cast(pa.binary())], pa.int64())


def _linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether fingerprints differ in few enough bits; only pairs that share enough bytes have them counted."""
    differing = a ^ b
    folded = differing | differing >> np.uint64(4)
    folded |= folded >> np.uint64(2)
    folded |= folded >> np.uint64(1)
    shared = BYTES - np.bitwise_count(folded & np.uint64(0x0101010101010101))
    result = shared >= LEAST_SHARED
    result[result] = np.bitwise_count(differing[result]) <= MOST_BITS
    return result


def _reached(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links from each fingerprint of one list to the first that leads to it.

    Only what is not reached yet is compared, so a large family of similar
    fingerprints soon leaves nothing to compare.
    """
    left = prints
    while len(left):
        root, edge, left = left[0], left[:1], left[1:]
        while len(edge) and len(left):
            asked, edge = np.split(edge, [max(1, _COMPARED // len(left))])
            near = _linked(asked[:, None], left[None, :]).any(axis=0)
            if near.any():
                found, left = left[near], left[~near]
                yield found, np.full(len(found), root)
                edge = np.concatenate([edge, found])


def _links_of_lists(lists: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each list; ``lists`` is sorted and names each fingerprint's list."""
    starts = np.flatnonzero(np.diff(lists, prepend=lists[:1] - 1))
    sizes = np.diff(starts, append=len(lists))
    for start, size in zip(starts[sizes > _SHORT], sizes[sizes > _SHORT]):
        yield from _reached(prints[start:start + size])
    short = np.repeat((sizes > 1) & (sizes <= _SHORT), sizes)
    lists, prints = lists[short], prints[short]
    for apart in range(1, _SHORT):
        first = np.flatnonzero(lists[apart:] == lists[:-apart])
        if not len(first):
            return
        first = first[_linked(prints[first], prints[first + apart])]
        yield prints[first + apart], prints[first]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(list, fingerprint) sorted by list to links between similar fingerprints."""
    lists, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

    def links(upto: int) -> Iterator[pa.RecordBatch]:
        for found in _links_of_lists(lists[:upto], prints[:upto]):
            yield pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in found], names=["node", "root"])

    for batch in batches:
        lists = np.concatenate([lists, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        # The last list may go on in the next batch.
        upto = int(np.searchsorted(lists, lists[-1])) if len(lists) else 0
        yield from links(upto)
        lists, prints = lists[upto:], prints[upto:]
    yield from links(len(lists))


def _listed(fingerprint: Column) -> Column:
    """The lists that hold a fingerprint: the number of a triple, then its three bytes."""
    byte = [F.shiftrightunsigned(fingerprint, 8 * p).bitwiseAND(F.lit(255)) for p in range(BYTES)]
    return F.array(*(F.lit(i << 24) + byte[a] * 65536 + byte[b] * 256 + byte[c] for i, (a, b, c) in enumerate(position_triples())))


def similar_fingerprints(prints: DataFrame, list_size: int = LIST_SIZE) -> DataFrame:
    """Links (node, root) whose components are those of all pairs of similar fingerprints.

    ``prints`` has one long column, ``fingerprint``, without nulls or repeats.
    Lists of more than ``list_size`` are dealt out in blocks, and every two
    blocks of a list meet in one place.
    """
    listed = prints.select(F.explode(_listed(F.col("fingerprint"))).alias("list"), "fingerprint")
    large = (listed.groupBy("list").count().filter(F.col("count") > list_size)
             .select("list", F.ceil(F.col("count") / list_size).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.when(F.isnull("blocks"), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other)))
    # A place names a list, or two blocks of one, by a number of its own.
    placed = (listed.join(large, "list", "left").select("list", "fingerprint", F.explode(pairs).alias("pair"))
              .select((F.col("list") + F.col("pair").cast("long") * (1 << 29)).alias("place"), "fingerprint"))
    return placed.repartition("place").sortWithinPartitions("place").mapInArrow(_search, LINKS)


def fingerprint_groups(docs: DataFrame, list_size: int = LIST_SIZE) -> DataFrame:
    """One row per document: doc_id, fingerprint (a long) and component_id.

    Documents are linked when their fingerprints differ in at most four bits;
    component_id is the smallest doc_id that links lead to.  A null or empty
    text, or one of white space, has fingerprint 0 and is linked like any
    other.  A null doc_id never names a component that has another; repeated
    rows are linked with each other; other columns are not read, and no
    documents give no rows.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), _fingerprints(F.col("text").cast("string")).alias("fingerprint")),
                  "fingerprints")
    prints = stored(rows.select("fingerprint").distinct(), "distinct-fingerprints")
    linked = components(similar_fingerprints(prints, list_size))
    named = rows.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("root", "fingerprint"))
    # Stored, the names take no part in how the rows are dealt, so Spark can split a large component.
    names = stored(named.groupBy("component").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
                   .filter("rows > 1").drop("rows"), "component-names")
    return named.join(names, "component", "left").select(
        "doc_id", "fingerprint", F.coalesce("first", "doc_id").alias("component_id"))
