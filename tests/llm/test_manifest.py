"""The dataset manifest against a plain tree over all leaves."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from punctual.llm.manifest import GrowingTree, build_manifest, folded, leaf_hash
from tests.llm.rows import documents, odd_documents, prose


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from level to level, by building all levels."""
    level, members, siblings = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        runs = [range(i, min(i + 8, len(level))) for i in range(0, len(level), 8)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    siblings[leaf] += [level[j] for j in run if j != i]
        level, members = [digest(*(level[i] for i in run)) for run in runs], [sum((members[i] for i in run), []) for run in runs]
    return level[0], siblings


def leaf(row) -> str:
    fields = [None if v is None else str(v) for v in (row.doc_id, row.source, row.lang, row.n_chars, row.text)]
    return digest(*("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))


def expected(rows: list) -> dict[str, tuple]:
    """By leaf: subroot, root and joined siblings."""
    trees = {}
    for row in rows:
        trees.setdefault(row.lang, []).append(((row.doc_id is not None, row.doc_id or 0), leaf(row)))
    names = sorted(trees, key=lambda name: b"" if name is None else b":" + name.encode())
    roots = {name: plain_tree([d for _, d in sorted(trees[name])]) for name in names}
    top, above = plain_tree([roots[name][0] for name in names])
    return {d: {(roots[name][0], top, "".join(siblings + above[i])) for (_, other), siblings in zip(sorted(trees[name]), roots[name][1]) if other == d}
            for i, name in enumerate(names) for _, d in trees[name]}


@pytest.mark.parametrize("count", [1, 2, 7, 8, 9, 63, 64, 65, 200, 513])
def test_witnesses_grow_to_those_of_the_whole_tree(count):
    leaves, tree = [digest(str(i)) for i in range(count)], GrowingTree()
    for one in leaves:
        tree.append(one)
    root, siblings = plain_tree(leaves)
    assert tree.finish() == root
    assert ["".join(s.before + s.after for s in w) for w in tree.witnesses] == ["".join(s) for s in siblings]


def check(docs, levels: int = 4) -> None:
    rows = docs.select("doc_id", "text", "lang", "source", "n_chars").collect()
    found = build_manifest(docs, levels=levels).withColumn("folded", folded("leaf")).collect()
    by_hand = expected(rows)
    assert sorted(r.leaf for r in found) == sorted(map(leaf, rows))
    for row in found:
        assert (row.subroot, row.root, "".join(s.before + s.after for s in row.witness)) in by_hand[row.leaf]
        assert row.folded == row.root


def test_manifest_of_small_blocks_equals_the_plain_tree(spark):
    languages = ["en"] * 30 + ["de", "fr", None, "", "é", "-", "zz", "y", "x", "w"]
    check(documents(spark, [(i * 7 % 1009, prose(i, 3), languages[i % 40], "s") for i in range(400)]).repartition(5), levels=1)


def test_manifest_of_odd_rows(spark):
    check(odd_documents(spark))
    assert build_manifest(documents(spark, [])).count() == 0
    check(documents(spark, [(1, "one")]))


def test_changed_text_does_not_fit(spark):
    docs = documents(spark, [(i, f"Text {i}") for i in range(40)])
    copy = F.when(F.col("doc_id") == 7, F.lit("other")).otherwise(F.col("text"))
    found = build_manifest(docs, received=leaf_hash(copy)).withColumn("fits", folded("received") == F.col("root"))
    assert [r.doc_id for r in found.filter("NOT fits").collect()] == [7]
