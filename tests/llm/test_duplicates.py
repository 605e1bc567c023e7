"""Exact and near duplicates against brute force, and components against a plain search."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from punctual.llm.components import components
from punctual.llm.exact_duplicates import QuotientFilter, exact_duplicates
from punctual.llm.near_duplicates import near_duplicates, shingles, signatures
from punctual.llm.shared import taken_rows
from tests.llm.rows import documents, odd_documents, odd_rows, prose, values


def edited(text: str, seed: object, changes: int) -> str:
    words, draw = text.split(), random.Random(str(seed))
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return " ".join(words)


def word_sets(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_hand(rows: list[tuple]) -> list[tuple]:
    """(doc_id, set size, smallest doc_id reachable) by comparing all pairs."""
    sets, group = [word_sets(r[1]) for r in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and group[i] != group[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group)]


@pytest.fixture(scope="module")
def copies() -> list[tuple]:
    """Texts of their own, pairs of near copies, and a large family around one text, edited more and less."""
    rows = [prose(i, 5 + i * 7 % 300) for i in range(60)]
    rows += [edited(rows[i], i, 1 + i % 9) for i in range(40)] + [rows[3], rows[3].upper()]
    family = prose("family", 150)
    rows += [edited(family, i, i % 14) for i in range(120)]
    return [(i * 3 % 1009, text) for i, text in enumerate(rows)]


def test_near_duplicates_equal_all_pairs(spark, copies):
    found = near_duplicates(documents(spark, copies))
    expected = sorted(groups_by_hand(copies))
    assert values(found, "doc_id", "n_shingles", "component_id") == expected
    assert {tuple(r) for r in found.select("doc_id", "kept").collect()} == {(d, d == c) for d, _, c in expected}
    assert found.filter("stays").count() == len({c for _, _, c in expected})


def test_near_duplicates_of_odd_rows(spark):
    found = near_duplicates(odd_documents(spark))
    by_hand = sorted(groups_by_hand(odd_rows()), key=lambda r: [(v is not None, v) for v in r])
    assert values(found, "doc_id", "n_shingles", "component_id") == by_hand
    rows = {(r["doc_id"], r["n_shingles"]): r for r in found.collect()}
    assert rows[3, 0]["component_id"] == 3 and rows[3, 0]["kept"]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_signatures_estimate_similarity():
    base = prose("base", 400)
    for changes in (0, 10, 40):
        pair = [shingles(base.encode()), shingles(edited(base, 1, changes).encode())]
        a, b = signatures(pair)
        real = len(np.intersect1d(*pair)) / len(np.union1d(*pair))
        assert abs((a == b).mean() - real) < 0.12


def test_shingles_of_long_words_and_texts():
    assert len(shingles(b"a b c d")) == 1 and len(shingles(b" \t")) == 0
    assert len(shingles(b"x" * 600_000 + b" a b c d e f")) == 3
    text = prose("many", 120_000)
    assert len(shingles(text.encode())) == len(word_sets(text))


def test_components_equal_a_plain_search(spark):
    draw = random.Random(3)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(250)] + [(i, i + 1) for i in range(1000, 1300)] + [(5, 5)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    # Many partitions, so that the parts of a chain meet only across them.
    found = components(spark.createDataFrame(links, "a long, b long").repartition(8))
    assert values(found, "node", "root") == sorted((n, r) for n, r in root.items() if n != r)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def by_text(rows: list[tuple]) -> list[tuple]:
    texts = [re.sub("[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows]
    result = []
    for row, text in zip(rows, texts):
        same = [r[0] for r, t in zip(rows, texts) if t == text]
        result.append((row[0], min((i for i in same if i is not None), default=None), len(same), hashlib.sha256(text.encode()).hexdigest()))
    return sorted(result, key=lambda r: [(v is not None, v) for v in r])


def test_exact_duplicates_equal_grouping_by_text(spark, copies):
    for rows in (copies + [(5000 + i, f"{t}\n ") for i, t in copies[::3]] + [(6000 + i, f"{t}\t") for i, t in copies[::9]], odd_rows()):
        found = exact_duplicates(documents(spark, rows))
        assert values(found, "doc_id", "keep_id", "group_size", "text_sha256") == by_text(rows)
        assert found.filter("kept").count() == found.select("text_sha256").distinct().count()
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_quotient_filters_merge_without_loss():
    draw = np.random.default_rng(1)
    slots, remainders = draw.integers(0, 16, 900), draw.integers(0, 40, 900)
    ones = np.ones(900, np.int64)
    whole = QuotientFilter.of(slots, remainders, ones, 4)
    half = [QuotientFilter.of(slots[s], remainders[s], ones[s], 4) for s in (slice(0, 300), slice(300, 900))]
    merged = QuotientFilter.from_row(*half[0].merged(half[1]).to_row())
    assert all((a == b).all() for a, b in zip(whole.entries(), merged.entries()))
    assert merged.counters.sum() == 900


def test_taken_rows_keep_their_columns(spark):
    docs = odd_documents(spark)
    found = exact_duplicates(docs)
    kept = taken_rows(docs, found, "kept")
    assert kept.columns == docs.columns
    assert kept.count() == found.select("text_sha256").distinct().count()
    assert taken_rows(docs, found.selectExpr("*", "2 AS times"), "times").count() == 2 * docs.count()
