"""SimHash fingerprints and their groups against plain computations over all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import xxhash

from punctual.llm import fingerprints
from punctual.llm.fingerprints import fingerprint_groups, position_triples, similar_fingerprints, simhash
from punctual.llm.components import components
from tests.llm.rows import documents, odd_documents, odd_rows, prose, values
from tests.llm.test_duplicates import edited


def plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def plain_groups(prints: list[int]) -> list[int]:
    """For each fingerprint, the number of its group; groups by comparing all pairs."""
    group = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if group[i] != group[j] and (prints[i] ^ prints[j]).bit_count() <= 4:
            group = [group[i] if g == group[j] else g for g in group]
    return group


def by_hand(rows: list[tuple]) -> list[tuple]:
    prints = [plain_fingerprint(r[1]) for r in rows]
    group = plain_groups([p % (1 << 64) for p in prints])
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], p, smallest[g]) for r, p, g in zip(rows, prints, group)]


def test_every_four_positions_hold_a_triple():
    triples = position_triples()
    assert len(triples) == 20
    assert all(any(set(t) <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_fingerprint_groups_equal_all_pairs(spark):
    texts = [prose(i, i % 60) for i in range(120)] + [edited(prose("family", 700), i, i % 7) for i in range(90)] + [prose("family", 700).upper()]
    rows = [(i * 3 % 1009, t) for i, t in enumerate(texts)]
    expected = by_hand(rows)
    assert len({c for *_, c in expected}) < 180
    assert values(fingerprint_groups(documents(spark, rows)), "doc_id", "fingerprint", "component_id") == sorted(expected)


def test_fingerprints_of_odd_rows(spark):
    expected = sorted(by_hand(odd_rows()), key=lambda r: [(v is not None, v) for v in r])
    assert values(fingerprint_groups(odd_documents(spark)), "doc_id", "fingerprint", "component_id") == expected
    assert fingerprint_groups(documents(spark, [])).count() == 0


def test_long_text_in_stretches(monkeypatch):
    text = prose("stretches", 1000) + " \n"
    for stretch in (4, 7, 999, 1000):
        monkeypatch.setattr(fingerprints, "_STRETCH", stretch)
        assert simhash(text.encode()) == plain_fingerprint(text)


def test_large_lists_meet_in_blocks(spark):
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(12)]
    prints = set()
    for i in range(900):
        value = centres[i % 12]
        for _ in range(draw.randrange(6)):
            value ^= 1 << draw.randrange(64)
        prints.add(value - (1 << 64) if value >> 63 else value)
    prints = sorted(prints)
    group = plain_groups([p % (1 << 64) for p in prints])
    smallest = {g: min(p for p, h in zip(prints, group) if h == g) for g in group}
    expected = sorted((p, smallest[g]) for p, g in zip(prints, group) if smallest[g] != p)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for size in (20, 10_000):
        assert values(components(similar_fingerprints(table, list_size=size)), "node", "root") == expected
