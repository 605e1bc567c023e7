"""Aligned tokens against whole texts encoded by both tokenizers and compared byte by byte."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from punctual.llm import alignment
from punctual.llm.alignment import Incidence, Tokenizers, align_tokens
from punctual.llm.pieces import read_tokenizer
from tests.llm.rows import documents, odd_documents, odd_rows, prose

ODD = ["a", " a", "a ", "  two  spaces ", "line\nbreak \n\n x", "tab\t tab", "▁", "x ▁ y", "<|endoftext|> <s> </s> <unk> <0x41>",
       "café 漢字 🙂 don't we'll I'M 12345 6,789.01 a  b", "  nbsp x", "\x1c x \x1f y", "é a ́b", "﻿x", "\x00 x", "ab" * 400]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(tokenizers: Tokenizers, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of ids where tokens of the whole text end together; none if a tokenizer changes the text."""
    if not text:
        return []
    ids = [tokenizers.a.encode(" " + text, add_special_tokens=False).ids, tokenizers.b.encode(text)]
    pieces = [[tokenizers.a_bytes[i] for i in ids[0]], [tokenizers.b_bytes[i] for i in ids[1]]]
    if any(b"".join(p) != (" " + text).encode() for p in pieces):
        return []
    ends = [np.cumsum([len(p) for p in side]).tolist() for side in pieces]
    common, groups = sorted(set(ends[0]) & set(ends[1])), []
    at = [0, 0]
    for cut in common:
        upto = [side.index(cut, start) + 1 for side, start in zip(ends, at)]
        groups.append(tuple(side[start:end] for side, start, end in zip(ids, at, upto)))
        at = upto
    return groups


def by_hand(files: tuple[str, str], rows: list[tuple]) -> list[tuple]:
    with open(files[1], "rb") as file:
        tokenizers = Tokenizers(read_tokenizer(files[0]), file.read())
    groups = [plain_groups(tokenizers, r[1]) for r in rows]
    links = [[(a, b) for group in g for a in group[0] for b in group[1]] for g in groups]
    count = Counter(pair for document in links for pair in set(document))
    best = Counter()
    for (a, _), many in count.items():
        best[a] = max(best[a], many)
    written = lambda g: ";".join("|".join(",".join(map(str, side)) for side in group) for group in g)
    return [(r[0], sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(document), written(g),
             sum(count[p] == best[p[0]] for p in document), sum(count[p] for p in document)) for r, g, document in zip(rows, groups, links)]


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda r: [(v is not None, v) for v in r])


def test_alignment_equals_whole_texts(spark, files, monkeypatch):
    rows = [(i, text) for i, text in enumerate([*ODD, *(prose(i, 40) for i in range(30)), *(" ".join(ODD[i:i + 3]) for i in range(12))])]
    expected = in_order(by_hand(files, rows))
    assert sum(r[3] > 0 for r in expected) > 40
    assert in_order(align_tokens(documents(spark, rows), *files).collect()) == expected


def test_alignment_of_odd_rows(spark, files):
    assert in_order(align_tokens(odd_documents(spark), *files).collect()) == in_order(by_hand(files, odd_rows()))
    assert align_tokens(documents(spark, []), *files).count() == 0
    assert in_order(align_tokens(documents(spark, [(1, None), (2, "")]), *files).collect()) == [(i, 0, 0, 0, 0, "", 0, 0) for i in (1, 2)]


def test_products_equal_dense_ones():
    draw = np.random.default_rng(2)
    dense = [draw.integers(0, 2, (9, 6)), draw.integers(0, 2, (7, 6))]
    sparse = [Incidence(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1], 6) for m in dense]
    row, column, value = sparse[0].times(sparse[1].transposed())
    found = np.zeros((9, 7), int)
    found[row, column] = value
    assert (found == dense[0] @ dense[1].T).all()


def test_packs_share_their_counts(files):
    with open(files[1], "rb") as file:
        tokenizers = Tokenizers(read_tokenizer(files[0]), file.read())
    pack = alignment._Pack()
    pack.add(1, "one one two")
    pack.add(2, "two")
    _, pairs, (owner, pair, times) = pack.aligned(tokenizers, hashed=False)
    assert len(pairs) == 2 and sorted(zip(owner.tolist(), times.tolist())) == [(0, 1), (0, 2), (1, 1)]
    assert np.bincount(pair).tolist() in ([1, 2], [2, 1])
