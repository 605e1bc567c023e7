"""Token counts, packing and the token store against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from punctual.llm.packing import pack_documents
from punctual.llm.pieces import PieceEncoder, read_tokenizer
from punctual.llm.token_counts import PrefixCounter, count_tokens, truncate_texts
from punctual.llm.token_store import EliasFano, read_token_store, write_token_store
from tests.llm.rows import documents, odd_documents, odd_rows, prose, values

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up for the test: white space of all kinds, contractions, special strings, marks.
TRICKY = st.lists(st.sampled_from([*" \n\t \u0085\x1c'sStTabcé漢ΣİÁ1²½.,!-_|<>", "<|endoftext|>", " the", "'re", "  "]), max_size=60).map("".join)


@pytest.fixture(scope="module")
def library():
    return {path: Tokenizer.from_file(path) for path in (WORDS, BYTES)}


def ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def counter() -> PrefixCounter:
    return PrefixCounter(read_tokenizer(BYTES))


@pytest.fixture(scope="module")
def encoder() -> PieceEncoder:
    return PieceEncoder(read_tokenizer(WORDS))


@settings(max_examples=400, deadline=None)
@given(TRICKY)
def test_counts_and_ids_equal_the_library(library, counter, encoder, text):
    assert counter.count(text) == len(ids(library[BYTES], text))
    assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == ids(library[WORDS], text)


@settings(max_examples=100, deadline=None)
@given(TRICKY, st.integers(0, 12))
@example(" <|endoftext|><|endoftext|>\n<|endoftext|>", 2)
def test_longest_fitting_prefix(library, counter, text, budget):
    fitting = max(n for n in range(len(text) + 1) if len(ids(library[BYTES], text[:n])) <= budget)
    assert counter.fitting(text, budget) == fitting


def test_counts_of_odd_rows(spark, library):
    found = count_tokens(odd_documents(spark), BYTES, limit=1024)
    expected = sorted(((r[0], len((r[1] or "").encode()), n, n > 1024) for r in odd_rows() for n in [len(ids(library[BYTES], r[1]))]),
                      key=lambda r: [(v is not None, v) for v in r])
    assert values(found, "doc_id", "n_bytes", "n_tokens", "over_limit") == expected
    cut = truncate_texts(odd_documents(spark), BYTES, budget=10)
    assert max(len(ids(library[BYTES], t)) for t, in values(cut, "text")) <= 10
    assert count_tokens(documents(spark, []), BYTES, limit=1).count() == 0


def test_packing_places_every_id_once(spark, library):
    rows = [(i, prose(i, i * 37 % 900)) for i in range(300)] + [(1000 + (r[0] or 0), *r[1:]) for r in odd_rows()]
    pieces = pack_documents(documents(spark, rows).repartition(3), WORDS, open_windows=8).collect()
    for row in rows:
        own = np.array(ids(library[WORDS], row[1]) + [1], "<u4")
        places = sorted((p for p in pieces if p["doc_id"] == row[0]), key=lambda p: p["start"])
        if len([r for r in rows if r[0] == row[0]]) > 1:
            continue
        assert b"".join(p["ids"] for p in places) == own.tobytes()
        assert all(p["doc_tokens"] == len(own) and p["ids_crc32"] == zlib.crc32(p["ids"]) for p in places)
    sequences: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        sequences.setdefault(p["sequence_id"], []).append(p)
    sizes = []
    for window in sequences.values():
        assert [p["offset"] for p in window] == np.cumsum([0] + [p["length"] for p in window])[:-1].tolist()
        sizes.append(sum(p["length"] for p in window))
    assert sorted(sizes)[3:] == [2048] * (len(sizes) - 3) or sum(s != 2048 for s in sizes) <= 3
    assert pack_documents(documents(spark, []), WORDS).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3_000), max_size=700), st.integers(0, 700))
def test_boundaries_survive_coding(steps, at):
    numbers = np.cumsum(steps).astype(np.int64)
    coded = EliasFano(EliasFano.encode(numbers))
    assert coded.select(np.arange(len(numbers))).tolist() == numbers.tolist()
    some = np.arange(at % 7, len(numbers), 1 + at)
    assert coded.select(some).tolist() == numbers[some].tolist()
    assert coded.first_at_least(3 * at) == np.searchsorted(numbers, 3 * at)


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2_000, 50_000))
    assert len(EliasFano.encode(ends)) * 8 < 13 * len(ends)


def test_token_store_round_trip(spark, library, tmp_path):
    rows = [(i, prose(i, i * 37 % 400)) for i in range(200)] + odd_rows()
    random.Random(1).shuffle(rows)
    write_token_store(documents(spark, rows), WORDS, str(tmp_path / "store"), block_tokens=5_000)
    found = read_token_store(spark, str(tmp_path / "store")).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == sorted([r[0] for r in rows if r[0] is not None]) + [None] * 2
    assert [r["start"] for r in found] == np.cumsum([0] + [len(r["ids"]) // 4 for r in found])[:-1].tolist()
    stored = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["ids"]) for r in found)
    assert stored == sorted((r[0] is None, r[0] or 0, np.array(ids(library[WORDS], r[1]) + [2], "<u4").tobytes()) for r in rows)
    chosen = read_token_store(spark, str(tmp_path / "store"), [1, 7, 150, 999_999, -8]).collect()
    assert sorted(map(tuple, chosen)) == sorted(tuple(r) for r in found if r["doc_id"] in (1, 7, 150, -8))
    assert read_token_store(spark, str(tmp_path / "store"), []).count() == 0
    write_token_store(documents(spark, []), WORDS, str(tmp_path / "empty"))
    assert read_token_store(spark, str(tmp_path / "empty")).count() == 0
