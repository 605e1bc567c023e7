"""How the tokens of two tokenizers line up: a byte-level one (A) and a sentence-piece one (B).

Tokens are rows of sparse 0/1 matrices in compressed row form.  With the bytes
they cover as columns, the product of A's matrix and B's transposed one links
tokens that share bytes.  Where no link reaches across two neighbouring
tokens, both tokenizers end a token: there a group ends.  With groups as
columns, the same product links all tokens of a group.

Neither tokenizer merges across a space between two visible characters, so
texts are cut there, and each distinct part is aligned once for many
documents.  Documents are worked on in packs of bounded size.  A pack keeps a
table of its linked id pairs; only these tables are added up and joined with
the counts over all documents.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.pieces import byte_alphabet, read_tokenizer
from punctual.sources.feature_store import stored

# Bytes of text whose documents are worked on together; a longer text makes a pack of its own.
PACK_BYTES = 5_000_000

# Distinct parts encoded as one text.
_TOGETHER = 500

_CUT = re.compile(r"(?<=\S) (?=\S)")
_DOCUMENT = dict.fromkeys(["doc_id", "n_a", "n_b", "n_groups", "n_links"], pa.int64()) | {"groups": pa.string()}


class Incidence(NamedTuple):
    """A sparse matrix in compressed row form: row i has its entries at starts[i] to starts[i + 1]."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> Incidence:
        """Row i covers the next lengths[i] columns."""
        starts = np.concatenate([[0], np.cumsum(lengths)])
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Incidence:
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Incidence(starts, self.rows()[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of each entry of the product, in order.

        Each row gathers the other matrix's rows that its own columns name;
        entries that meet in a column add up.
        """
        many = np.diff(other.starts)[self.columns]
        gathered = np.arange(many.sum()) + np.repeat(other.starts[self.columns] - (np.cumsum(many) - many), many)
        keys, values = np.unique(np.repeat(self.rows(), many) * other.width + other.columns[gathered], return_counts=True)
        return keys // max(other.width, 1), keys % max(other.width, 1), values


def token_groups(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of A and of B, both covering the same bytes."""
    a, b, _ = Incidence.of_runs(a_lengths).times(Incidence.of_runs(b_lengths).transposed())
    first = np.flatnonzero(np.diff(a, prepend=-1))
    last = np.append(first[1:], len(a)) - 1
    # A token starts a group if its first link lies beyond the last one of the token before.
    a_groups = np.cumsum(b[first] > np.concatenate([[-1], b[last[:-1]]])) - 1
    b_groups = np.empty(len(b_lengths), np.int64)
    b_groups[b] = a_groups[a]
    return a_groups, b_groups


def group_links(a_groups: np.ndarray, b_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a token of A and a token of B in the same group."""
    count = int(a_groups[-1]) + 1 if len(a_groups) else 0
    members = [Incidence(np.arange(len(g) + 1), g, count) for g in (a_groups, b_groups)]
    return members[0].times(members[1].transposed())[:2]


class Tokenizers:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, spec: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(spec)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=model)
        byte_of = {chr(b): b for b in range(256)} | {char: b for b, char in byte_alphabet().items()}
        self.a_bytes = [bytes(byte_of.get(c, 0) for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]

        self.lengths = [np.array([len(of[i]) for i in range(len(of))], np.int64) for of in (self.a_bytes, self.b_bytes)]

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids by A, ids by B, and the bytes of each part with its leading space; 0 and no ids if a tokenizer changes it."""
        ids, sizes, waiting = ([], []), [], [parts[i:i + _TOGETHER] for i in range(0, len(parts), _TOGETHER)][::-1]
        while waiting:
            some = waiting.pop()
            text = " ".join(some)
            # Parts that the cut gives back are encoded as one text, others on their own.
            if len(some) == 1 or _CUT.split(text) == some:
                # B adds the leading space by itself.
                found = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
                whole = b" " + text.encode()
                if all(b"".join(map(of.__getitem__, f)) == whole for of, f in zip((self.a_bytes, self.b_bytes), found)):
                    ids[0].extend(found[0])
                    ids[1].extend(found[1])
                    sizes += [1 + len(p.encode()) for p in some]
                    continue
                if len(some) == 1:
                    sizes.append(0)
                    continue
            waiting += [some[len(some) // 2:], some[:len(some) // 2]]
        return np.array(ids[0], np.int64), np.array(ids[1], np.int64), np.array(sizes, np.int64)


@functools.lru_cache(maxsize=1)
def _tokenizers(spec: str, model: bytes) -> Tokenizers:
    return Tokenizers(spec, model)


class _Pack:
    """Documents whose distinct parts are aligned together."""

    def __init__(self):
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.doc_ids: list[int | None] = []
        self.documents: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, text: str) -> None:
        parts = _CUT.split(text) if text else []
        self.doc_ids.append(doc_id)
        self.documents.append(np.fromiter((self.numbers[p] for p in parts), np.int64, len(parts)))
        self.size += len(text)

    def aligned(self, tokenizers: Tokenizers, hashed: bool) -> tuple[dict[str, pa.Array], np.ndarray, tuple[np.ndarray, ...]]:
        """The documents' columns, the distinct linked id pairs, and (document, pair, times linked) for each document."""
        a_ids, b_ids, sizes = tokenizers.encode(list(self.numbers))
        lengths = [of[ids] for of, ids in zip(tokenizers.lengths, (a_ids, b_ids))]
        a_many, b_many = (np.diff(np.searchsorted(np.cumsum(n), np.cumsum(sizes), "right"), prepend=0) for n in lengths)
        a_groups, b_groups = token_groups(*lengths)
        part_of_a = np.repeat(np.arange(len(sizes)), a_many)
        part_of_group = np.empty(int(a_groups[-1]) + 1 if len(a_groups) else 0, np.int64)
        part_of_group[a_groups] = part_of_a
        written = _written(ids=(a_ids, b_ids), groups=(a_groups, b_groups), part_of_group=part_of_group, parts=len(sizes))

        linked_a, linked_b = group_links(a_groups, b_groups)
        pairs, pair = np.unique(a_ids[linked_a] << 32 | b_ids[linked_b], return_inverse=True)
        part_links = np.bincount(part_of_a[linked_a], minlength=len(sizes))
        link_starts = np.concatenate([[0], np.cumsum(part_links)])

        # A document with a part that does not come back has no tokens at all.
        whole = a_many > 0
        documents = [d if whole[d].all() else d[:0] for d in self.documents]
        of_each = lambda counts: pa.array([int(counts[d].sum()) for d in documents], pa.int64())
        texts = [";".join([written[i] for i in d.tolist()]) for d in documents]
        if hashed:
            texts = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]
        columns = dict(zip(_DOCUMENT, [pa.array(self.doc_ids, pa.int64()), of_each(a_many), of_each(b_many),
                                       of_each(np.bincount(part_of_group, minlength=len(sizes))), of_each(part_links), pa.array(texts)]))

        # Each document's distinct parts and how often it has them, then the same for pairs.
        owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        keys, times = np.unique(owner * len(sizes) + np.concatenate([*documents, np.empty(0, np.int64)]), return_counts=True)
        owner, part = keys // max(len(sizes), 1), keys % max(len(sizes), 1)
        many = part_links[part]
        at = np.arange(many.sum()) + np.repeat(link_starts[part] - (np.cumsum(many) - many), many)
        keys, back = np.unique(np.repeat(owner, many) * max(len(pairs), 1) + pair[at], return_inverse=True)
        times = np.bincount(back, np.repeat(times, many), len(keys)).astype(np.int64)
        return columns, pairs, (keys // max(len(pairs), 1), keys % max(len(pairs), 1), times)


def _written(ids: tuple, groups: tuple, part_of_group: np.ndarray, parts: int) -> list[str]:
    """The groups of each part as text: A's ids, a bar, B's ids; groups are joined by semicolons."""
    sides = []
    for own, group in zip(ids, groups):
        ends = np.searchsorted(group, np.arange(len(part_of_group)), "right").tolist()
        names = list(map(str, range(own.max(initial=0) + 1)))
        text = [names[i] for i in own.tolist()]
        sides.append([",".join(text[start:end]) for start, end in zip([0, *ends], ends)])
    joined = [f"{a}|{b}" for a, b in zip(*sides)]
    ends = np.searchsorted(part_of_group, np.arange(parts), "right").tolist()
    return [";".join(joined[start:end]) for start, end in zip([0, *ends], ends)]


def _pack_documents(spec: str, model: bytes, hashed: bool):
    schema = pa.schema([("pack", pa.int64()), *((name, pa.list_(kind)) for name, kind in _DOCUMENT.items()),
                        *((name, pa.list_(pa.int32())) for name in ("a", "b", "documents")),
                        *((name, pa.binary()) for name in ("ends", "pairs", "times"))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, now = TaskContext.get().partitionId() << 33, _Pack()

        def finished() -> pa.RecordBatch:
            columns, pairs, (owner, pair, times) = now.aligned(_tokenizers(spec, model), hashed)
            values = [number, *(c for c in columns.values()), pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(pair, minlength=len(pairs)),
                      np.searchsorted(owner, np.arange(len(now.doc_ids)), "right").astype("<i8").tobytes(),
                      pair.astype("<i4").tobytes(), times.astype("<i4").tobytes()]
            one = lambda value, kind: (pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), pa.array(value).cast(kind.value_type))
                                       if pa.types.is_list(kind) else pa.array([value], kind))
            return pa.RecordBatch.from_arrays([one(v, f.type) for v, f in zip(values, schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                now.add(doc_id, text.as_py() or "")
                if now.size >= PACK_BYTES:
                    yield finished()
                    number, now = number + 1, _Pack()
        if now.doc_ids:
            yield finished()

    return pack


def _judge(pack: pa.Table, counts: pa.Table) -> pa.Table:
    """A pack's documents with the corpus-wide counts of their links."""
    row = pack.to_pylist()[0]
    order = np.argsort(counts["at"].to_numpy())
    count, best = counts["count"].to_numpy()[order], counts["best"].to_numpy()[order]
    pairs, times = np.frombuffer(row["pairs"], "<i4"), np.frombuffer(row["times"], "<i4").astype(np.int64)
    ends = np.frombuffer(row["ends"], "<i8")
    upto = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])
    return pa.table({name: pa.array(row[name], kind) for name, kind in _DOCUMENT.items()}
                    | {"n_best": upto(times * best[pairs]), "count_sum": upto(times * count[pairs])})


def align_tokens(docs: DataFrame, tokenizer: str, model: str, hashed: bool = False) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, groups, n_best and count_sum.

    ``tokenizer`` is the path of a byte-level tokenizer (A), ``model`` that of a
    sentence-piece model (B); both encode a space and the text, strings of
    special tokens as ordinary text.  ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2,b3``, or is the SHA-256 of that with ``hashed``.  A link is
    a token of A and one of B in the same group.  The count of its id pair is
    the number of documents that have it linked: ``count_sum`` adds it up over a
    document's links, and ``n_best`` is how many have the highest count of
    their id of A, ties included.

    Null and empty texts, and texts that either tokenizer does not give back
    unchanged, have no tokens: zeros and an empty ``groups``.  Repeated rows
    count as documents of their own, other columns are not read, and no
    documents give no rows.
    """
    with open(model, "rb") as file:
        pack = _pack_documents(read_tokenizer(tokenizer), file.read(), hashed)
    lists = ", ".join(f"{name} array<{'string' if kind == pa.string() else 'long'}>" for name, kind in _DOCUMENT.items())
    packs = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, f"pack long, {lists}, a array<int>, b array<int>, documents array<int>, ends binary, pairs binary, times binary"),
        "token-packs")

    pairs = packs.select("pack", F.posexplode(F.arrays_zip("a", "b", "documents")).alias("at", "pair")).select("pack", "at", "pair.*")
    # An id of A has at most as many pairs as B has ids, so no window grows with the corpus.
    counts = (pairs.groupBy("a", "b").agg(F.sum("documents").alias("count"))
              .withColumn("best", (F.col("count") == F.max("count").over(Window.partitionBy("a"))).cast("int")))
    judged = pairs.select("pack", "at", "a", "b").join(counts, ["a", "b"]).select(
        F.col("pack").alias("of"), "at", "count", "best")
    columns = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in _DOCUMENT.items())
    return (packs.drop("a", "b", "documents").groupBy("pack").cogroup(judged.groupBy("of"))
            .applyInArrow(_judge, f"{columns}, n_best long, count_sum long"))
