"""Exact token counts of every prefix of a text, for counting, truncation and budgets.

For byte-pair encoding, the tokens of a prefix are those of a shorter prefix
followed by one more token: the only one that the merge rules let stand after
the shorter prefix's last.  So counts follow by dynamic programming over
prefixes.  Words share prefixes, so the states are kept by prefix, and a new
word only adds those it does not share.  A lone space starts a new word, so a
text's counts are running sums over its words.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from punctual.llm.pieces import byte_alphabet, library_tokenizer, read_tokenizer

# Entries that each table keeps before it starts anew, and the longest word it keeps.
KEPT, KEPT_LENGTH = 500_000, 40

_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Where white space comes in runs, a text is split only before a space between two other characters.
_SPACE_RUN, _WORD_START = re.compile(r"\s\s\s|\s\s\Z"), re.compile(r"(?<=\S)(?= \S)")


class PrefixCounter(dict):
    """Token counts for a byte-level tokenizer file; as a dict, those of words by the word."""

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = library_tokenizer(spec)
        described = json.loads(spec)
        special = [t["content"] for t in described["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.vocabulary = set(described["model"]["vocab"]).difference(special)
        merges = (m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.longest = max(map(len, self.vocabulary))
        self.alphabet = byte_alphabet()
        self.states: dict[str, tuple[int, str]] = {}
        self.follows: dict[tuple[str, str], bool] = {}

    def _merged(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 60:
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _can_follow(self, pair: tuple[str, str]) -> bool:
        known = self.follows.get(pair)
        if known is None:
            if len(self.follows) >= KEPT:
                self.follows.clear()
            known = self.follows[pair] = self._merged([*pair[0], *pair[1]]) == list(pair)
        return known

    def _state(self, prefix: str) -> tuple[int, str]:
        """Tokens and last token of a short prefix, given in the tokenizer's byte alphabet."""
        state = self.states.get(prefix)
        if state is None:
            if prefix in self.vocabulary:
                state = (1, prefix)
            else:
                for start in range(1, len(prefix)):
                    token = prefix[start:]
                    if token in self.vocabulary:
                        count, last = self._state(prefix[:start])
                        if self._can_follow((last, token)):
                            state = (count + 1, token)
                            break
            if len(self.states) >= KEPT:
                self.states.clear()
            self.states[prefix] = state
        return state

    def _counts(self, part: str) -> list[int]:
        """Tokens of each prefix of a stretch within which the tokenizer may merge, from the empty one on."""
        states = [(0, "")]
        for end in range(1, len(part) + 1):
            for start in range(max(0, end - self.longest), end):
                token = part[start:end]
                if token in self.vocabulary and (not start or self._can_follow((states[start][1], token))):
                    states.append((states[start][0] + 1, token))
                    break
        return [count for count, _ in states]

    def _tokens(self, part: str) -> int:
        return self._state(part)[0] if len(part) <= KEPT_LENGTH else self._counts(part)[-1]

    def __missing__(self, word: str) -> int:
        if _WORD.fullmatch(word):
            count = self._tokens(word.encode().decode("latin-1").translate(self.alphabet))
        else:
            count = len(self.special.findall(word)) + sum(
                self._tokens(part) for text in self.special.split(word) if text
                for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT:
                self.clear()
            self[word] = count
        return count

    def words(self, text: str) -> list[str]:
        """The text in parts that the tokenizer never merges across."""
        if _SPACE_RUN.search(text):
            return _WORD_START.split(text)
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else _WORD_START.split(text)

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        return sum(map(self.__getitem__, self.words(text)))

    def fitting(self, text: str, budget: int) -> int:
        """Characters of the longest prefix that has at most ``budget`` tokens."""
        length = 0
        for word in self.words(text):
            if self[word] > budget:
                return length + self._fitting_in(word, budget)
            budget -= self[word]
            length += len(word)
        return length

    def _fitting_in(self, word: str, budget: int) -> int:
        """The same for a part, which may hold special strings: whole they are one token, cut short ordinary text."""
        start, end = 0, len(word)
        for found in self.special.finditer(word):
            tokens = self[word[start:found.end()]]
            if tokens > budget:
                end = found.end() - 1
                break
            start, budget = found.end(), budget - tokens
        return start + self._fitting_in_plain(word[start:end], budget)

    def _fitting_in_plain(self, word: str, budget: int) -> int:
        start = len(word)
        if len(word) > KEPT_LENGTH:
            # The whole word's parts tell where to look; a cut can move their bounds by a contraction at most.
            done, at = 0, 0
            for part, (_, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(word):
                counts = self._counts(part)
                if done + counts[-1] > budget:
                    bytes_in = max(i for i, count in enumerate(counts) if done + count <= budget)
                    at += len(word[at:end].encode()[:bytes_in].decode(errors="ignore"))
                    break
                done, at = done + counts[-1], end
            start = min(start, at + 4)
        return next(n for n in range(start, -1, -1) if not n or self[word[:n]] <= budget)


@functools.lru_cache(maxsize=2)
def counter(spec: str) -> PrefixCounter:
    """The worker's counter; its tables serve all partitions the worker handles."""
    return PrefixCounter(spec)


def _texts(column: pa.Array) -> Iterator[str]:
    return (text.as_py() or "" for text in column)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int, text: str = "text") -> DataFrame:
    """``docs`` with n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of each whole text.

    A null text counts as empty: no bytes, no tokens.  Repeated rows are
    counted each, columns that already have one of the new names are replaced,
    and no documents give no rows.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(map(counter(spec.value).count, _texts(texts)), pa.int64())

    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": tokens(whole)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def truncate_texts(docs: DataFrame, tokenizer_path: str, budget: int, text: str = "text") -> DataFrame:
    """``docs`` with each text cut to its longest prefix of at most ``budget`` tokens; null stays null."""
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @arrow_udf("string")
    def cut(texts: pa.Array) -> pa.Array:
        fitting = counter(spec.value).fitting
        return pa.array((t and t[:fitting(t, budget)] for t in texts.to_pylist()), pa.string())

    return docs.withColumn(text, cut(F.col(text).cast("string")))
