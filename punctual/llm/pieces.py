"""Token ids of whole texts with a word-splitting tokenizer, encoding each distinct piece once.

The tokenizer drops white space and never merges across it, so a text's ids
are the ids of its white-space-separated pieces in a row.  Words repeat, so
most pieces come from a cache of bounded size.
"""

from __future__ import annotations

import contextlib
import functools
import os
import re
import threading
from collections.abc import Iterator

import pyarrow as pa

# Pieces of a long text looked at together, and distinct pieces in a generation of the cache.
PIECES_AT_ONCE, KEPT_PIECES = 200_000, 220_000

# A word of Latin letters and the run of ASCII marks after it: the tokenizer splits
# between them, and lower-casing is all its normalisation does to such a word.
_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]{1,200})([!-/:-@\\[-`{-~]*)")


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text; it travels with the job, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def library_tokenizer(spec: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_alphabet() -> dict[int, str]:
    """Byte-level tokenizers write a byte as the character of that number if printable, else as one from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceEncoder(dict):
    """Little-endian unsigned 32-bit ids by piece (both bytes), encoded when first asked for.

    A full cache becomes the older generation, from which pieces come back
    when asked for again; those that are not are dropped with it.
    """

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = library_tokenizer(spec)
        self.as_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.alphabet, self.marks = byte_alphabet(), {"": b""}
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= KEPT_PIECES:
            self.older = dict(self)
            self.clear()
        if (known := self.older.get(piece)) is not None:
            self[piece] = known
            return known
        text = piece.decode("utf-8", "replace")
        if found := _WORD.fullmatch(text):
            word, marks = found.groups()
            if marks not in self.marks:
                self.marks[marks] = self._encoded(marks)
            symbols = word.lower().encode().decode("latin-1").translate(self.alphabet)
            ids = b"".join([self.as_bytes[t.id] for t in self.tokenizer.model.tokenize(symbols)]) + self.marks[marks]
        else:
            ids = self._encoded(text)
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def _encoded(self, text: str) -> bytes:
        return b"".join([self.as_bytes[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text; of a long one, a stretch of pieces at a time."""
        parts = []
        while text:
            pieces = text.split(None, PIECES_AT_ONCE)
            text = pieces.pop() if len(pieces) > PIECES_AT_ONCE else b""
            parts.append(b"".join(map(self.__getitem__, pieces)))
        return parts[0] if len(parts) == 1 else b"".join(parts)


@functools.lru_cache(maxsize=2)
def _encoder(spec: str) -> PieceEncoder:
    return PieceEncoder(spec)


def _forget() -> None:
    _encoder.cache_clear()
    library_tokenizer.cache_clear()


_waiting: threading.Timer | None = None


@contextlib.contextmanager
def encoder(spec: str, idle_seconds: float = 2.0) -> Iterator[PieceEncoder]:
    """The worker's encoder, whose cache serves all partitions the worker handles.

    A worker outlives the stage; once it has not encoded for a while, its memory is given back.
    """
    global _waiting
    if _waiting:
        _waiting.cancel()
    try:
        yield _encoder(spec)
    finally:
        _waiting = threading.Timer(idle_seconds, _forget)
        _waiting.daemon = True
        _waiting.start()


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """A string column as UTF-8, null as empty."""
    return (text.as_py() or b"" for text in column.cast(pa.binary()))
