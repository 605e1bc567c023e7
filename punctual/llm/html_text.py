"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is cut into its leaf blocks, the stretches of text between the tags
that start a new line.  Each block is described by the tags it lies in, the
words of their class, id and role, and its own length, links and marks.  The
field scores a block as main text by these features and pairs of neighbours by
their labels; Viterbi decoding picks the best labelling of the whole page.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Tags that start and end a block of text, and those without an end tag.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section
    select summary table tbody td tfoot th thead tr ul""".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Tags whose content is no text.  The first kind holds no tags and, unclosed, runs to the end of the page, as in
# browsers; an unclosed tag of the second kind hides nothing.
_RAW = "script|style|title|iframe"
_HIDDEN = "template|noscript|svg|object|canvas|audio|video|annotation|annotation-xml"

# Tags that say what they hold.
_MEANINGFUL = frozenset("article aside footer form header main nav".split())

# Tags that a new one of the same kind ends, with the tags within which it does so.
_ENDED_BY = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "tr": ("tr", ("table",)),
             "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table")), "option": ("option", ("select",))}

_SKIPPED = rf"<!--.*?(?:-->|\Z)|<({_RAW})(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z)"""
_MARKUP = re.compile(rf"{_SKIPPED}|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})", re.I | re.S)
_HIDDEN_TAG = re.compile(rf"{_SKIPPED}|<(/?)({_HIDDEN})(?=[\s/>])(?:{_ATTRIBUTES})", re.I | re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class _Open:
    """An open element: its parent, and what it adds to the features that its ancestors give the text within."""

    __slots__ = ("parent", "tag", "features", "own", "score")

    def __init__(self, parent: _Open | None, tag: str, words: tuple[str, ...], features: tuple[str, ...]):
        self.parent, self.tag, self.features, self.score = parent, tag, features, None
        # What the closest element with a name or a meaning of its own is counts most: an aside in an article is none of it.
        closest = words or ((tag,) if tag in _MEANINGFUL else ())
        inner, before = (parent.own[0], parent.own[1:]) if parent else ("tag=", ("closest=none",))
        self.own = (f"tag={tag}" if tag in BLOCK_TAGS else inner, *(tuple(f"closest={w}" for w in closest) or before))


class Block(NamedTuple):
    """Text of a leaf block, the innermost element around it, and its characters within links."""

    text: str
    within: _Open | None
    linked: int


@functools.lru_cache(maxsize=20_000)
def _element(tag: str, attributes: str) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """The words of an element's class, id and role, and the features of the element."""
    words = {w.lower() for m in _NAMED.finditer(attributes) for w in _NAME_WORD.findall(m[1] or m[2] or m[3] or "")} if "=" in attributes else ()
    return tuple(sorted(words)), (f"in={tag}", *(f"name={w}" for w in sorted(words)))


def _hidden_elements(page: str) -> dict[int, int]:
    """Start and end of each closed element whose content is no text."""
    opened: dict[str, list[int]] = {}
    ends = {}
    for found in _HIDDEN_TAG.finditer(page):
        if not found[3]:
            continue
        starts = opened.setdefault(found[3].lower(), [])
        if not found[2]:
            if not found[0].endswith("/>"):
                starts.append(found.start())
        elif starts:
            ends[starts.pop()] = found.end()
    return ends


def leaf_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, character references decoded and white space turned into one space."""
    blocks: list[Block] = []
    stack: list[_Open] = []
    # How many open elements have a tag or a feature: deep pages are never searched from end to end.
    tags, features = Counter(), Counter()
    parts: list[str] = []
    linked, at = 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, stack[-1] if stack else None, linked))
        parts.clear()
        linked = 0

    def push(tag: str, attributes: str) -> None:
        words, own = _element(tag, attributes)
        new = tuple(f for f in own if not features[f])
        stack.append(_Open(stack[-1] if stack else None, tag, words, new))
        tags[tag] += 1
        features.update(new)

    def pop(ended: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        if not any(tags[tag] for tag in ended):
            return
        for i in range(len(stack) - 1, -1, -1):
            if stack[i].tag in ended:
                for element in stack[i:]:
                    tags[element.tag] -= 1
                    features.subtract(element.features)
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    hidden = _hidden_elements(page)
    while found := _MARKUP.search(page, at):
        if found.start() > at:
            parts.append(text := page[at:found.start()])
            if tags["a"]:
                linked += len(text)
        at = hidden.get(found.start(), found.end())
        if found.start() in hidden or not found[3]:
            continue
        tag = found[3].lower()
        if tag in BLOCK_TAGS:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if found[2]:
            pop((tag,))
        elif tag not in EMPTY_TAGS:
            if tag in _ENDED_BY:
                ended, within = _ENDED_BY[tag]
                pop(tuple(ended.split()), within)
            elif tag in BLOCK_TAGS:
                pop(("p",), ("article", "aside", "blockquote", "button", "div", "form", "main", "section", "td"))
            push(tag, found[4])
    parts.append(page[at:])
    end_block()
    return blocks


def _place_features(element: _Open | None) -> list[str]:
    found = list(element.own) if element else ["tag=", "closest=none"]
    while element:
        found += element.features
        element = element.parent
    return found


def _text_features(block: Block) -> tuple[str, ...]:
    size = len(block.text)
    return ("always", f"length={min(size.bit_length(), 10)}", f"links={min(4 * block.linked // size, 4)}",
            f"sentence={block.text[-1] in '.!?…:;\"”»'}", f"rights={'©' in block.text}")


class MainTextField:
    """A linear-chain field with two labels: weights of features for main text, and of pairs of neighbouring labels."""

    def __init__(self, weights: dict[str, float], pairs: np.ndarray):
        self.weights, self.pairs = weights, pairs

    def __reduce__(self):
        return MainTextField, (self.weights, self.pairs)

    def _place_score(self, element: _Open | None) -> float:
        """The weights of all that is around a block, added up once for each element."""
        weight, unknown = self.weights.get, []
        while element and element.score is None:
            unknown.append(element)
            element = element.parent
        score = element.score if element else 0.0
        for element in reversed(unknown):
            score = element.score = score + sum(weight(f, 0.0) for f in element.features)
        return score

    def main_blocks(self, blocks: list[Block]) -> list[Block]:
        """The blocks that the best labelling of the page marks as main text."""
        (oo, om), (mo, mm) = self.pairs.tolist()
        other, main, came = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            own = block.within.own if block.within else ("tag=", "closest=none")
            score = self._place_score(block.within) + sum(self.weights.get(f, 0.0) for f in (*own, *_text_features(block)))
            if i:
                came.append((mo + main > oo + other, mm + main > om + other))
                other, main = max(oo + other, mo + main), max(om + other, mm + main)
            main += score
        chosen, label = [], main > other
        for i in range(len(blocks) - 1, -1, -1):
            if label:
                chosen.append(blocks[i])
            label = came[i - 1][label] if i else label
        return chosen[::-1]

    def main_text(self, page: str) -> str:
        return "\n\n".join(b.text for b in self.main_blocks(leaf_blocks(page)))


def fit_field(pages: list[tuple[str, str]], rounds: int = 150, rate: float = 0.15, decay: float = 1e-3) -> MainTextField:
    """Fits the field to labelled pages, (html, main text) with blocks joined by an empty line.

    Maximises the penalised log likelihood by gradient steps of adapted size;
    the expected labels come from forward and backward sums over all pages at
    once.
    """
    names: dict[str, int] = {}
    rows, labels = [], []
    for page, text in pages:
        blocks, main = leaf_blocks(page), set(text.split("\n\n"))
        rows.append([[names.setdefault(f, len(names)) for f in (*_place_features(b.within), *_text_features(b))] for b in blocks])
        labels.append([int(b.text in main) for b in blocks])
    count, longest = len(pages), max(map(len, rows))
    inside = np.array([[i < len(r) for i in range(longest)] for r in rows])
    wanted = np.array([r + [0] * (longest - len(r)) for r in labels], dtype=float)
    at = np.array([(p * longest + i, f) for p, r in enumerate(rows) for i, block in enumerate(r) for f in block])
    both = inside[:, 1:]
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (wanted[:, :-1][both].astype(int), wanted[:, 1:][both].astype(int)), 1)

    theta, mean, square = np.zeros(len(names) + 4), np.zeros(len(names) + 4), np.zeros(len(names) + 4)
    for step in range(1, rounds + 1):
        pairs = theta[-4:].reshape(2, 2)
        scores = np.zeros((count, longest, 2))
        scores[..., 1] = np.bincount(at[:, 0], theta[at[:, 1]], count * longest).reshape(count, longest)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for i in range(1, longest):
            step_in = np.logaddexp.reduce(forward[:, i - 1, :, None] + pairs, axis=1) + scores[:, i]
            forward[:, i] = np.where(inside[:, i, None], step_in, forward[:, i - 1])
        for i in range(longest - 2, -1, -1):
            step_out = np.logaddexp.reduce(pairs + (scores[:, i + 1] + backward[:, i + 1])[:, None, :], axis=2)
            backward[:, i] = np.where(inside[:, i + 1, None], step_out, 0.0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None]
        expected = np.exp(forward[..., 1] + backward[..., 1] - total) * inside
        joint = np.exp(forward[:, :-1, :, None] + pairs + (scores + backward)[:, 1:, None, :] - total[..., None, None]) * both[..., None, None]
        gradient = np.concatenate([np.bincount(at[:, 1], (wanted - expected).ravel()[at[:, 0]], len(names)),
                                   (seen_pairs - joint.sum(axis=(0, 1))).ravel()]) / count - decay * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        theta += rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return MainTextField({f: float(theta[i]) for f, i in names.items()}, theta[-4:].reshape(2, 2))


def extract_main_text(pages: DataFrame, field: MainTextField, column: str = "html") -> DataFrame:
    """``pages`` with the main text of each whole page as ``text`` and its length in code points as ``n_chars``.

    A null or empty page, or one without main text, gives an empty text.
    Repeated rows are read each, columns of the new names are replaced, and no
    pages give no rows.
    """
    @arrow_udf("string")
    def main_text(column: pa.Array) -> pa.Array:
        return pa.array((field.main_text(page.as_py() or "") for page in column), pa.string())

    return pages.withColumn("text", main_text(F.col(column).cast("string"))).withColumn("n_chars", F.length("text").cast("long"))
