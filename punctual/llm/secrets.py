"""Secrets in whole texts, told apart by who else has them.

Texts are searched for assigned secrets, access keys and long hex strings,
which are always reported, and for tokens of known shape, of which only those
that look live are.  What decides is how the same value is spread over the
corpus: an example that documentation hands out turns up with many owners,
a leaked credential with one or two.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.shared import whole_text
from punctual.sources.feature_store import stored


class Kind(NamedTuple):
    """A pattern, the group that holds the value, and its least length; ``always``: reported whoever has it."""

    name: str
    pattern: str
    group: int
    least: int
    always: bool


KINDS = [
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    # Runs of the class in question, so asking for the least length here finds the same ones sooner.
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20, True),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24, True),
    # Token prefixes of code hosts, chat and payment services; signed web tokens; private keys.
    Kind("issued", r"\b(?:gh[opsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{16,})", 0, 20, False),
    Kind("signed", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}", 0, 40, False),
    Kind("private", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}", 0, 60, False),
]


def _found(text: Column, kind: Kind) -> Column:
    """The pattern's matches: characters since the last one, length, and a hash of a long enough value, else null."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else matches
    gaps = F.split(text, kind.pattern, -1)
    rows = F.zip_with(gaps, F.arrays_zip(matches.alias("all"), values.alias("value")), lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match["all"]).alias("length"),
        F.when(F.length(match["value"]) >= kind.least, F.xxhash64(match["value"])).alias("value")))
    return F.when(F.size(matches) > 0, F.filter(rows, lambda row: F.isnotnull(row["length"])))


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", live_owners: int = 2) -> DataFrame:
    """One row per document: doc_id, the spans found, and how widely their values are spread.

    ``spans`` is an array of (start, kind_no, kind, end, always, owners,
    repositories) in text order, in code points with the end exclusive.  Kinds
    that are not always reported are kept only where at most ``live_owners``
    owners have the value.  A null text has no spans, a null owner or
    repository is not counted as one, repeated rows are reported each, other
    columns are not read, and no documents give no rows.
    """
    text = F.col("_text")
    scanned = docs.select(F.col("doc_id").cast("long"), F.col(owner).alias("owner"), F.col(repository).alias("repository"),
                          whole_text().alias("_text"))
    rows = stored(scanned.select("doc_id", "owner", "repository", F.monotonically_increasing_id().alias("row"),
                                 *(_found(text, kind).alias(kind.name) for kind in KINDS)), "secret-candidates")

    by_kind = F.filter(F.array(*(F.struct(F.lit(i).alias("kind_no"), F.lit(k.name).alias("kind"), F.lit(k.always).alias("always"),
                                          F.col(k.name).alias("found")) for i, k in enumerate(KINDS))), lambda k: F.isnotnull(k["found"]))
    reached = Window.partitionBy("row", "kind_no").orderBy("number")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(reached)
    candidates = (rows.select("row", "owner", "repository", F.explode(by_kind).alias("of"))
                  .select("row", "owner", "repository", "of.kind_no", "of.kind", "of.always", F.posexplode("of.found").alias("number", "match"))
                  .select("row", "owner", "repository", "kind_no", "kind", "always", end.alias("end"),
                          (end - F.col("match.length")).alias("start"), "match.value").filter("value IS NOT NULL"))
    spread = candidates.groupBy("value").agg(F.count_distinct("owner").alias("owners"),
                                             F.count_distinct("repository").alias("repositories"))
    span = F.struct("start", "kind_no", "kind", "end", "always", "owners", "repositories")
    spans = (candidates.join(spread, "value").filter(F.col("always") | (F.col("owners") <= live_owners))
             .groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans")))
    return rows.select("doc_id", "row").join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def joined_spans(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
