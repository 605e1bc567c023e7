"""Language of documents by Bayesian fusion of the text with what surrounds it.

Four kinds of evidence are added up as log odds: the text under a model of
each language's letter sequences, the language declared in the markup, the
suffix of the address, and a prior of the host.  A host's prior is its own
documents' languages, smoothed by those of its suffix, and these by those of
the whole corpus, so a host with few documents leans on its suffix.

The text model is a naive Bayes classifier over hashed sequences of four
bytes, fitted on a bounded sample of documents with a declared language.  All
counts behind the priors cover the whole corpus.

The languages share out the probability among themselves, so a text in none of
them would still be given to one.  It is told by its sequences, which are rare
in all of the languages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from punctual.llm.shared import text_hash
from punctual.sources.feature_store import stored

LANGUAGES = ("de", "en", "es", "fr")

# Country suffixes that speak for a language.
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "uk": "en", "us": "en", "au": "en", "ie": "en", "es": "es", "mx": "es",
                    "ar": "es", "cl": "es", "fr": "fr"}

SLOTS = 1 << 15


def _slots(text: bytes) -> np.ndarray:
    """The slot of each sequence of four bytes; letters count, marks, digits and white space become one space."""
    codes = np.frombuffer(text.lower().translate(_LETTERS), np.uint8)
    codes = codes[~((codes == 32) & (np.concatenate([[32], codes[:-1]]) == 32))].astype(np.uint32)
    if len(codes) < 4:
        return np.empty(0, np.int64)
    words = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24
    return (words * np.uint32(0x9E3779B1) >> np.uint32(17)).astype(np.int64)


_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _stretches(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    return (text[i:i + size + 3] for i in range(0, len(text), size))


def fit_text_model(docs: DataFrame, text: str = "text", declared: str = "lang", per_language: int = 1_500,
                   languages: tuple[str, ...] = LANGUAGES) -> np.ndarray:
    """Log probability of each slot in each language, and how much it speaks for none of them, as the last row.

    The model is fitted on about ``per_language`` declared documents of each
    language.  The sample is drawn by a hash of the text, so it does not depend
    on how the table is laid out.  A language without documents gets an even
    distribution.
    """
    labelled = (docs.select(F.lower(F.substring(declared, 1, 2)).alias("language"), F.col(text).cast("string").alias("text"))
                .filter(F.col("language").isin(*languages) & (F.length("text") > 0)))
    counts = {row["language"]: row["n"] for row in labelled.groupBy("language").agg(F.count("*").alias("n")).collect()}
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for language, n in counts.items():
        chosen |= (F.col("language") == language) & (drawn < per_language / n)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), SLOTS), np.int64)
        for batch in batches:
            for language, document in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                for stretch in _stretches(document.as_py()):
                    totals[languages.index(language)] += np.bincount(_slots(stretch), minlength=SLOTS)
        row, slot = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(slot), pa.array(totals[row, slot])], names=["language", "slot", "n"])

    counted = (labelled.filter(chosen).select("language", "text")
               .mapInArrow(count, "language long, slot long, n long").groupBy("language", "slot").agg(F.sum("n").alias("n")).toArrow())
    totals = np.full((len(languages), SLOTS), 0.5)
    totals[counted["language"].to_numpy(), counted["slot"].to_numpy()] += counted["n"].to_numpy()
    model = np.log(totals / totals.sum(axis=1, keepdims=True))
    return np.concatenate([model, [_strangeness(totals, model)]]).astype(np.float32)


def _strangeness(totals: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Log odds of each slot for a text in none of the languages.

    A text is strange when its sequences, each taken in the language that has
    it most, are on average nearer to sequences drawn at random than to those
    of the sample.  A sequence of the sample is judged by the others, as new
    texts are.  Where a small sample hardly tells the two apart, a text has to
    be rarer still.
    """
    seen = totals - 0.5
    known = seen.any(axis=1)
    if not known.any():
        return np.zeros(totals.shape[1])
    familiar = model[known].max(axis=0)
    others = np.log(np.maximum(totals - 1, 0.5) / totals.sum(axis=1, keepdims=True))
    usual = (seen * others).sum() / seen.sum()
    return usual - max((usual - familiar.mean()) / 2, 1.0) - familiar


def text_evidence(model: np.ndarray, text: str = "text") -> Column:
    """The model's rows summed over the whole text, and the number of sequences it has, as one array.

    Neighbouring sequences say much the same, so each counts for a quarter.
    """
    scores = np.ascontiguousarray(model.T)

    @arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        found = []
        for document in texts.cast(pa.binary()):
            total, n = np.zeros(scores.shape[1]), 0
            for stretch in _stretches(document.as_py() or b""):
                slots = _slots(stretch)
                total += scores[slots].sum(axis=0, dtype=np.float64)
                n += len(slots)
            found.append([*(total / 4), float(n)])
        return pa.array(found, pa.list_(pa.float64()))

    return evidence(F.col(text).cast("string"))


def host_of(address: str | Column) -> Column:
    """The host of an address, or the whole value where it is not one; null as empty."""
    column = F.col(address) if isinstance(address, str) else address
    return F.lower(F.regexp_extract(F.coalesce(column.cast("string"), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#:]*)", 1))


def suffix_of(host: str) -> Column:
    """The last label of a host name; empty where it has one label only."""
    return F.regexp_extract(host, r"\.([^.]+)$", 1)


def host_priors(evidence: DataFrame, languages: tuple[str, ...] = LANGUAGES, weight: float = 20.0) -> DataFrame:
    """(host, prior): the share of each language among the host's documents, hierarchically smoothed.

    ``evidence`` has (host, suffix, likelihoods).  A document counts for the
    language its text speaks for most; one without letters or likelihoods for
    none.  A level counts as ``weight`` documents in the level below it.
    """
    best = F.array_position(F.slice("likelihoods", 1, len(languages)), F.array_max(F.slice("likelihoods", 1, len(languages))))
    counts = [F.count_if((best == i + 1) & (F.element_at("likelihoods", -1) > 0)).alias(f"n{i}") for i in range(len(languages))]
    hosts = evidence.groupBy("host", "suffix").agg(*counts)

    number = range(len(languages))

    def smoothed(above: Column) -> Column:
        n = sum((F.col(f"n{i}") for i in number), F.lit(0))
        return F.array(*((F.col(f"n{i}") + weight * F.element_at(above, i + 1)) / (n + weight) for i in number))

    corpus = [n or 0 for n in hosts.agg(*(F.sum(f"n{i}") for i in number)).first()]
    overall = F.array(*(F.lit((n + weight / len(languages)) / (sum(corpus) + weight)) for n in corpus))
    suffixes = (hosts.groupBy("suffix").agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in number))
                .select("suffix", smoothed(overall).alias("above")))
    return hosts.join(suffixes, "suffix").select("host", smoothed(F.col("above")).alias("prior"))


def identify_languages(docs: DataFrame, text: str = "text", declared: str = "lang", address: str = "source",
                       languages: tuple[str, ...] = LANGUAGES, trust: float = 0.9, least: float = 0.5,
                       per_language: int = 1_500, foreign: float = 1e-3) -> DataFrame:
    """One row per document: doc_id, declared, address, text_hash, language, probability and accepted.

    ``trust`` is the chance that a declared language, or a country suffix, is
    right, and ``foreign`` that of a text in none of the languages before it is
    read.  A document is rejected when no language reaches the probability
    ``least``, or when its text has no letters; its language is then null.
    Null evidence counts as missing, an unknown declared language too; repeated
    rows are judged each, other columns are not read, and no documents give no
    rows.
    """
    model = fit_text_model(docs, text, declared, per_language, languages)
    words = F.col(text).cast("string")
    # Each text is read once; all that follows works on this narrow table.
    heard = stored(docs.select(
        F.col("doc_id").cast("long"), F.col(declared).alias("declared"), F.col(address).alias("address"), text_hash(text),
        F.coalesce(words.rlike(r"\p{L}"), F.lit(False)).alias("has_letters"), host_of(address).alias("host"),
        text_evidence(model, text).alias("likelihoods")), "language-evidence")
    # Odds of the text being in none of the languages.
    strange = F.exp(F.element_at("likelihoods", len(languages) + 1)) * (foreign / (1 - foreign))
    facts = heard.select("host", suffix_of("host").alias("suffix"), F.when(strange < 1, F.col("likelihoods")).alias("likelihoods"))
    priors = stored(host_priors(facts, languages), "host-priors")

    said = F.lower(F.substring(F.col("declared").cast("string"), 1, 2))
    by_suffix = F.create_map(*(F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair))[suffix_of("host")]
    agree, differ = math.log(trust), math.log((1 - trust) / (len(languages) - 1))

    def speaks(heard: Column, language: str) -> Column:
        return F.when(heard == language, agree).when(heard.isin(*languages), differ).otherwise(0.0)

    logs = F.array(*(F.element_at("likelihoods", i + 1) + F.log(F.element_at("prior", i + 1)) + speaks(said, k) + speaks(by_suffix, k)
                     for i, k in enumerate(languages)))
    odds = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    best = F.element_at(F.array(*map(F.lit, languages)), F.array_position("logs", F.array_max("logs")).cast("int"))
    fused = (heard.join(priors, "host", "left").withColumn("logs", logs)
             .withColumn("probability", 1 / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b) / (1 + strange))
             .withColumn("accepted", F.col("has_letters") & (F.col("probability") >= least)))
    return fused.select("doc_id", "declared", "address", "text_hash", F.when(F.col("accepted"), best).alias("language"), "probability", "accepted")
