"""Typing, cleaning and labelling of raw departure rows.

The preprocess step of the project: raw text rows become 29 typed columns,
rows without a departure delay or not marked uncancelled are dropped, and
each kept row is labelled (Delayed), given its scheduled hour and its
distance to the nearest holiday.  All of it is one narrow plan (scan,
project, filter, calendar join) that never shuffles the departures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions import delayed_flag, hour_of_day, parse_double, parse_int
from punctual.operators.calendar import attach_hdays
from punctual.schema import (
    DELAY_THRESHOLD_MINUTES,
    DOUBLE_COLUMNS,
    FEATURE_COLUMNS,
    INT_COLUMNS,
    RAW_SOURCE_COLUMNS,
    TYPED_COLUMNS,
)

LINEAGE_COLUMNS = ["source_file", "line_no"]

# The typed columns that feature rows are made from; Cancelled only decides which rows are kept.
FEATURE_SOURCES = ["Year", "DepDelay", "Month", "Day", "Dow", "CRSDepTime", "Distance", "Carrier", "Origin", "Dest"]


def typed_columns(df: DataFrame, names: list[str] = TYPED_COLUMNS) -> list:
    """Typed expressions for the raw source fields, named as the analysis does."""
    by_name = dict(zip(TYPED_COLUMNS, RAW_SOURCE_COLUMNS))
    exprs = []
    for name in names:
        raw = F.col(by_name[name])
        if name in DOUBLE_COLUMNS:
            exprs.append(parse_double(raw).alias(name))
        elif name in INT_COLUMNS:
            exprs.append(parse_int(raw).alias(name))
        else:
            exprs.append(raw.alias(name))
    return exprs


def parsed_departures(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """All raw rows typed into the 29 named columns, plus source_file and line_no.

    One output row per input row; unreadable numbers become null.
    """
    keep = [c for c in (extra or []) if c in raw.columns]
    return raw.select(*typed_columns(raw), *LINEAGE_COLUMNS, *keep)


def kept_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the feature step keeps: a readable departure delay and cancelled = 0.

    The null checks on the raw text are implied by the parsed conditions; as
    plain column predicates they reach the Parquet scan.
    """
    return raw.filter(
        F.col("dep_delay").isNotNull()
        & F.col("cancelled").isNotNull()
        & parse_double("dep_delay").isNotNull()
        & (parse_int("cancelled") == 0)
    )


def feature_rows(raw: DataFrame, calendar: DataFrame | None, threshold: float = DELAY_THRESHOLD_MINUTES,
                 lineage: bool = False, extra: list[str] | None = None) -> DataFrame:
    """Kept raw rows turned into feature rows (the columns of FEATURE_COLUMNS).

    Without a ``calendar`` the rows have no HDays and are not joined to
    anything.  ``lineage`` keeps source_file and line_no; ``extra`` keeps
    further typed columns (for example TaxiOut) for reports on the same rows.
    """
    typed_names = FEATURE_SOURCES + [c for c in (extra or []) if c in TYPED_COLUMNS]
    typed = kept_raw_rows(raw).select(*typed_columns(raw, typed_names), *LINEAGE_COLUMNS,
                                      *[c for c in (extra or []) if c in raw.columns and c not in TYPED_COLUMNS])
    feats = typed.select(
        "*",
        F.col("DepDelay").alias("Delay"),
        hour_of_day("CRSDepTime").alias("Hour"),
        delayed_flag("DepDelay", threshold).alias("Delayed"),
    )
    cols = list(FEATURE_COLUMNS)
    if calendar is None:
        cols.remove("HDays")
    else:
        feats = attach_hdays(feats, calendar)
    cols += [c for c in (extra or []) if c not in cols]
    if lineage:
        cols += LINEAGE_COLUMNS
    return feats.select(*cols)


def prepare_features(raw: DataFrame, calendar: DataFrame, threshold: float = DELAY_THRESHOLD_MINUTES) -> DataFrame:
    """The cleaned, labelled feature table of all kept departures (repeats kept)."""
    return feature_rows(raw, calendar, threshold)


def rows_without_calendar_day(features: DataFrame) -> DataFrame:
    """Data-quality count: kept rows whose date has no calendar entry (null HDays)."""
    return features.agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.count_if(F.col("HDays").isNull()).alias("rows_without_calendar_day"),
    )


def filter_origin(df: DataFrame, origin: str | None) -> DataFrame:
    """Rows whose Origin equals ``origin`` exactly; all rows when ``origin`` is None."""
    if origin is None:
        return df
    return df.filter(F.col("Origin") == F.lit(origin))


def most_frequent_value(df: DataFrame, column: str) -> str | None:
    """The most frequent non-null value of a column (ties: smallest text).

    A partial aggregate per value followed by a top-1; only one value reaches
    the driver, and it is then used as a literal so filters on it push down.
    """
    top = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(column))
        .first()
    )
    return None if top is None else top[column]


def exploration_frame(text_rows: DataFrame, origin: str, threshold: float = DELAY_THRESHOLD_MINUTES,
                      keep: list[str] | None = None) -> DataFrame:
    """The exploration's working frame from positionally named text rows.

    Ten columns kept, rows of one origin with a readable departure delay;
    cancelled rows stay.  Delayed is a boolean here, as in the exploration.
    """
    def num(name: str):
        return parse_double(name) if name in DOUBLE_COLUMNS else parse_int(name)

    return (
        text_rows.filter((F.col("Origin") == F.lit(origin)) & F.col("DepDelay").isNotNull())
        .select(
            num("Year").alias("Year"), num("Month").alias("Month"), num("Day").alias("Day"),
            num("Dow").alias("Dow"), "Carrier", "Origin", "Dest",
            num("DepDelay").alias("DepDelay"), num("CRSDepTime").alias("CRSDepTime"),
            num("Distance").alias("Distance"), *(keep or []),
        )
        .filter(F.col("DepDelay").isNotNull())
        .withColumn("Delayed", F.col("DepDelay") >= F.lit(threshold))
    )
