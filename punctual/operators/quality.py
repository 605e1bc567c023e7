"""Data-quality reports over raw departure rows.

All reports are single aggregations (with map-side partial aggregation) or
row-wise tagging; none gathers a group of raw rows into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions import flight_date, is_present, parse_double, parse_int
from punctual.schema import CAUSE_COLUMNS, DOUBLE_COLUMNS, NUMERIC_COLUMNS, RAW_SOURCE_COLUMNS, TYPED_COLUMNS

RAW_NAME = dict(zip(TYPED_COLUMNS, RAW_SOURCE_COLUMNS))

NUMBER_OR_BLANK = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)?\s*$"

# Quarantine reasons, as written into the ``reasons`` array.
REASONS = ["bad_cancelled", "bad_date", "bad_number", "bad_time", "no_delay", "outside_calendar"]


def _typed(name: str):
    raw = F.col(RAW_NAME[name])
    return parse_double(raw) if name in DOUBLE_COLUMNS else parse_int(raw)


def numeric_parse_report(raw: DataFrame) -> DataFrame:
    """Per numeric column: rows with present text, rows that parse, and the difference.

    One aggregation pass computes all 46 counts; the single result row is
    then unpivoted into one row per column.
    """
    aggs = []
    for name in NUMERIC_COLUMNS:
        aggs.append(F.count_if(is_present(RAW_NAME[name])).alias(f"p_{name}"))
        aggs.append(F.count_if(_typed(name).isNotNull()).alias(f"q_{name}"))
    wide = raw.agg(*aggs)
    pairs = ", ".join(f"'{n}', p_{n}, q_{n}" for n in NUMERIC_COLUMNS)
    long = wide.selectExpr(f"stack({len(NUMERIC_COLUMNS)}, {pairs}) AS (column_name, present, parsed)")
    return long.select("column_name", "present", "parsed", (F.col("present") - F.col("parsed")).alias("failed"))


def quarantine_reasons(raw: DataFrame, start: dt.date = dt.date(2015, 1, 1),
                       end: dt.date = dt.date(2016, 12, 31)) -> DataFrame:
    """Raw rows with a ``reasons`` array (distinct reasons in ascending text order, maybe empty).

    All numeric fields are matched in one array: written out one by one they
    make a method too long for Java to compile.  Typed values used by several
    rules are columns of their own, dropped from the result.
    """
    texts = F.array(*[RAW_NAME[n] for n in NUMERIC_COLUMNS])
    helpers = {"_bad_number": F.exists(texts, lambda text: ~text.rlike(NUMBER_OR_BLANK)),
               **{f"_t_{n}": _typed(n) for n in ["Year", "Month", "Day", "CRSDepTime", "Cancelled", "DepDelay"]}}
    staged = raw.withColumns(helpers)
    typed = lambda name: F.col(f"_t_{name}")
    day = flight_date(typed("Year"), typed("Month"), typed("Day"))
    hhmm = typed("CRSDepTime")
    bad_time = hhmm.isNotNull() & ~(hhmm.between(0, 2400) & (F.pmod(hhmm, F.lit(100.0)) < 60))
    cancelled = typed("Cancelled")
    # In ascending text order, so the list needs no sort; an unmet rule
    # leaves an empty marker that is removed.
    tags = [
        F.when(F.coalesce(~cancelled.isin(0, 1), F.lit(True)), F.lit("bad_cancelled")),
        F.when(day.isNull(), F.lit("bad_date")),
        F.when(F.col("_bad_number"), F.lit("bad_number")),
        F.when(bad_time, F.lit("bad_time")),
        F.when(typed("DepDelay").isNull(), F.lit("no_delay")),
        F.when(day.isNotNull() & ~day.between(F.lit(start), F.lit(end)), F.lit("outside_calendar")),
    ]
    reasons = F.array_remove(F.array(*[t.otherwise(F.lit("")) for t in tags]), "")
    return staged.withColumn("reasons", reasons).drop(*helpers)


def validate_and_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (tagged rows: source_file, line_no, reasons; clean raw rows), lazily."""
    tagged = quarantine_reasons(raw)
    bad = tagged.filter(F.size("reasons") > 0).select("source_file", "line_no", "reasons")
    clean = tagged.filter(F.size("reasons") == 0).drop("reasons")
    return bad, clean


def distinct_raw_rows(raw_with_table: DataFrame) -> DataFrame:
    """One row per distinct delivered line of each table, with its number of copies.

    Within a table, rows equal in (source_file, line_no) are copies of one
    delivered line, so the grouping uses that key instead of all columns.
    """
    return raw_with_table.groupBy("table", "source_file", "line_no").agg(F.count(F.lit(1)).alias("copies"))


def drop_repeated_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with every repeated delivery of a line reduced to one copy."""
    return raw.dropDuplicates(["source_file", "line_no"])


def rows_per_source_file(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct lines, repeated rows and rows of another month.

    Rows are first reduced per (file, line) - copies are identical, so one
    late flag holds for all of them - then per file.
    """
    digits = F.regexp_extract("source_file", r"/([0-9]{6})", 1)
    file_year = F.when(digits != "", F.substring(digits, 1, 4).cast("int"))
    file_month = F.when(digits != "", F.substring(digits, 5, 2).cast("int"))
    year, month = _typed("Year"), _typed("Month")
    late = F.coalesce(~((year == file_year) & (month == file_month)), F.lit(True))
    lines = raw.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.max(late.cast("int")).alias("late"))
    files = lines.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.col("copies") * F.col("late")).alias("late_rows"),
    )
    return files.select(
        "source_file", file_year.alias("file_year"), file_month.alias("file_month"),
        F.col("rows").cast("bigint").alias("rows"), F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
        (F.col("rows") - F.col("distinct_lines")).cast("bigint").alias("repeated"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
    )


def late_arrivals_by_file(raw: DataFrame) -> DataFrame:
    """Rows delivered in a file of a later month than their flight, per (file month, flight month).

    Columns: file_year, file_month, flight_year, flight_month, months_late,
    files, rows.  Tells how long a day must stay open before its counts are
    final.  Rows are first counted per (file, year text, month text), a
    partial aggregate on raw strings, and only those few groups are parsed;
    lateness is decided inside the next aggregate so the optimizer cannot
    push a parse back onto every row.  Rows with an unreadable flight year or
    month are not counted (they are quarantined, not late).  Repeated copies
    of a line count as rows, as they arrive.
    """
    def typed(name: str, c: str):
        return parse_double(F.col(c)) if name in DOUBLE_COLUMNS else parse_int(F.col(c))

    texts = raw.groupBy(
        "source_file", F.col(RAW_NAME["Year"]).alias("year_text"), F.col(RAW_NAME["Month"]).alias("month_text"),
    ).agg(F.count(F.lit(1)).alias("n"))
    digits = F.regexp_extract("source_file", r"/([0-9]{6})", 1)
    parsed = texts.select(
        "source_file",
        F.when(digits != "", F.substring(digits, 1, 4).cast("int")).alias("file_year"),
        F.when(digits != "", F.substring(digits, 5, 2).cast("int")).alias("file_month"),
        typed("Year", "year_text").alias("flight_year"), typed("Month", "month_text").alias("flight_month"), "n",
    ).withColumn(
        "months_late",
        (F.col("file_year") * 12 + F.col("file_month")) - (F.col("flight_year") * 12 + F.col("flight_month")),
    )
    is_late = (F.col("months_late") > 0) & F.col("flight_month").between(1, 12)
    keys = ["file_year", "file_month", "flight_year", "flight_month", "months_late"]
    per_file = (
        parsed.groupBy("source_file", *keys)
        .agg(F.sum(F.when(is_late, F.col("n"))).alias("rows"))
        .filter(F.col("rows").isNotNull())
    )
    return per_file.groupBy(*keys).agg(F.count(F.lit(1)).alias("files"), F.sum("rows").cast("bigint").alias("rows"))


def unknown_codes_report(raw: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Carrier and airport codes of raw rows that match no lookup row, with counts.

    Codes of all three columns are counted in one pass (one row per distinct
    code), then anti-joined against the distinct lookup codes, so the join
    never sees raw rows.
    """
    code = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    counts = (raw.select(F.explode(F.array(code("carrier", F.col("unique_carrier")), code("origin", F.col("origin")),
                                           code("dest", F.col("dest")))).alias("code"))
              .groupBy("code.kind", "code.value").agg(F.count(F.lit(1)).alias("rows")))
    known = carriers.select(code("carrier", F.col("code")).alias("code"))
    for kind in ("origin", "dest"):
        known = known.unionByName(airports.select(code(kind, F.col("code")).alias("code")))
    return counts.join(known.select("code.kind", "code.value").dropna().distinct(), ["kind", "value"], "left_anti")


def cause_minutes_by_carrier(typed: DataFrame) -> DataFrame:
    """Arrival-delay minutes by cause per carrier, over rows not cancelled."""
    rows = typed.filter(F.col("Cancelled") == 0)
    any_cause = F.lit(False)
    for c in CAUSE_COLUMNS:
        any_cause = any_cause | F.col(c).isNotNull()
    names = ["carrier_min", "weather_min", "nas_min", "security_min", "late_aircraft_min"]
    return rows.groupBy("Carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(any_cause).alias("with_causes"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for c, n in zip(CAUSE_COLUMNS, names)],
    )


def cancellation_rates(typed: DataFrame) -> DataFrame:
    """Cancellations per (Year, Month), by cancellation code, with unreadable flags counted apart."""
    rows = typed.filter(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    cancelled = F.col("Cancelled") == 1
    code = F.col("CancellationCode")
    out = rows.groupBy("Year", "Month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(F.coalesce(~F.col("Cancelled").isin(0, 1), F.lit(True))).alias("unknown"),
        *[F.count_if(cancelled & (code == F.lit(c))).alias(f"code_{c.lower()}") for c in "ABCD"],
    )
    return out.withColumn("rate", F.col("cancelled") / F.col("flights"))
