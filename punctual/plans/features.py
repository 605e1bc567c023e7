"""Queries that type, clean and frame the raw departure tables.

Each function takes a session and the folder holding the tables and returns
a DataFrame; the ``*_SQL`` constants state the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.operators import calendar as cal_ops
from punctual.operators import prepare as prep
from punctual.operators import profiles
from punctual.plans.common import calendar, features, tables
from punctual.plans.sql_text import FEATURE_CTES_SQL, TYPED_SELECT_SQL, with_features
from punctual.schema import RAW_SOURCE_COLUMNS, TYPED_COLUMNS
from punctual.sources import feature_store as store
from punctual.sources import raw as sources


def prepare_features(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                     report: bool = True) -> DataFrame:
    """The cleaned, labelled feature table of both years, as written by the preprocess job.

    Writes the feature rows as Parquet partitioned by Year (replacing any
    earlier table at ``out_path``, if given), prints how many kept rows have
    no calendar day, and returns the stored table.  The report is one small
    aggregate over the written table, so the raw tables are scanned once.
    """
    return _stored(spark, features(spark, tables_dir, lineage=True), out_path, report)


def _stored(spark: SparkSession, rows: DataFrame, out_path: str | None, report: bool = True) -> DataFrame:
    path = out_path or store.new_path(spark, "features")
    store.write_feature_table(rows, path)
    table = store.read_feature_table(spark, path)
    if report:
        counts = prep.rows_without_calendar_day(table).first()
        print(f"feature table {path}: {counts.kept_rows} kept rows, "
              f"{counts.rows_without_calendar_day} without a calendar day")
    return table


def preprocess_csv(spark: SparkSession, csv_dir: str, out_path: str | None = None) -> DataFrame:
    """The preprocess job from delivered CSV files: type, clean, label, show five rows, store the feature table."""
    rows = prep.feature_rows(sources.read_departures_csv(spark, csv_dir), calendar(spark), lineage=True)
    store.preview(rows, 5).show()
    return _stored(spark, rows, out_path)


def typed_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """All records of the delivered CSV files as one typed table, each with its table, file and line."""
    typed = prep.parsed_departures(sources.read_departures_csv(spark, csv_dir), extra=["table"])
    return typed.select("table", "source_file", "line_no", *TYPED_COLUMNS)


PREPARE_FEATURES_SQL = with_features("SELECT * FROM features")


def parsed_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row typed into the 29 named columns, with source_file and line_no."""
    return prep.parsed_departures(tables(spark, tables_dir).all_departures())


PARSED_DEPARTURES_SQL = with_features("SELECT * FROM parsed")


def concat_years(spark: SparkSession, tables_dir: str, n: int = 2_500_000) -> DataFrame:
    """2015 whole and the first ``n`` rows of 2016 in file order, 29 text columns renamed."""
    t = tables(spark, tables_dir)
    return sources.concat_years(t.departures(2015), t.departures(2016), n)


_TEXT_RENAME_SQL = ", ".join(f"{r} AS {t}" for r, t in zip(RAW_SOURCE_COLUMNS, TYPED_COLUMNS))

CONCAT_YEARS_SQL = f"""
SELECT {_TEXT_RENAME_SQL} FROM departures_2015
UNION ALL
SELECT {_TEXT_RENAME_SQL} FROM (
  SELECT * FROM departures_2016 ORDER BY source_file, line_no LIMIT 2500000
)
"""


def capped_file_scan(spark: SparkSession, tables_dir: str, n: int = 2_500_000) -> DataFrame:
    """The first ``n`` rows of the 2016 table in file order, all columns."""
    return sources.capped_file_scan(tables(spark, tables_dir).departures(2016), n)


CAPPED_FILE_SCAN_SQL = "SELECT * FROM departures_2016 ORDER BY source_file, line_no LIMIT 2500000"


def default_origin(spark: SparkSession, tables_dir: str) -> str | None:
    """The most frequent origin code over both raw tables (ties: smallest code)."""
    return prep.most_frequent_value(tables(spark, tables_dir).all_departures(), "origin")


def exploration_frame(spark: SparkSession, tables_dir: str, n: int = 2_500_000, origin: str | None = None) -> DataFrame:
    """The exploration's working frame: capped two-year read, one origin, delay present."""
    origin = default_origin(spark, tables_dir) if origin is None else origin
    return prep.exploration_frame(concat_years(spark, tables_dir, n), origin)


def exploration_frame_with_order(spark: SparkSession, tables_dir: str, n: int = 2_500_000,
                                 origin: str | None = None) -> DataFrame:
    """The exploration frame with its file order: table_order (2015 = 0, 2016 = 1), source_file, line_no."""
    origin = default_origin(spark, tables_dir) if origin is None else origin
    t = tables(spark, tables_dir)
    keep = ["table_order", "source_file", "line_no"]
    first = t.departures(2015).withColumn("table_order", F.lit(0))
    second = sources.first_rows_in_file_order(t.departures(2016), n).withColumn("table_order", F.lit(1))
    rows = sources.positional_text_frame(first, keep).unionByName(sources.positional_text_frame(second, keep))
    return prep.exploration_frame(rows, origin, keep=keep)


_TOP_ORIGIN_SQL = "(SELECT origin FROM raw GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)"

EXPLORATION_FRAME_CTE_SQL = f"""
capped AS (
  SELECT * FROM departures_2015
  UNION ALL
  SELECT * FROM (SELECT * FROM departures_2016 ORDER BY source_file, line_no LIMIT 2500000)
),
frame AS (
  SELECT * FROM (
    SELECT {TYPED_SELECT_SQL}
    FROM capped
    WHERE origin = {_TOP_ORIGIN_SQL}
  ) WHERE DepDelay IS NOT NULL
)
"""

EXPLORATION_FRAME_SQL = f"""
WITH {FEATURE_CTES_SQL}, {EXPLORATION_FRAME_CTE_SQL}
SELECT Year, Month, Day, Dow, Carrier, Origin, Dest, DepDelay, CRSDepTime, Distance,
       DepDelay >= 15 AS Delayed
FROM frame
"""


def totals(spark: SparkSession, tables_dir: str, n: int = 2_500_000, origin: str | None = None) -> DataFrame:
    """Flights and delayed flights of the exploration frame."""
    return profiles.totals(exploration_frame(spark, tables_dir, n, origin))


TOTALS_SQL = f"""
WITH {FEATURE_CTES_SQL}, {EXPLORATION_FRAME_CTE_SQL}
SELECT CAST(count(*) AS BIGINT) AS flights, CAST(count(*) FILTER (WHERE DepDelay >= 15) AS BIGINT) AS delayed
FROM frame
"""


def default_feature_origin(spark: SparkSession, tables_dir: str) -> str | None:
    """The most frequent Origin of the feature rows (ties: smallest code)."""
    return prep.most_frequent_value(features(spark, tables_dir, hdays=False), "Origin")


def filter_origin(spark: SparkSession, tables_dir: str, origin: str | None = None) -> DataFrame:
    """Feature rows of flights leaving one airport (default: the busiest origin)."""
    origin = default_feature_origin(spark, tables_dir) if origin is None else origin
    return prep.filter_origin(features(spark, tables_dir), origin)


FILTER_ORIGIN_SQL = with_features("""
SELECT * FROM features
WHERE Origin = (SELECT Origin FROM features WHERE Origin IS NOT NULL
                GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1)
""")


def day_holiday_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw flight date triple with its holiday distance and status."""
    raw = tables(spark, tables_dir).all_departures()
    typed = raw.select(*prep.typed_columns(raw, ["Year", "Month", "Day"]))
    return cal_ops.day_holiday_lookup(typed, calendar(spark))


DAY_HOLIDAY_LOOKUP_SQL = with_features("""
SELECT p.Year, p.Month, p.Day, CAST(count(*) AS BIGINT) AS rows, any_value(c.hdays) AS HDays,
       CASE WHEN any_value(c.hdays) IS NOT NULL THEN 'ok'
            WHEN p.Year IS NULL OR p.Month IS NULL OR p.Day IS NULL
                 OR p.Month <> floor(p.Month) OR p.Day <> floor(p.Day)
                 OR p.Month NOT BETWEEN 1 AND 12 OR p.Day NOT BETWEEN 1 AND 31
                 OR TRY_CAST(printf('%04d-%02d-%02d', p.Year, CAST(p.Month AS INTEGER), CAST(p.Day AS INTEGER)) AS DATE) IS NULL
            THEN 'invalid' ELSE 'outside' END AS status
FROM parsed p
LEFT JOIN calendar c ON p.Year = c.cal_year AND p.Month = c.cal_month AND p.Day = c.cal_day
GROUP BY p.Year, p.Month, p.Day
""")
