"""Shared SQL text (DuckDB dialect) stating what the feature jobs compute.

The queries of :mod:`punctual.plans` carry reference SQL over the raw tables
(registered as views ``departures_2015``, ``departures_2016``, ``carriers``
and ``airports``).  This module holds the common parts: lenient number
parsing, the typed departures, the holiday calendar and the feature rows.
"""

from __future__ import annotations

from punctual.operators.calendar import HOLIDAYS
from punctual.schema import DOUBLE_COLUMNS, INT_COLUMNS, RAW_SOURCE_COLUMNS, TYPED_COLUMNS

NUMBER_REGEX_SQL = r"'^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$'"


def number_sql(expr: str) -> str:
    """SQL parsing text to double: the trimmed plain number, else null."""
    return f"CAST(NULLIF(regexp_extract({expr}, {NUMBER_REGEX_SQL}, 1), '') AS DOUBLE)"


def int_sql(expr: str) -> str:
    """SQL parsing text to int, keeping the whole part, null beyond the int range."""
    return f"TRY_CAST(trunc({number_sql(expr)}) AS INTEGER)"


def typed_sql(name: str, raw: str) -> str:
    if name in DOUBLE_COLUMNS:
        return f"{number_sql(raw)} AS {name}"
    if name in INT_COLUMNS:
        return f"{int_sql(raw)} AS {name}"
    return f"{raw} AS {name}"


TYPED_SELECT_SQL = ",\n  ".join(typed_sql(t, r) for t, r in zip(TYPED_COLUMNS, RAW_SOURCE_COLUMNS))

HOLIDAY_LIST_SQL = ", ".join(f"DATE '{h.isoformat()}'" for h in HOLIDAYS)

# Common table expressions: raw rows of both years, typed rows, holiday
# calendar and feature rows (with lineage).
FEATURE_CTES_SQL = f"""
raw AS (
  SELECT * FROM departures_2015 UNION ALL SELECT * FROM departures_2016
),
parsed AS (
  SELECT {TYPED_SELECT_SQL},
  source_file, line_no
  FROM raw
),
holidays AS (SELECT unnest([{HOLIDAY_LIST_SQL}]) AS h),
calendar AS (
  SELECT CAST(d AS DATE) AS cal_date, year(d) AS cal_year,
         CAST(month(d) AS DOUBLE) AS cal_month, CAST(day(d) AS DOUBLE) AS cal_day,
         CAST((SELECT min(abs(date_diff('day', CAST(d AS DATE), h))) FROM holidays
               WHERE year(h) = year(d)) AS DOUBLE) AS hdays
  FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2016-12-31', INTERVAL 1 DAY) t(d)
),
features_lineage AS (
  SELECT p.Year, p.DepDelay AS Delay, p.Month, p.Day, p.Dow,
         CAST(floor(p.CRSDepTime / 100) AS DOUBLE) AS Hour, p.Distance,
         p.Carrier, p.Origin, p.Dest, c.hdays AS HDays,
         CAST(CASE WHEN p.DepDelay >= 15 THEN 1 ELSE 0 END AS DOUBLE) AS Delayed,
         p.TaxiOut, p.source_file, p.line_no
  FROM parsed p
  LEFT JOIN calendar c ON p.Year = c.cal_year AND p.Month = c.cal_month AND p.Day = c.cal_day
  WHERE p.DepDelay IS NOT NULL AND p.Cancelled = 0
),
features AS (
  SELECT Year, Delay, Month, Day, Dow, Hour, Distance, Carrier, Origin, Dest, HDays, Delayed
  FROM features_lineage
)
"""


def with_features(select_sql: str) -> str:
    """A full query: the feature CTEs followed by ``select_sql``."""
    return f"WITH {FEATURE_CTES_SQL}\n{select_sql}"
