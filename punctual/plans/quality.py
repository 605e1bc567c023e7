"""Data-quality and lookup queries over the raw departure tables.

Each function takes a session and the folder holding the tables; the
``*_SQL`` constants state the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.operators import lookups
from punctual.operators import prepare as prep
from punctual.operators import quality
from punctual.operators.prepare import feature_rows
from punctual.plans.common import calendar, features, tables
from punctual.plans.sql_text import int_sql, number_sql, with_features
from punctual.sources import feature_store as store
from punctual.schema import DOUBLE_COLUMNS, NUMERIC_COLUMNS, RAW_SOURCE_COLUMNS, TYPED_COLUMNS

_RAW = dict(zip(TYPED_COLUMNS, RAW_SOURCE_COLUMNS))


def _parse_sql(name: str) -> str:
    return number_sql(_RAW[name]) if name in DOUBLE_COLUMNS else int_sql(_RAW[name])


def _present_sql(name: str) -> str:
    return f"coalesce(NOT regexp_full_match({_RAW[name]}, '\\s*'), false)"


def numeric_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric source column: present, parsed and unreadable text values."""
    return quality.numeric_parse_report(tables(spark, tables_dir).all_departures())


NUMERIC_PARSE_REPORT_SQL = with_features("\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, CAST(count(*) FILTER (WHERE {_present_sql(n)}) AS BIGINT) AS present, "
    f"CAST(count({_parse_sql(n)}) AS BIGINT) AS parsed, "
    f"CAST(count(*) FILTER (WHERE {_present_sql(n)}) - count({_parse_sql(n)}) AS BIGINT) AS failed FROM raw"
    for n in NUMERIC_COLUMNS
))


# Raw fields that feature rows are made of.
FEATURE_TEXTS = ["year", "month", "day_of_month", "day_of_week", "unique_carrier", "origin", "dest", "crs_dep_time",
                 "dep_delay", "cancelled", "distance"]


def quarantine_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Set rows that break a rule apart and prepare the clean ones; returns both written tables.

    ``quarantined`` has source_file, line_no and reasons, ``features`` the
    feature rows of all clean raw rows.
    """
    path = out_path or store.new_path(spark, "quarantine")
    # Tagging parses every field of a row; one write sets both kinds of rows apart.
    tagged = quality.quarantine_reasons(tables(spark, tables_dir).all_departures()).select(
        "source_file", "line_no", "reasons", *FEATURE_TEXTS, (F.size("reasons") > 0).alias("quarantined"))
    tagged.write.mode("overwrite").partitionBy("quarantined").parquet(f"{path}/tagged")
    rows = spark.read.schema(tagged.schema).parquet(f"{path}/tagged")
    store.write_feature_table(feature_rows(rows.filter(~F.col("quarantined")), calendar(spark), lineage=True), f"{path}/features")
    return (rows.filter("quarantined").select("source_file", "line_no", "reasons"),
            store.read_feature_table(spark, f"{path}/features"))


def validate_and_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows breaking a data rule, with their sorted reasons, from the written quarantine table."""
    bad, _ = quarantine_job(spark, tables_dir)
    return bad


_BAD_NUMBER_SQL = " OR ".join(f"({_present_sql(n)} AND {_parse_sql(n)} IS NULL)" for n in NUMERIC_COLUMNS)

VALIDATE_AND_QUARANTINE_SQL = with_features(f"""
, checked AS (
  SELECT source_file, line_no,
    ({_BAD_NUMBER_SQL}) AS bad_number,
    {_parse_sql('CRSDepTime')} AS hhmm,
    {_parse_sql('DepDelay')} AS delay,
    {_parse_sql('Cancelled')} AS cancelled,
    CASE WHEN y BETWEEN 1 AND 9999 AND m = floor(m) AND d = floor(d) AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
         THEN TRY_CAST(printf('%04d-%02d-%02d', y, CAST(m AS INTEGER), CAST(d AS INTEGER)) AS DATE) END AS dt
  FROM (SELECT *, {_parse_sql('Year')} AS y, {_parse_sql('Month')} AS m, {_parse_sql('Day')} AS d FROM raw)
), tagged AS (
  SELECT source_file, line_no, list_sort(list_filter([
    CASE WHEN cancelled IS NULL OR cancelled NOT IN (0, 1) THEN 'bad_cancelled' END,
    CASE WHEN dt IS NULL THEN 'bad_date' END,
    CASE WHEN bad_number THEN 'bad_number' END,
    CASE WHEN hhmm IS NOT NULL AND NOT (hhmm BETWEEN 0 AND 2400 AND (hhmm - 100 * floor(hhmm / 100)) < 60) THEN 'bad_time' END,
    CASE WHEN delay IS NULL THEN 'no_delay' END,
    CASE WHEN dt IS NOT NULL AND dt NOT BETWEEN DATE '2015-01-01' AND DATE '2016-12-31' THEN 'outside_calendar' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM checked
)
SELECT * FROM tagged WHERE len(reasons) > 0
""")


def distinct_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct delivered line per table, with its number of copies."""
    return quality.distinct_raw_rows(tables(spark, tables_dir).all_departures(with_table=True))


DISTINCT_RAW_ROWS_SQL = """
SELECT 'departures_2015' AS "table", source_file, line_no, CAST(count(*) AS BIGINT) AS copies
FROM departures_2015 GROUP BY ALL
UNION ALL
SELECT 'departures_2016', source_file, line_no, CAST(count(*) AS BIGINT) FROM departures_2016 GROUP BY ALL
"""


def rows_per_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, distinct lines, repeats and rows of another month."""
    return quality.rows_per_source_file(tables(spark, tables_dir).all_departures())


ROWS_PER_SOURCE_FILE_SQL = with_features(f"""
, tagged AS (
  SELECT source_file, line_no,
         CAST(substr(regexp_extract(source_file, '/([0-9]{{6}})', 1), 1, 4) AS INTEGER) AS file_year,
         CAST(substr(regexp_extract(source_file, '/([0-9]{{6}})', 1), 5, 2) AS INTEGER) AS file_month,
         {_parse_sql('Year')} AS y, {_parse_sql('Month')} AS m
  FROM raw
)
SELECT source_file, any_value(file_year) AS file_year, any_value(file_month) AS file_month,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT line_no) AS BIGINT) AS distinct_lines,
       CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE NOT coalesce(y = file_year AND m = file_month, false)) AS BIGINT) AS late_rows
FROM tagged GROUP BY source_file
""")


def late_arrivals_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that arrive in a later month's file, per (file month, flight month)."""
    return quality.late_arrivals_by_file(tables(spark, tables_dir).all_departures())


LATE_ARRIVALS_BY_FILE_SQL = with_features(f"""
, per_file AS (
  SELECT source_file,
         TRY_CAST(substr(regexp_extract(source_file, '/([0-9]{{6}})', 1), 1, 4) AS INTEGER) AS file_year,
         TRY_CAST(substr(regexp_extract(source_file, '/([0-9]{{6}})', 1), 5, 2) AS INTEGER) AS file_month,
         {_parse_sql('Year')} AS flight_year, {_parse_sql('Month')} AS flight_month
  FROM raw
)
SELECT file_year, file_month, flight_year, flight_month,
       (file_year * 12 + file_month) - (flight_year * 12 + flight_month) AS months_late,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS rows
FROM per_file
WHERE flight_year IS NOT NULL AND flight_month BETWEEN 1 AND 12
  AND (file_year * 12 + file_month) - (flight_year * 12 + flight_month) > 0
GROUP BY file_year, file_month, flight_year, flight_month
""")


def unknown_codes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier and airport codes of the raw rows that match no lookup row."""
    t = tables(spark, tables_dir)
    return quality.unknown_codes_report(t.all_departures(), t.carriers(), t.airports())


UNKNOWN_CODES_REPORT_SQL = with_features("""
SELECT 'carrier' AS kind, unique_carrier AS value, CAST(count(*) AS BIGINT) AS rows FROM raw
WHERE unique_carrier IS NULL OR unique_carrier NOT IN (SELECT code FROM carriers WHERE code IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'origin', origin, CAST(count(*) AS BIGINT) FROM raw
WHERE origin IS NULL OR origin NOT IN (SELECT code FROM airports WHERE code IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'dest', dest, CAST(count(*) AS BIGINT) FROM raw
WHERE dest IS NULL OR dest NOT IN (SELECT code FROM airports WHERE code IS NOT NULL) GROUP BY 2
""")


def cause_minutes_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-delay minutes by cause for each carrier code."""
    return quality.cause_minutes_by_carrier(prep.parsed_departures(tables(spark, tables_dir).all_departures()))


CAUSE_MINUTES_BY_CARRIER_SQL = with_features("""
SELECT Carrier, CAST(count(*) AS BIGINT) AS flights,
  CAST(count(*) FILTER (WHERE CarrierDelay IS NOT NULL OR WeatherDelay IS NOT NULL OR NASDelay IS NOT NULL
                        OR SecurityDelay IS NOT NULL OR LateAircraftDelay IS NOT NULL) AS BIGINT) AS with_causes,
  CAST(coalesce(sum(CarrierDelay), 0) AS BIGINT) AS carrier_min,
  CAST(coalesce(sum(WeatherDelay), 0) AS BIGINT) AS weather_min,
  CAST(coalesce(sum(NASDelay), 0) AS BIGINT) AS nas_min,
  CAST(coalesce(sum(SecurityDelay), 0) AS BIGINT) AS security_min,
  CAST(coalesce(sum(LateAircraftDelay), 0) AS BIGINT) AS late_aircraft_min
FROM parsed WHERE Cancelled = 0 GROUP BY Carrier
""")


def cancellation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations per year and month, by cancellation code."""
    return quality.cancellation_rates(prep.parsed_departures(tables(spark, tables_dir).all_departures()))


CANCELLATION_RATES_SQL = with_features("""
SELECT Year, Month, CAST(count(*) AS BIGINT) AS flights,
  CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled,
  CAST(count(*) FILTER (WHERE Cancelled IS NULL OR Cancelled NOT IN (0, 1)) AS BIGINT) AS unknown,
  CAST(count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'A') AS BIGINT) AS code_a,
  CAST(count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'B') AS BIGINT) AS code_b,
  CAST(count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'C') AS BIGINT) AS code_c,
  CAST(count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'D') AS BIGINT) AS code_d,
  count(*) FILTER (WHERE Cancelled = 1) / count(*) AS rate
FROM parsed WHERE Year IS NOT NULL AND Month IS NOT NULL GROUP BY Year, Month
""")


def carrier_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature row with the airline that held its carrier code on the flight date."""
    return lookups.carrier_resolution(features(spark, tables_dir, hdays=False), tables(spark, tables_dir).carriers())


CARRIER_RESOLUTION_SQL = with_features("""
, rows AS (
  SELECT row_number() OVER () AS rid, Year, Month, Day, Carrier, upper(regexp_replace(Carrier, '^\\s+|\\s+$', '', 'g')) AS code, Delayed,
         CASE WHEN Month = floor(Month) AND Day = floor(Day) AND Month BETWEEN 1 AND 12 AND Day BETWEEN 1 AND 31
              THEN TRY_CAST(printf('%04d-%02d-%02d', Year, CAST(Month AS INTEGER), CAST(Day AS INTEGER)) AS DATE) END AS dt
  FROM features
), matched AS (
  SELECT r.*, c.airline_id, c.name AS airline_name,
         row_number() OVER (PARTITION BY r.rid ORDER BY c.valid_from DESC NULLS LAST, c.airline_id) AS k
  FROM rows r LEFT JOIN carriers c
    ON c.code = r.code AND c.valid_from <= r.dt AND (c.valid_to IS NULL OR r.dt <= c.valid_to)
)
SELECT Year, Month, Day, Carrier, code, CAST(airline_id AS INTEGER) AS airline_id, airline_name, Delayed
FROM matched WHERE k = 1
""")


def airport_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature row with origin and destination airport attributes."""
    return lookups.airport_resolution(features(spark, tables_dir, hdays=False), tables(spark, tables_dir).airports())


AIRPORT_RESOLUTION_SQL = with_features("""
, ap AS (
  SELECT code, state, latitude, longitude FROM airports
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY airport_id) = 1
)
SELECT f.Origin, f.Dest, o.state AS origin_state, o.latitude AS origin_lat, o.longitude AS origin_lon,
       d.state AS dest_state, d.latitude AS dest_lat, d.longitude AS dest_lon, f.Distance, f.Delayed
FROM features f LEFT JOIN ap o ON f.Origin = o.code LEFT JOIN ap d ON f.Dest = d.code
""")
