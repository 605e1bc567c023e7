"""Delay profile queries over the feature rows of a tables folder.

Each function takes a session and the folder holding the tables; the
``*_SQL`` constants state the same result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.operators import profiles
from punctual.plans.common import features
from punctual.plans.sql_text import with_features

_RATE_SQL = ("CAST(count(*) AS BIGINT) AS flights, "
             "CAST(count(*) FILTER (WHERE Delayed = 1) AS BIGINT) AS delayed, "
             "count(*) FILTER (WHERE Delayed = 1) / count(*) AS rate")


def delay_rate_by_month(spark: SparkSession, tables_dir: str, origin: str | None = None) -> DataFrame:
    """Share of delayed departures per month."""
    return profiles.delay_rate_by_month(features(spark, tables_dir, hdays=False), origin)


DELAY_RATE_BY_MONTH_SQL = with_features(f"""
SELECT Month, {_RATE_SQL} FROM features WHERE Month IS NOT NULL GROUP BY Month
""")


def delay_rate_by_hour(spark: SparkSession, tables_dir: str, origin: str | None = None) -> DataFrame:
    """Share of delayed departures per scheduled hour (0-24)."""
    return profiles.delay_rate_by_hour(features(spark, tables_dir, hdays=False), origin)


DELAY_RATE_BY_HOUR_SQL = with_features(f"""
SELECT Hour, {_RATE_SQL} FROM features WHERE Hour IS NOT NULL GROUP BY Hour
""")


def delay_rate_by_weekday(spark: SparkSession, tables_dir: str, origin: str | None = None) -> DataFrame:
    """Share of delayed departures per day of week."""
    return profiles.delay_rate_by_weekday(features(spark, tables_dir, hdays=False), origin)


DELAY_RATE_BY_WEEKDAY_SQL = with_features(f"""
SELECT Dow, {_RATE_SQL} FROM features WHERE Dow IS NOT NULL GROUP BY Dow
""")


def delay_rate_by_holiday_distance(spark: SparkSession, tables_dir: str, origin: str | None = None) -> DataFrame:
    """Share of delayed departures per number of days to the nearest holiday."""
    return profiles.delay_rate_by_holiday_distance(features(spark, tables_dir), origin)


DELAY_RATE_BY_HOLIDAY_DISTANCE_SQL = with_features(f"""
SELECT HDays, {_RATE_SQL} FROM features GROUP BY HDays
""")


def carrier_having(spark: SparkSession, tables_dir: str, origin: str | None = None, min_rows: int = 10) -> DataFrame:
    """Delay rate per carrier with more than ``min_rows`` flights."""
    return profiles.carrier_having(features(spark, tables_dir, hdays=False), origin, min_rows)


CARRIER_HAVING_SQL = with_features(f"""
SELECT Carrier, {_RATE_SQL} FROM features WHERE Carrier IS NOT NULL
GROUP BY Carrier HAVING count(*) > 10
""")


def top_carriers(spark: SparkSession, tables_dir: str, origin: str | None = None, min_rows: int = 10,
                 k: int = 15) -> DataFrame:
    """The ``k`` carriers with the highest delay rate among those with enough flights."""
    return profiles.top_carriers(features(spark, tables_dir, hdays=False), origin, min_rows, k)


TOP_CARRIERS_SQL = with_features(f"""
SELECT CAST(row_number() OVER (ORDER BY rate DESC, Carrier) AS INTEGER) AS rank, Carrier, flights, rate
FROM (SELECT Carrier, {_RATE_SQL} FROM features WHERE Carrier IS NOT NULL
      GROUP BY Carrier HAVING count(*) > 10)
QUALIFY rank <= 15
""")


def rows_of_large_groups(spark: SparkSession, tables_dir: str, origin: str | None = None,
                         min_rows: int = 10) -> DataFrame:
    """Feature rows whose carrier has more than ``min_rows`` rows."""
    return profiles.rows_of_large_groups(features(spark, tables_dir), origin, min_rows)


ROWS_OF_LARGE_GROUPS_SQL = with_features("""
SELECT * FROM features
WHERE Carrier IN (SELECT Carrier FROM features WHERE Carrier IS NOT NULL GROUP BY Carrier HAVING count(*) > 10)
""")


def rows_per_day(spark: SparkSession, tables_dir: str, origin: str | None = None) -> DataFrame:
    """Rows per flight date triple and per year."""
    return profiles.rows_per_day(features(spark, tables_dir, hdays=False), origin)


ROWS_PER_DAY_SQL = with_features("""
SELECT Year, Month, Day, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE Delayed = 1) AS BIGINT) AS delayed,
       CAST(sum(count(*)) OVER (PARTITION BY Year) AS BIGINT) AS year_flights
FROM features GROUP BY Year, Month, Day
""")


def delay_profile_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay rates for every grouping of month, hour and carrier."""
    return profiles.delay_profile_cube(features(spark, tables_dir, hdays=False))


DELAY_PROFILE_CUBE_SQL = with_features(f"""
SELECT concat_ws('+', CASE WHEN grouping(Month) = 0 THEN 'Month' END,
                      CASE WHEN grouping(Hour) = 0 THEN 'Hour' END,
                      CASE WHEN grouping(Carrier) = 0 THEN 'Carrier' END) AS level,
       Month, Hour, Carrier, {_RATE_SQL}
FROM features WHERE Month IS NOT NULL AND Hour IS NOT NULL AND Carrier IS NOT NULL
GROUP BY CUBE (Month, Hour, Carrier)
""")


def carrier_rank_by_month(spark: SparkSession, tables_dir: str, min_rows: int = 10, k: int = 3) -> DataFrame:
    """The ``k`` most delayed carriers of each year and month."""
    return profiles.carrier_rank_by_month(features(spark, tables_dir, hdays=False), min_rows, k)


CARRIER_RANK_BY_MONTH_SQL = with_features(f"""
SELECT Year, Month, CAST(row_number() OVER (PARTITION BY Year, Month ORDER BY rate DESC, Carrier) AS INTEGER) AS rank,
       Carrier, flights, rate
FROM (SELECT Year, Month, Carrier, {_RATE_SQL} FROM features
      WHERE Year IS NOT NULL AND Month IS NOT NULL AND Carrier IS NOT NULL
      GROUP BY Year, Month, Carrier HAVING count(*) > 10)
QUALIFY rank <= 3
""")


def daily_delay_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily flights, delays, rate and trailing seven-day rate over 2015-2016."""
    return profiles.daily_delay_series(spark, features(spark, tables_dir, hdays=False))


DAILY_DELAY_SERIES_SQL = with_features("""
, days AS (
  SELECT CAST(d AS DATE) AS flight_date FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2016-12-31', INTERVAL 1 DAY) t(d)
), counts AS (
  SELECT TRY_CAST(printf('%04d-%02d-%02d', Year, CAST(Month AS INTEGER), CAST(Day AS INTEGER)) AS DATE) AS flight_date,
         count(*) AS flights, count(*) FILTER (WHERE Delayed = 1) AS delayed
  FROM features
  WHERE Month = floor(Month) AND Day = floor(Day) AND Month BETWEEN 1 AND 12 AND Day BETWEEN 1 AND 31
  GROUP BY 1
), series AS (
  SELECT d.flight_date, CAST(coalesce(c.flights, 0) AS BIGINT) AS flights, CAST(coalesce(c.delayed, 0) AS BIGINT) AS delayed
  FROM days d LEFT JOIN counts c USING (flight_date)
)
SELECT flight_date, flights, delayed,
       CASE WHEN flights > 0 THEN delayed / flights END AS rate,
       CASE WHEN sum(flights) OVER w > 0 THEN sum(delayed) OVER w / sum(flights) OVER w END AS rate_7d
FROM series
WINDOW w AS (ORDER BY flight_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
""")


def year_over_year_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's 2016 delay rate against the same month of 2015."""
    return profiles.year_over_year_by_month(features(spark, tables_dir, hdays=False))


YEAR_OVER_YEAR_BY_MONTH_SQL = with_features("""
SELECT Month,
  CAST(count(*) FILTER (WHERE Year = 2015) AS BIGINT) AS flights_2015,
  CASE WHEN count(*) FILTER (WHERE Year = 2015) > 0
       THEN count(*) FILTER (WHERE Year = 2015 AND Delayed = 1) / count(*) FILTER (WHERE Year = 2015) END AS rate_2015,
  CAST(count(*) FILTER (WHERE Year = 2016) AS BIGINT) AS flights_2016,
  CASE WHEN count(*) FILTER (WHERE Year = 2016) > 0
       THEN count(*) FILTER (WHERE Year = 2016 AND Delayed = 1) / count(*) FILTER (WHERE Year = 2016) END AS rate_2016,
  rate_2016 - rate_2015 AS change
FROM features WHERE Year IN (2015, 2016) AND Month IS NOT NULL GROUP BY Month
""")


def delay_histogram(spark: SparkSession, tables_dir: str, width: float = 15.0) -> DataFrame:
    """Departure delay distribution in fixed-width minute buckets, per year."""
    return profiles.delay_histogram(features(spark, tables_dir, hdays=False), width)


DELAY_HISTOGRAM_SQL = with_features("""
SELECT Year, CAST(floor(Delay / 15) * 15 AS DOUBLE) AS bucket_start, CAST(count(*) AS BIGINT) AS flights
FROM features GROUP BY 1, 2
""")


def route_delay_rates(spark: SparkSession, tables_dir: str, origin: str | None = None, min_rows: int = 10) -> DataFrame:
    """Delay rate, mean delay and mean distance per route with enough flights."""
    return profiles.route_delay_rates(features(spark, tables_dir, hdays=False), origin, min_rows)


ROUTE_DELAY_RATES_SQL = with_features(f"""
SELECT Origin, Dest, {_RATE_SQL}, avg(Delay) AS mean_delay, avg(Distance) AS mean_distance
FROM features WHERE Origin IS NOT NULL AND Dest IS NOT NULL
GROUP BY Origin, Dest HAVING count(*) > 10
""")


def hub_versus_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly delay rate of the busiest origin against all other origins."""
    return profiles.hub_versus_rest(features(spark, tables_dir, hdays=False))


HUB_VERSUS_REST_SQL = with_features(f"""
, hub AS (SELECT Origin AS hub_code FROM features WHERE Origin IS NOT NULL
          GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1)
SELECT Month, CASE WHEN Origin = hub_code THEN 'hub' ELSE 'rest' END AS side, hub_code, {_RATE_SQL}
FROM features, hub WHERE Month IS NOT NULL GROUP BY 1, 2, 3
""")


def taxi_out_by_origin_hour(spark: SparkSession, tables_dir: str, min_rows: int = 10) -> DataFrame:
    """Mean taxi-out minutes and delay rate per origin and scheduled hour."""
    return profiles.taxi_out_by_origin_hour(features(spark, tables_dir, extra=["TaxiOut"], hdays=False), min_rows)


TAXI_OUT_BY_ORIGIN_HOUR_SQL = with_features("""
SELECT Origin, Hour, CAST(count(*) AS BIGINT) AS flights, avg(TaxiOut) AS mean_taxi_out,
       count(*) FILTER (WHERE Delayed = 1) / count(*) AS rate
FROM features_lineage WHERE Origin IS NOT NULL AND Hour IS NOT NULL
GROUP BY Origin, Hour HAVING count(*) > 10
""")


def delay_rate_by_carrier_and_hour(spark: SparkSession, tables_dir: str, min_rows: int = 10) -> DataFrame:
    """Delay rate per (Carrier, Hour) with more than ``min_rows`` flights."""
    return profiles.delay_rate_by_carrier_and_hour(features(spark, tables_dir, hdays=False), min_rows)


DELAY_RATE_BY_CARRIER_AND_HOUR_SQL = with_features(f"""
SELECT Carrier, Hour, {_RATE_SQL} FROM features WHERE Carrier IS NOT NULL AND Hour IS NOT NULL
GROUP BY Carrier, Hour HAVING count(*) > 10
""")


def feature_table_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and month: feature rows and the share missing holiday distance, hour or distance."""
    return profiles.feature_table_drift(features(spark, tables_dir))


FEATURE_TABLE_DRIFT_SQL = with_features("""
SELECT Year, Month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE HDays IS NULL) AS BIGINT) AS no_hdays,
       CAST(count(*) FILTER (WHERE Hour IS NULL) AS BIGINT) AS no_hour,
       CAST(count(*) FILTER (WHERE Distance IS NULL) AS BIGINT) AS no_distance,
       no_hdays / rows AS share_no_hdays, no_hour / rows AS share_no_hour, no_distance / rows AS share_no_distance
FROM features GROUP BY Year, Month
""")
