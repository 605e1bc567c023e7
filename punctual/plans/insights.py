"""Where delays come from and how far to trust their rates: aircraft, cancellations, routes, features and searches.

Each function takes a session and the folder holding the tables; the
``*_SQL`` constants state the same result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions import delayed_flag
from punctual.ml.models import fit_numeric_forest
from punctual.ml.permutation import permutation_importance as importance
from punctual.operators import events, rates
from punctual.operators.prepare import typed_columns
from punctual.plans.common import features, tables
from punctual.plans.sql_text import int_sql, number_sql
from punctual.plans.store import stored_features
from punctual.schema import EXPLORATION_FEATURES
from punctual.sources import searchable
from punctual.sources.feature_store import new_path, stored

LINE = events.LINE


def distinct_flights(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Typed ``columns`` of every delivered line of both years, repeated deliveries once."""
    raw = tables(spark, tables_dir).all_departures(with_table=True)
    return raw.select(*LINE, *typed_columns(raw, columns)).dropDuplicates(LINE)


def kept_flights(flights: DataFrame) -> DataFrame:
    """Flights that departed: not cancelled and with a known delay."""
    return flights.filter(F.col("DepDelay").isNotNull() & (F.col("Cancelled") == 0))


def cancellations_around_departure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each departure with the minutes since the last and until the next cancelled flight at its airport."""
    flights = distinct_flights(spark, tables_dir, ["Year", "Month", "Day", "CRSDepTime", "Origin", "DepDelay", "Cancelled"])
    timed = stored(flights.select(*LINE, "Origin", "DepDelay", "Cancelled", events.scheduled_minute().alias("minute")), "timed-flights")
    around = events.with_nearest_events(kept_flights(timed), timed.filter("Cancelled = 1"), "Origin", "minute")
    return around.select(*LINE, "Origin", F.col("since").alias("minutes_since"), F.col("until").alias("minutes_until"),
                         delayed_flag("DepDelay").alias("Delayed"))


def delay_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of late flights that an aircraft flew one after the other on a day."""
    columns = ["Year", "Month", "Day", "CRSDepTime", "Origin", "TailNum", "DepDelay", "Cancelled"]
    return events.delay_chains(kept_flights(distinct_flights(spark, tables_dir, columns)))


_FLIGHTS_SQL = rf"""
WITH raw AS (
  SELECT *, 'departures_2015' AS "table" FROM departures_2015 UNION ALL SELECT *, 'departures_2016' FROM departures_2016
),
flights AS (
  SELECT DISTINCT "table", source_file, line_no, origin AS Origin, dest AS Dest, unique_carrier AS Carrier,
         NULLIF(regexp_replace(tail_num, '^\s+|\s+$', '', 'g'), '') AS aircraft,
         {int_sql('year')} AS y, {number_sql('month')} AS m, {number_sql('day_of_month')} AS d,
         {number_sql('crs_dep_time')} AS planned, {number_sql('dep_delay')} AS delay, {int_sql('cancelled')} AS cancelled
  FROM raw
)
"""

CANCELLATIONS_AROUND_DEPARTURE_SQL = _FLIGHTS_SQL + """
, dated AS (
  SELECT *, CASE WHEN y BETWEEN 1 AND 9999 AND m = floor(m) AND d = floor(d)
                 THEN TRY_CAST(printf('%04d-%02d-%02d', y, CAST(m AS INTEGER), CAST(d AS INTEGER)) AS DATE) END AS dt
  FROM flights
),
timed AS (
  SELECT *, CASE WHEN planned = floor(planned) AND planned BETWEEN 0 AND 2400 AND planned % 100 < 60
                 THEN CAST((dt - DATE '1970-01-01') * 1440 + floor(planned / 100) * 60 + planned % 100 AS BIGINT) END AS t
  FROM dated
),
stops AS (SELECT DISTINCT Origin, t FROM timed WHERE cancelled = 1 AND t IS NOT NULL)
SELECT f."table", f.source_file, f.line_no, f.Origin,
       min(f.t - s.t) FILTER (WHERE s.t <= f.t) AS minutes_since, min(s.t - f.t) FILTER (WHERE s.t >= f.t) AS minutes_until,
       CASE WHEN any_value(f.delay) >= 15 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS Delayed
FROM timed f LEFT JOIN stops s ON f.Origin = s.Origin
WHERE f.delay IS NOT NULL AND f.cancelled = 0
GROUP BY f."table", f.source_file, f.line_no, f.Origin
"""

DELAY_CHAINS_SQL = _FLIGHTS_SQL + """
, kept AS (
  SELECT *, delay >= 15 AS late, aircraft IS NULL OR y IS NULL OR m IS NULL OR d IS NULL OR planned IS NULL AS unplaced
  FROM flights WHERE delay IS NOT NULL AND cancelled = 0
),
ordered AS (
  SELECT *, row_number() OVER day AS place,
         row_number() OVER (PARTITION BY aircraft, y, m, d, late ORDER BY planned, "table", source_file, line_no) AS place_of_kind
  FROM kept WHERE NOT unplaced WINDOW day AS (PARTITION BY aircraft, y, m, d ORDER BY planned, "table", source_file, line_no)
),
chains AS (
  SELECT aircraft, min((planned, "table", source_file, line_no, Origin, delay)) AS first, count(*) AS flights, sum(delay) AS delay
  FROM ordered WHERE late GROUP BY aircraft, y, m, d, place - place_of_kind
)
SELECT first[2] AS "table", first[3] AS source_file, first[4] AS line_no, aircraft, first[5] AS Origin, flights,
       first[6] AS first_delay, delay - first[6] AS later_delay
FROM chains
UNION ALL
SELECT "table", source_file, line_no, aircraft, Origin, 1, delay, 0.0 FROM kept WHERE late AND unplaced
"""


def out_of_fold_delay_rates(spark: SparkSession, tables_dir: str, train_year: int = 2015, test_year: int = 2016) -> DataFrame:
    """Delay rates of carriers, airports and routes as features that never contain a flight's own outcome."""
    columns = ["Year", "Carrier", "Origin", "Dest", "DepDelay", "Cancelled"]
    flights = kept_flights(distinct_flights(spark, tables_dir, columns)).filter(F.col("Year").isin(train_year, test_year))
    fold = F.when(F.col("Year") == train_year, F.pmod("line_no", F.lit(5))).cast("int")
    rows = stored(flights.select(*LINE, fold.alias("fold"), delayed_flag("DepDelay").alias("Delayed"), "Carrier", "Origin", "Dest"), "folds")
    return rates.with_out_of_fold_rates(rows, {"carrier_rate": ["Carrier"], "origin_rate": ["Origin"], "dest_rate": ["Dest"],
                                               "route_rate": ["Origin", "Dest"]}).drop("Carrier", "Origin", "Dest")


def _rate_sql(name: str, *columns: str) -> str:
    same = " AND ".join(f"p.{c} = r.{c}" for c in columns)
    return f"""(SELECT (coalesce(sum(p.Delayed), 0) + 20 * r.share) / (count(*) + 20) FROM rows p
               WHERE p.fold IS NOT NULL AND p.fold IS DISTINCT FROM r.fold AND {same}) AS {name}"""


OUT_OF_FOLD_DELAY_RATES_SQL = _FLIGHTS_SQL + f"""
, rows AS (
  SELECT "table", source_file, line_no, CASE WHEN y = 2015 THEN CAST(line_no % 5 AS INTEGER) END AS fold,
         CASE WHEN delay >= 15 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS Delayed, Carrier, Origin, Dest
  FROM flights WHERE delay IS NOT NULL AND cancelled = 0 AND y IN (2015, 2016)
),
shares AS (
  SELECT f.fold, avg(p.Delayed) AS share FROM (SELECT DISTINCT fold FROM rows) f
  LEFT JOIN rows p ON p.fold IS NOT NULL AND p.fold IS DISTINCT FROM f.fold GROUP BY f.fold
),
r AS (SELECT rows.*, share FROM rows JOIN shares ON rows.fold IS NOT DISTINCT FROM shares.fold)
SELECT r."table", r.source_file, r.line_no, r.fold, r.Delayed,
       {_rate_sql('carrier_rate', 'Carrier')}, {_rate_sql('origin_rate', 'Origin')},
       {_rate_sql('dest_rate', 'Dest')}, {_rate_sql('route_rate', 'Origin', 'Dest')}
FROM r
"""


def reliable_route_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All routes by how surely they run late, allowing for how few flights some have."""
    rows = features(spark, tables_dir, hdays=False)
    routes = rows.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("flights"), F.sum("Delayed").cast("long").alias("delayed"))
    return rates.rank_by_lower_bound(stored(routes, "routes"), ["Origin", "Dest"])


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the forecasts of the following year depend on each feature of the forest."""
    model, test = fit_numeric_forest(stored_features(spark, tables_dir))
    return spark.createDataFrame(importance(model, test, EXPLORATION_FEATURES), "feature string, auc double, shuffled_auc double, loss double")


def searchable_feature_table(spark: SparkSession, tables_dir: str, path: str | None = None, part_rows: int = 10_000) -> DataFrame:
    """Stores the feature table for searches, and returns how much of it a search for each value reads."""
    path = path or new_path(spark, "searchable-features")
    searchable.write_searchable_table(features(spark, tables_dir), path, part_rows)
    return searchable.parts_read_by_value(spark, path)
