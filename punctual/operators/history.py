"""What is known of a flight before it departs: recent delay rates and its aircraft's inbound delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions import delayed_flag, flight_date


def with_trailing_rates(features: DataFrame, columns: tuple[str, ...] = ("Carrier", "Origin"), days: int = 28) -> DataFrame:
    """``features`` with the flights and delay rate of each column's value over the ``days`` days before the flight's.

    Adds ``<column>_flights`` and ``<column>_rate`` in lower case.  Flights are
    first counted per day, so windows run over days, never over flights.  A row
    whose value is null or whose date is not real has no flights and a null
    rate, and a row without a real date counts for no other.
    """
    rows = features.withColumn("flight_date", flight_date("Year", "Month", "Day"))
    daily = (rows.filter(F.col("flight_date").isNotNull()).groupBy("flight_date", *columns)
             .agg(F.count(F.lit(1)).alias("flights"), F.sum("Delayed").alias("delayed")))
    added = []
    for column in columns:
        flights, rate = f"{column.lower()}_flights", f"{column.lower()}_rate"
        before = Window.partitionBy(column).orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
        recent = (daily.filter(F.col(column).isNotNull()).groupBy("flight_date", column)
                  .agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"))
                  .select("flight_date", column, F.sum("flights").over(before).alias(flights),
                          (F.sum("delayed").over(before) / F.sum("flights").over(before)).alias(rate)))
        rows = rows.join(recent, ["flight_date", column], "left")
        added += [F.coalesce(flights, F.lit(0)).cast("bigint").alias(flights), F.col(rate)]
    return rows.select(*features.columns, *added)


def aircraft() -> Column:
    """The registration of a typed flight's aircraft, trimmed; null where it is blank."""
    tail = F.regexp_replace("TailNum", r"^\s+|\s+$", "")
    return F.when(tail != "", tail)


def inbound_aircraft_delay(departures: DataFrame) -> DataFrame:
    """For each departure, how late its aircraft arrived from its previous flight of the same day.

    ``departures`` are typed rows with their table, file and line; repeated
    deliveries count once.  The previous flight has the latest earlier
    scheduled time, and of several at that time the one that arrived latest.
    An aircraft's flights are reduced to one row for each scheduled time before
    they are put in order, so a tail number that many rows share is no burden.
    """
    line, day = ["table", "source_file", "line_no"], ["aircraft", "Year", "Month", "Day"]
    flights = (departures.filter(F.col("Cancelled") == 0).withColumn("aircraft", aircraft())
               .select(*line, *day, "CRSDepTime", "DepDelay", "ArrDelay"))
    times = (flights.dropna(subset=[*day, "CRSDepTime"]).groupBy(*day, "CRSDepTime")
             .agg(F.max("ArrDelay").alias("arrival_delay")))
    in_order = Window.partitionBy(*day).orderBy("CRSDepTime")
    previous = times.select(*day, "CRSDepTime", F.lag("CRSDepTime").over(in_order).alias("previous_time"),
                            F.lag("arrival_delay").over(in_order).alias("inbound_delay"))
    departed = flights.drop("ArrDelay").filter(F.col("DepDelay").isNotNull()).dropDuplicates(line)
    return departed.join(previous, [*day, "CRSDepTime"], "left").select(
        *line, "aircraft", "CRSDepTime", "previous_time", "inbound_delay", delayed_flag("DepDelay").alias("Delayed"))
