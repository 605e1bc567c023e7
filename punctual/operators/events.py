"""What happens around a flight: the nearest events at its airport, and delays handed on by its aircraft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions import flight_date
from punctual.operators.history import aircraft
from punctual.schema import DELAY_THRESHOLD_MINUTES

LINE = ["table", "source_file", "line_no"]
DAY_MINUTES = 24 * 60


def scheduled_minute() -> Column:
    """Minutes from 1970 to a flight's scheduled departure; null unless date and time (hhmm, up to 2400) are real."""
    time = F.col("CRSDepTime")
    real = (time == F.floor(time)) & time.between(0, 2400) & (time % 100 < 60)
    minute = F.floor(time / 100) * 60 + time % 100
    return F.when(real, F.unix_date(flight_date("Year", "Month", "Day")) * DAY_MINUTES + minute).cast("long")


def with_nearest_events(rows: DataFrame, events: DataFrame, key: str, time: str, stretch: int = DAY_MINUTES) -> DataFrame:
    """``rows`` with ``since`` and ``until``: the time from the last event of their key, and to the next one.

    Both tables have ``key`` and a whole-numbered ``time``; an event at the same
    time counts for both.  Null where there is no such event, or no key or time.

    Rows and events are first reduced to distinct times, and these are put in
    order within stretches of time.  Each stretch learns from one row for each
    of the others which event came last before it and first after it, so that a
    key with a large share of all rows still spreads over many tasks.
    """
    times = (rows.select(key, time, F.lit(False).alias("event")).union(events.select(key, time, F.lit(True))).dropna(subset=[key, time])
             .groupBy(key, time).agg(F.max("event").alias("event")).withColumn("stretch", F.floor(F.col(time) / stretch)))
    happened = F.when(F.col("event"), F.col(time))
    in_order = Window.partitionBy(key).orderBy("stretch")
    around = times.groupBy(key, "stretch").agg(F.min(happened).alias("first"), F.max(happened).alias("last")).select(
        key, "stretch", F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min("first").over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    within = Window.partitionBy(key, "stretch").orderBy(time)
    upto, onward = (within.rowsBetween(Window.unboundedPreceding, 0), within.rowsBetween(0, Window.unboundedFollowing))
    near = times.withColumn("previous", F.max(happened).over(upto)).withColumn("next", F.min(happened).over(onward)).join(
        around, [key, "stretch"]).select(
            key, time, (F.col(time) - F.coalesce("previous", "before")).alias("since"), (F.coalesce("next", "after") - F.col(time)).alias("until"))
    return rows.join(near, [key, time], "left").select(*rows.columns, "since", "until")


def delay_chains(departures: DataFrame, threshold: float = DELAY_THRESHOLD_MINUTES) -> DataFrame:
    """Runs of late flights that one aircraft flew in a row on one day, one row for each.

    ``departures`` are typed flights with their table, file and line, each once.
    The first flight's line, aircraft and origin stand for the chain; ``flights``
    is its length, ``first_delay`` the delay it began with and ``later_delay``
    the sum of those after it.  A late flight whose aircraft, date or time is
    unknown is a chain of its own.
    """
    day, late = ["aircraft", "Year", "Month", "Day"], F.col("DepDelay") >= threshold
    flights = departures.withColumn("aircraft", aircraft()).select(*day, "CRSDepTime", *LINE, "Origin", "DepDelay", late.alias("late"))
    in_order = Window.partitionBy(*day).orderBy("CRSDepTime", *LINE)
    begins = F.col("late") & ~F.coalesce(F.lag("late").over(in_order), F.lit(False))
    chains = (flights.dropna(subset=[*day, "CRSDepTime"]).withColumn("begins", begins.cast("int"))
              .withColumn("chain", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).filter("late")
              .groupBy(*day, "chain").agg(F.min(F.struct("CRSDepTime", *LINE, "Origin", "DepDelay")).alias("first"),
                                          F.count(F.lit(1)).alias("flights"), F.sum("DepDelay").alias("delay")))
    alone = flights.filter("late").filter(F.greatest(*(F.isnull(c).cast("int") for c in [*day, "CRSDepTime"])) == 1)
    return chains.select(*(f"first.{c}" for c in LINE), "aircraft", "first.Origin", "flights", F.col("first.DepDelay").alias("first_delay"),
                         (F.col("delay") - F.col("first.DepDelay")).alias("later_delay")).union(
        alone.select(*LINE, "aircraft", "Origin", F.lit(1).cast("long"), "DepDelay", F.lit(0.0)))
