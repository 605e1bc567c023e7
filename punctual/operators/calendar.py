"""Holiday calendar: days from each date to the nearest holiday of its year.

The calendar is a small dimension table (one row per day of the holiday
years, so at most 366 rows per year) built from the holiday list with native
array functions and no shuffle.  Feature rows pick up their holiday distance
through an equi-join on the three date parts, which the planner broadcasts as
long as the calendar is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions import flight_date

# Holidays used for the nearest-holiday distance: New Year's Day, Martin
# Luther King Day, Easter, Memorial Day, Independence Day, Labor Day,
# Columbus Day, Veterans Day, Thanksgiving, Christmas of 2015 and 2016.
HOLIDAYS = [
    dt.date(2015, 1, 1), dt.date(2015, 1, 19), dt.date(2015, 4, 5), dt.date(2015, 5, 25),
    dt.date(2015, 7, 4), dt.date(2015, 9, 7), dt.date(2015, 10, 12), dt.date(2015, 11, 11),
    dt.date(2015, 11, 26), dt.date(2015, 12, 25),
    dt.date(2016, 1, 1), dt.date(2016, 1, 18), dt.date(2016, 3, 27), dt.date(2016, 5, 30),
    dt.date(2016, 7, 4), dt.date(2016, 9, 5), dt.date(2016, 10, 10), dt.date(2016, 11, 11),
    dt.date(2016, 11, 24), dt.date(2016, 12, 25),
]


def holidays_frame(spark: SparkSession, holidays: list[dt.date] = HOLIDAYS) -> DataFrame:
    """Holidays as a table (holiday_year int, holiday date)."""
    return spark.createDataFrame([(h.year, h) for h in sorted(holidays)], "holiday_year int, holiday date")


def holiday_calendar(
    spark: SparkSession,
    holidays: list[dt.date] = HOLIDAYS,
    cross_year: bool = False,
) -> DataFrame:
    """One row per day from Jan 1 of the first holiday year to Dec 31 of the last.

    Columns: cal_date date, cal_year int, cal_month double, cal_day double,
    hdays double.  ``hdays`` is the smallest absolute day difference to a
    holiday of the same calendar year (so Dec 31 does not look ahead to the
    next New Year's Day); with ``cross_year`` every holiday counts.  A year
    without holidays gives null.
    """
    if not holidays:
        raise ValueError("holiday list is empty")
    first_year = min(h.year for h in holidays)
    last_year = max(h.year for h in holidays)
    every = F.array(*[F.lit(h) for h in sorted(holidays)])
    own = every if cross_year else F.filter(every, lambda h: F.year(h) == F.col("cal_year"))
    # Each year picks its holidays once; its days then only look at those.
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("cal_year")).withColumn("holidays", own)
    days = years.select("cal_year", "holidays", F.explode(F.sequence(
        F.make_date("cal_year", F.lit(1), F.lit(1)), F.make_date("cal_year", F.lit(12), F.lit(31)))).alias("cal_date"))
    day = F.col("cal_date")
    distance = F.array_min(F.transform("holidays", lambda h: F.abs(F.datediff(h, day))))
    return days.select("cal_date", "cal_year", F.month(day).cast("double").alias("cal_month"),
                       F.dayofmonth(day).cast("double").alias("cal_day"), distance.cast("double").alias("hdays"))


def attach_hdays(df: DataFrame, calendar: DataFrame, year: str = "Year", month: str = "Month",
                 day: str = "Day", out: str = "HDays") -> DataFrame:
    """Add the holiday distance of each row's (year, month, day).

    A left join on the three parts: rows whose parts are null, form
    no real date or fall outside the calendar get null and nothing fails.
    """
    cal = calendar.select("cal_year", "cal_month", "cal_day", F.col("hdays").alias(out))
    cond = (
        (F.col(year) == cal["cal_year"])
        & (F.col(month) == cal["cal_month"])
        & (F.col(day) == cal["cal_day"])
    )
    return df.join(cal, cond, "left").drop("cal_year", "cal_month", "cal_day")


def day_holiday_lookup(typed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every distinct flight date triple of the typed rows with its holiday distance.

    Columns: Year, Month, Day, rows, HDays, status ('ok', 'invalid' for a null
    part or no real date, 'outside' for a real date beyond the calendar).
    Rows are counted before the calendar join, so the join sees one row per
    distinct triple only.
    """
    days = typed.groupBy("Year", "Month", "Day").agg(F.count(F.lit(1)).alias("rows"))
    days = attach_hdays(days, calendar)
    real = flight_date(F.col("Year"), F.col("Month"), F.col("Day")).isNotNull()
    status = F.when(F.col("HDays").isNotNull(), "ok").when(real, "outside").otherwise("invalid")
    return days.select("Year", "Month", "Day", F.col("rows").cast("bigint"), "HDays", status.alias("status"))
