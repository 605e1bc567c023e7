"""Building blocks shared by the query functions: tables, calendar, feature rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from punctual.operators.calendar import HOLIDAYS, holiday_calendar
from punctual.operators.prepare import feature_rows
from punctual.sources.raw import DepartureTables


def tables(spark: SparkSession, tables_dir: str) -> DepartureTables:
    return DepartureTables(spark, tables_dir)


def calendar(spark: SparkSession, holidays: list[dt.date] = HOLIDAYS) -> DataFrame:
    return holiday_calendar(spark, holidays)


def features(spark: SparkSession, tables_dir: str, lineage: bool = False, extra: list[str] | None = None,
             hdays: bool = True) -> DataFrame:
    """Feature rows of both yearly tables of ``tables_dir``; without ``hdays`` they skip the holiday calendar."""
    raw = tables(spark, tables_dir).all_departures()
    return feature_rows(raw, calendar(spark) if hdays else None, lineage=lineage, extra=extra)
