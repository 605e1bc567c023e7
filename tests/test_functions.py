"""Scalar expressions, the holiday calendar, capped scans and CSV reading, on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile

from pyspark.sql import functions as F

from punctual.functions import delayed_flag, flight_date, hour_of_day, parse_double, parse_int
from punctual.operators.calendar import HOLIDAYS, holiday_calendar
from punctual.operators.prepare import parsed_departures
from punctual.schema import RAW_COLUMNS, RAW_SCHEMA, RAW_SOURCE_COLUMNS
from punctual.sources.raw import first_rows_in_file_order, read_departures, read_departures_csv

RULE = re.compile(r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$", re.ASCII)

# Made-up field texts covering clean, padded and unreadable numbers.
ODD_TEXTS = ["5", "-3.00", " 14.00 ", "\t7\n", "+2", "5.", ".5", "-.5", "1e5", "NaN", "Infinity", "n/a", "NA", "",
             " ", "0x10", "1d", "--5", "5-", "1 2", "0005", "2400", "1.2.3", "+", "-", "99999999999", "-2147483649",
             "3.999", "-3.999", "\x0b\x0c 12.5 \r\n\t", "7\n\n", "\n7", "+-1", "1..2", ".", "0.", "+.5", "00.50",
             "1 .5", "\u0661\u0662", "\uff15", "e5", "1f", "0x1p3", None]


def test_number_rule_matches_brute_force(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "x string")
    got = {r.x: (r.d, r.i) for r in df.select("x", parse_double("x").alias("d"), parse_int("x").alias("i")).collect()}
    for text in ODD_TEXTS:
        m = RULE.match(text) if text is not None else None
        value = float(m.group(1)) if m else None
        whole = int(value) if value is not None and -2**31 <= int(value) < 2**31 else None
        assert got[text] == (value, whole), text


def test_hour_and_label_edges(spark):
    rows = [(0.0, 14.0), (59.0, 15.0), (100.0, -1.0), (2359.0, None), (2400.0, 15.0), (None, 14.999)]
    df = spark.createDataFrame(rows, "t double, d double")
    got = [(r.h, r.l) for r in df.select(hour_of_day("t").alias("h"), delayed_flag("d").alias("l")).collect()]
    assert got == [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (23.0, None), (24.0, 1.0), (None, 0.0)]


def test_flight_date_only_for_real_dates(spark):
    rows = [(2016, 2.0, 29.0), (2015, 2.0, 29.0), (2016, 4.0, 31.0), (2015, 1.5, 1.0), (2015, 13.0, 1.0),
            (None, 1.0, 1.0), (2014, 12.0, 31.0), (2017, 1.0, 2.0), (-1, 1.0, 1.0), (2015, 1.0, 0.0)]
    df = spark.createDataFrame(rows, "y int, m double, d double")
    got = [r.f for r in df.select(flight_date("y", "m", "d").alias("f")).collect()]
    assert got == [dt.date(2016, 2, 29), None, None, None, None, None, dt.date(2014, 12, 31), dt.date(2017, 1, 2),
                   None, None]


def test_calendar_known_values(spark):
    cal = holiday_calendar(spark)
    rows = {r.cal_date: r.hdays for r in cal.collect()}
    assert len(rows) == 731
    assert sum(rows.values()) == 8873
    assert max(rows.values()) == 38 and rows[dt.date(2015, 2, 26)] == 38
    assert sum(1 for v in rows.values() if v == 0) == 20
    probes = {dt.date(2015, 1, 10): 9, dt.date(2015, 8, 5): 32, dt.date(2015, 12, 31): 6,
              dt.date(2016, 2, 29): 27, dt.date(2016, 8, 5): 31, dt.date(2016, 12, 31): 6}
    for day, value in probes.items():
        assert rows[day] == value
    cross = {r.cal_date: r.hdays for r in holiday_calendar(spark, HOLIDAYS, cross_year=True).collect()}
    assert cross[dt.date(2015, 12, 31)] == 1


def _raw_rows(n_files=5, seed=3):
    rnd = random.Random(seed)
    rows = []
    for f in range(n_files):
        name = f"2016/2016{f + 1:02d}_d000.csv"
        lines = rnd.randint(0, 40)
        for line in range(2, lines + 2):
            values = [str(rnd.randint(-20, 90))] * len(RAW_SOURCE_COLUMNS)
            row = tuple(values) + (None, name, line)
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)
    rnd.shuffle(rows)
    return rows


def test_first_rows_in_file_order_matches_sort(spark):
    rows = _raw_rows()
    df = spark.createDataFrame(rows, RAW_SCHEMA).repartition(3)
    ordered = sorted(rows, key=lambda r: (r[-2], r[-1]))
    for n in (0, 1, 7, 33, len(rows) - 1, len(rows), len(rows) + 5):
        got = sorted(tuple(r) for r in first_rows_in_file_order(df, n, block_lines=4).collect())
        assert got == sorted(ordered[:n]), n


def test_csv_records_keep_their_fields_and_lines(spark, tmp_path):
    # Made-up records: quoted commas, quotes and line breaks, an empty text, too few and too many fields.
    folder = tmp_path / "2015"
    folder.mkdir()
    width = len(RAW_SOURCE_COLUMNS)
    records = ['2015,"a,b","say ""x""","two\nlines","", pad ' + "," * (width - 5), "2016,1", "2017" + "," * (width + 3)]
    (folder / "201501_d000.csv").write_text("\n".join([",".join(RAW_SOURCE_COLUMNS) + ",", *records]) + "\n")
    rows = sorted(read_departures_csv(spark, str(folder)).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [2, 3, 4] and {r.source_file for r in rows} == {"2015/201501_d000.csv"}
    assert tuple(rows[0])[:7] == ("2015", "a,b", 'say "x"', "two\nlines", "", " pad ", None)
    assert tuple(rows[1])[:4] == ("2016", "1", None, None) and rows[2].year == "2017"


def test_csv_line_numbers_run_on_over_the_blocks_of_a_file(spark, tmp_path):
    folder = tmp_path / "2016"
    folder.mkdir()
    for name, count in (("201601_d000.csv", 30_000), ("201602_d000.csv", 7)):
        lines = [f"{i}" + "," * len(RAW_SOURCE_COLUMNS) for i in range(2, count + 2)]
        (folder / name).write_text("\n".join([",".join(RAW_SOURCE_COLUMNS) + ",", *lines]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        found = read_departures_csv(spark, str(folder))
        assert found.rdd.getNumPartitions() > 5
        assert found.count() == 30_007 and found.filter("year <> line_no").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_calendar_of_three_centuries(spark):
    holidays = [dt.date(1800, 7, 1), dt.date(2099, 12, 31)]
    days = holiday_calendar(spark, holidays)
    assert days.count() == (dt.date(2099, 12, 31) - dt.date(1800, 1, 1)).days + 1
    assert {r.hdays for r in days.filter("cal_year IN (1800, 2099) AND cal_month = 7 AND cal_day = 1").collect()} == {0.0, 183.0}


def test_flight_date_matches_python_dates(spark):
    years = [None, -1, 0, 1, 1999, 2015, 2016, 9999, 10000]
    months = [None, -1.0, 0.0, 1.0, 1.5, 2.0, 4.0, 12.0, 13.0]
    days = [None, 0.0, 1.0, 1.5, 28.0, 29.0, 30.0, 31.0, 32.0]
    rows = [(y, m, d) for y in years for m in months for d in days]
    df = spark.createDataFrame(rows, "y int, m double, d double")
    got = {(r.y, r.m, r.d): r.f for r in df.select("y", "m", "d", flight_date("y", "m", "d").alias("f")).collect()}

    def expected(y, m, d):
        if None in (y, m, d) or m != int(m) or d != int(d):
            return None
        try:
            return dt.date(y, int(m), int(d))
        except ValueError:
            return None

    for y, m, d in rows:
        assert got[(y, m, d)] == expected(y, m, d), (y, m, d)
