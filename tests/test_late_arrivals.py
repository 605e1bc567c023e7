"""Late arrivals per file agree with a brute-force count over rows built here."""

from __future__ import annotations

import math
import random
import re

from punctual.operators.quality import late_arrivals_by_file
from punctual.schema import RAW_SCHEMA, RAW_SOURCE_COLUMNS

NUMBER = re.compile(r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$", re.ASCII)
FILE_MONTH = re.compile(r"/([0-9]{6})")

# Made-up field texts: clean, padded, fractional and unreadable years and months.
YEAR_TEXTS = ["2015", " 2015 ", "2016", "2014", "2015.0", "NA", "", None, "99999999999"]
MONTH_TEXTS = [str(m) for m in range(1, 13)] + [" 3", "03", "13", "0", "x", None, "2.5", "-1"]
FILES = ["2015/201503_d000.csv", "2015/201512_d001.csv", "2016/201601_d000.csv", "2016/201606_d000.csv",
         "other/201606_d000.csv", "extra/late.csv"]


def _number(text):
    match = NUMBER.match(text) if text is not None else None
    return float(match.group(1)) if match else None


def _int(text):
    value = _number(text)
    if value is None:
        return None
    whole = math.trunc(value)
    return whole if -2**31 <= whole < 2**31 else None


def _rows(n=600, seed=11):
    rnd = random.Random(seed)
    rows = []
    for line in range(n):
        values = ["1"] * len(RAW_SOURCE_COLUMNS)
        values[0], values[1] = rnd.choice(YEAR_TEXTS), rnd.choice(MONTH_TEXTS)
        row = tuple(values) + (None, rnd.choice(FILES), line)
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)
    return rows


def _brute_force(rows):
    groups = {}
    for row in rows:
        name = row[-2]
        found = FILE_MONTH.search(name)
        year, month = _int(row[0]), _number(row[1])
        if not found or year is None or month is None or not 1 <= month <= 12:
            continue
        file_year, file_month = int(found.group(1)[:4]), int(found.group(1)[4:])
        lag = (file_year * 12 + file_month) - (year * 12 + month)
        if lag > 0:
            files, count = groups.get((file_year, file_month, year, month, lag), (set(), 0))
            groups[(file_year, file_month, year, month, lag)] = (files | {name}, count + 1)
    return sorted(k + (len(files), count) for k, (files, count) in groups.items())


def test_late_arrivals_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, RAW_SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in late_arrivals_by_file(df).collect())
    assert got == _brute_force(rows)
    assert got, "the built rows should contain late arrivals"
