"""Tagging of raw rows: compiled code, and odd texts of numeric fields."""

from __future__ import annotations

import re

from punctual.operators.quality import quarantine_reasons
from punctual.schema import RAW_SCHEMA

# Java does not compile longer methods.
LONGEST_COMPILED = 8000


def flights(spark, **fields):
    usual = {"year": "2015", "month": "3.00", "day_of_month": "4", "crs_dep_time": "0915", "dep_delay": "3.00", "cancelled": "0.00"}
    row = usual | fields
    return spark.createDataFrame([tuple(row.get(f.name) for f in RAW_SCHEMA)], RAW_SCHEMA)


def test_the_code_that_tags_rows_is_short_enough_to_compile(spark, capsys, tmp_path):
    flights(spark).write.parquet(str(tmp_path / "rows"))
    quarantine_reasons(spark.read.schema(RAW_SCHEMA).parquet(str(tmp_path / "rows"))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < LONGEST_COMPILED


def test_only_text_that_is_neither_blank_nor_a_number_is_a_bad_number(spark):
    for text, bad in [(None, False), ("", False), (" \t", False), (" -3.50 ", False), ("1.", True), ("NA", True), ("1e5", True), ("1 2", True)]:
        reasons = quarantine_reasons(flights(spark, taxi_out=text)).first()["reasons"]
        assert reasons == (["bad_number"] if bad else []), text
