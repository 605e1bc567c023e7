"""Records of large quoted CSV files, cut by many tasks, against Python's own reader."""

from __future__ import annotations

import csv
import io
import random

import pytest

from punctual.operators.prepare import kept_raw_rows
from punctual.schema import RAW_SOURCE_COLUMNS
from punctual.sources.csv_records import csv_records
from punctual.sources.raw import read_departures_csv

# Fields made up for the test: with commas, doubled quotes, line breaks and nothing at all.
FIELDS = ["14.00", "", " ", "a,b", 'say "no"', '"', "two\nlines", "\n", "x\n\ny", "line\r\nfeed", "ü", "NA"]


def written(path, rows: list[list[str]]) -> str:
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows([[*RAW_SOURCE_COLUMNS, ""], *rows])
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.getvalue().encode())
    return text.getvalue()


@pytest.fixture
def small_blocks(spark):
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_blocks_are_cut_into_whole_records(spark, tmp_path, small_blocks):
    draw = random.Random(4)
    expected = {}
    for table, name in (("a", "1"), ("a", "2"), ("b", "1")):
        rows = [[draw.choice(FIELDS) for _ in range(29)] + [""] for _ in range(60)]
        # Longer than several blocks, so that some blocks hold no record's start.
        rows[30][4] = "long\n" * 600
        written(tmp_path / "csv" / f"table={table}" / f"source_file={name}" / "part.csv", rows)
        expected |= {(table, name, i + 2): row[:29] for i, row in enumerate(rows)}
    records = csv_records(spark, str(tmp_path / "csv"))
    assert records.select("file").distinct().count() == 3
    found = read_departures_csv(spark, str(tmp_path / "csv"))
    assert found.rdd.getNumPartitions() > 10
    got = {(str(r["table"]), str(r["source_file"]), r["line_no"]): [r[c] or "" for c in RAW_SOURCE_COLUMNS] for r in found.collect()}
    assert got == expected


def test_odd_files(spark, tmp_path):
    folder = tmp_path / "2015"
    written(folder / "header_only.csv", [])
    (folder / "empty.csv").write_text("")
    (folder / "blank_lines.csv").write_text("year\n\n2015,1\n\n\n2016,\"\n\"\n")
    rows = read_departures_csv(spark, str(folder)).collect()
    assert sorted((r["line_no"], r["year"], r["month"], r["origin"]) for r in rows) == [(2, "2015", "1", None), (3, "2016", "\n", None)]


def test_filters_on_fields_do_not_parse_records_again(spark, tmp_path, capsys):
    written(tmp_path / "csv" / "part.csv", [["14.00"] * 29 + [""]])
    kept_raw_rows(read_departures_csv(spark, str(tmp_path / "csv"))).explain()
    assert capsys.readouterr().out.count("from_csv(") == 1
