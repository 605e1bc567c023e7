"""A day's counts are final only once every file that may bring late rows has arrived."""

from __future__ import annotations

import datetime as dt

from punctual.streaming.jobs import read_daily_counts


def test_days_close_when_their_files_are_complete(spark, tmp_path):
    # Made-up counts and file names.
    days = [dt.date(2016, 9, 3), dt.date(2016, 10, 3), dt.date(2016, 12, 30)]
    spark.createDataFrame([(d, 5, 1) for d in days], "flight_date date, flights long, delayed long").write.parquet(
        str(tmp_path / "counts" / "batch_id=0"))
    names = [f"2016/2016{m}_d00{n}.csv" for m in ("09", "10", "11", "12") for n in (0, 1)]
    expected = spark.createDataFrame([(n,) for n in names], "source_file string")

    def closed(arrived: list[str], name: str) -> dict:
        spark.createDataFrame([(n,) for n in arrived], "source_file string").write.parquet(str(tmp_path / name))
        found = read_daily_counts(spark, str(tmp_path / "counts"), str(tmp_path / name), expected)
        return {r.flight_date: r.closed for r in found.collect()}

    assert closed([n for n in names if n != "2016/201612_d001.csv"], "most") == dict(zip(days, (True, False, False)))
    assert closed(names, "all") == dict.fromkeys(days, True)
