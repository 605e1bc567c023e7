"""Airport reports from stored summaries against a plain computation over the flights."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from punctual.plans.common import tables
from punctual.plans.sql_text import with_features
from punctual.sources import summaries
from tests.conftest import duck


def test_reports_follow_every_delivery(spark, medium_dir, tmp_path):
    path, delivered = str(tmp_path / "summaries"), tables(spark, medium_dir).all_departures(with_table=True)
    # The first delivery lacks lines and is replaced; a file that arrives without any flight to report leaves none behind.
    summaries.store_summaries(delivered.filter("line_no % 2 = 1"), path)
    summaries.store_summaries(delivered, path)
    rows = {(r["Origin"], r["Year"], r["Month"]): r for r in summaries.airport_reports(spark, path).collect()}
    flights = duck(medium_dir).execute(with_features("""
        SELECT Origin, Year, Month, list(Delay), sum(Delayed) FROM features WHERE Year IS NOT NULL AND Month IS NOT NULL GROUP BY ALL""")).fetchall()
    assert len(rows) == len(flights)
    for *group, delays, delayed in flights:
        row = rows[tuple(group)]
        assert (row["flights"], row["delayed"]) == (len(delays), delayed) and row["rate"] == pytest.approx(delayed / len(delays))
        for q, value in ((0.5, row["delay_p50"]), (0.9, row["delay_p90"])):
            assert value in delays
            assert sum(d < value for d in delays) <= (q + 0.02) * len(delays)
            assert sum(d <= value for d in delays) >= (q - 0.02) * len(delays)
    name = delivered.filter("dep_delay IS NOT NULL").first()["source_file"]
    cancelled = delivered.filter(F.col("source_file") == name).withColumn("cancelled", F.lit("1.00"))
    before = sum(r["flights"] for r in rows.values())
    summaries.store_summaries(cancelled, path)
    after = summaries.airport_reports(spark, path).agg(F.sum("flights")).first()[0]
    assert after < before
    summaries.store_summaries(cancelled, path)
    assert summaries.airport_reports(spark, path).agg(F.sum("flights")).first()[0] == after
