"""Approximate queries stay within their stated error against exact brute-force answers."""

from __future__ import annotations

import bisect
import math

from punctual.operators import approx
from punctual.plans import approx as aq
from punctual.plans.features import PREPARE_FEATURES_SQL
from punctual.plans.sql_text import with_features
from punctual.plans.reports import CARRIER_HAVING_SQL
from tests.conftest import duck


def test_percentile_ranks_within_one_percent(spark, medium_dir):
    got = {r.Carrier: r for r in aq.approx_delay_percentiles(spark, medium_dir).collect()}
    exact = {}
    for carrier, delay in duck(medium_dir).execute(
            f"SELECT Carrier, Delay FROM ({PREPARE_FEATURES_SQL}) WHERE Carrier IS NOT NULL").fetchall():
        exact.setdefault(carrier, []).append(delay)
    assert set(got) == set(exact)
    for carrier, values in exact.items():
        values.sort()
        n = len(values)
        row = got[carrier]
        assert row.flights == n and row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, "value is not a delay of this carrier"
            target = q * n
            nearest = min(abs(r - target) for r in (lo, hi, min(max(round(target), lo), hi)))
            assert nearest <= 0.01 * n + 1


def test_distinct_aircraft_relative_error(spark, medium_dir):
    got = {(r.Year, r.Month, r.Carrier): r for r in aq.approx_distinct_aircraft(spark, medium_dir).collect()}
    exact = duck(medium_dir).execute(with_features("""
        SELECT Year, Month, Carrier, count(*) AS flights,
               count(DISTINCT NULLIF(regexp_replace(TailNum, '^\\s+|\\s+$', '', 'g'), '')) AS aircraft
        FROM parsed WHERE Year IS NOT NULL AND Month IS NOT NULL AND Carrier IS NOT NULL GROUP BY ALL""")).fetchall()
    assert len(got) == len(exact)
    ok = 0
    for y, m, c, flights, aircraft in exact:
        row = got[(y, m, c)]
        assert row.flights == flights
        ok += abs(row.aircraft - aircraft) <= 0.05 * max(aircraft, 1)
    assert ok >= 0.95 * len(exact)


def test_sampled_rate_within_bounds(spark, medium_dir):
    exact = {c: rate for c, _, _, rate in duck(medium_dir).execute(
        CARRIER_HAVING_SQL.replace("HAVING count(*) > 10", "")).fetchall()}
    rows = aq.sampled_delay_rate(spark, medium_dir).collect()
    assert rows
    for r in rows:
        p = exact[r.Carrier]
        assert abs(r.rate - p) <= 4 * math.sqrt(p * (1 - p) / r.sampled) + 1 / r.sampled


def test_top_routes_estimates_and_coverage(spark, medium_dir):
    got = {(r.Origin, r.Dest): r.flights for r in aq.approx_top_routes(spark, medium_dir).collect()}
    counts = duck(medium_dir).execute(
        f"SELECT Origin, Dest, count(*) FROM ({PREPARE_FEATURES_SQL}) WHERE Origin IS NOT NULL AND Dest IS NOT NULL "
        "GROUP BY ALL ORDER BY 3 DESC").fetchall()
    total = duck(medium_dir).execute(f"SELECT count(*) FROM ({PREPARE_FEATURES_SQL})").fetchone()[0]
    exact = {(o, d): n for o, d, n in counts}
    assert len(got) == 20
    for route, est in got.items():
        assert abs(exact[route] - est) <= 0.001 * total
    kth = counts[19][2]
    for o, d, n in counts:
        if n > kth + 0.002 * total:
            assert (o, d) in got


def test_busiest_routes_of_made_rows(spark):
    # Invented routes with a dominant pair, ties and null parts.
    rows = [("AAA", "BBB")] * 300 + [("AAA", "CCC")] * 40 + [(f"X{i % 37}", "ZZZ") for i in range(500)]
    rows += [(None, "BBB"), ("AAA", None), ("aaa", "BBB"), ("AAA ", "BBB")]
    df = spark.createDataFrame(rows, "Origin string, Dest string").repartition(4)
    found = approx.busiest_routes(df, k=3)
    assert [tuple(r) for r in found.collect()] == [("AAA", "BBB", 300), ("AAA", "CCC", 40), ("X0", "ZZZ", 14)]
    assert "Pandas" not in found._jdf.queryExecution().executedPlan().toString()
