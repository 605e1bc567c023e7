"""Data-quality and lookup queries agree with their reference SQL (run in DuckDB)."""

from __future__ import annotations

import pytest

from punctual.operators.lookups import carrier_resolution
from punctual.plans import quality as qq
from punctual.plans.sql_text import with_features
from tests.conftest import compare_with_sql, duck

CASES = [
    (qq.numeric_parse_report, qq.NUMERIC_PARSE_REPORT_SQL),
    (qq.validate_and_quarantine, qq.VALIDATE_AND_QUARANTINE_SQL),
    (qq.distinct_raw_rows, qq.DISTINCT_RAW_ROWS_SQL),
    (qq.rows_per_source_file, qq.ROWS_PER_SOURCE_FILE_SQL),
    (qq.late_arrivals_by_file, qq.LATE_ARRIVALS_BY_FILE_SQL),
    (qq.unknown_codes_report, qq.UNKNOWN_CODES_REPORT_SQL),
    (qq.cause_minutes_by_carrier, qq.CAUSE_MINUTES_BY_CARRIER_SQL),
    (qq.cancellation_rates, qq.CANCELLATION_RATES_SQL),
    (qq.carrier_resolution, qq.CARRIER_RESOLUTION_SQL),
    (qq.airport_resolution, qq.AIRPORT_RESOLUTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, medium_dir, query, sql):
    compare_with_sql(spark, medium_dir, query, sql)


def test_clean_rows_go_on_as_features(spark, medium_dir):
    _, clean = qq.quarantine_job(spark, medium_dir)
    lines = duck(medium_dir).execute(with_features(
        f"SELECT count(*) FROM features_lineage f WHERE NOT EXISTS (SELECT 1 FROM ({qq.VALIDATE_AND_QUARANTINE_SQL}) q "
        "WHERE q.source_file = f.source_file AND q.line_no = f.line_no)")).fetchone()[0]
    assert clean.count() == lines > 0


def test_carrier_codes_lose_all_white_space_around_them(spark):
    rows = spark.createDataFrame([(2016, 3.0, 1.0, "\tzz\n", 0.0)], "Year int, Month double, Day double, Carrier string, Delayed double")
    carriers = spark.sql("SELECT 7L AS airline_id, 'ZZ' AS code, 'Z' AS name, DATE'2000-01-01' AS valid_from, CAST(NULL AS DATE) AS valid_to")
    assert carrier_resolution(rows, carriers).first()["airline_id"] == 7
