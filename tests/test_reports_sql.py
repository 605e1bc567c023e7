"""Feature and profile queries agree with their reference SQL (run in DuckDB)."""

from __future__ import annotations

import pytest

from punctual.plans import features as fq
from punctual.plans import reports as rq
from tests.conftest import compare_with_sql

CASES = [
    (fq.prepare_features, fq.PREPARE_FEATURES_SQL),
    (fq.parsed_departures, fq.PARSED_DEPARTURES_SQL),
    (fq.concat_years, fq.CONCAT_YEARS_SQL),
    (fq.capped_file_scan, fq.CAPPED_FILE_SCAN_SQL),
    (fq.exploration_frame, fq.EXPLORATION_FRAME_SQL),
    (fq.totals, fq.TOTALS_SQL),
    (fq.filter_origin, fq.FILTER_ORIGIN_SQL),
    (fq.day_holiday_lookup, fq.DAY_HOLIDAY_LOOKUP_SQL),
    (rq.delay_rate_by_month, rq.DELAY_RATE_BY_MONTH_SQL),
    (rq.delay_rate_by_hour, rq.DELAY_RATE_BY_HOUR_SQL),
    (rq.delay_rate_by_holiday_distance, rq.DELAY_RATE_BY_HOLIDAY_DISTANCE_SQL),
    (rq.carrier_having, rq.CARRIER_HAVING_SQL),
    (rq.top_carriers, rq.TOP_CARRIERS_SQL),
    (rq.rows_of_large_groups, rq.ROWS_OF_LARGE_GROUPS_SQL),
    (rq.rows_per_day, rq.ROWS_PER_DAY_SQL),
    (rq.delay_profile_cube, rq.DELAY_PROFILE_CUBE_SQL),
    (rq.carrier_rank_by_month, rq.CARRIER_RANK_BY_MONTH_SQL),
    (rq.daily_delay_series, rq.DAILY_DELAY_SERIES_SQL),
    (rq.year_over_year_by_month, rq.YEAR_OVER_YEAR_BY_MONTH_SQL),
    (rq.delay_histogram, rq.DELAY_HISTOGRAM_SQL),
    (rq.route_delay_rates, rq.ROUTE_DELAY_RATES_SQL),
    (rq.hub_versus_rest, rq.HUB_VERSUS_REST_SQL),
    (rq.taxi_out_by_origin_hour, rq.TAXI_OUT_BY_ORIGIN_HOUR_SQL),
    (rq.delay_rate_by_carrier_and_hour, rq.DELAY_RATE_BY_CARRIER_AND_HOUR_SQL),
    (rq.delay_rate_by_weekday, rq.DELAY_RATE_BY_WEEKDAY_SQL),
    (rq.feature_table_drift, rq.FEATURE_TABLE_DRIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, medium_dir, query, sql):
    compare_with_sql(spark, medium_dir, query, sql)
