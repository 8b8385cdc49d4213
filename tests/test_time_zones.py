"""Results are the same instants whatever the session time zone."""

import os

import pytest

from hivewatch.plans import catalog
from tests.rows import assert_same_rows

QUERIES = ["parse_readings", "window_stats", "daily_rollup", "window_stats_scan", "filter_rollup_day",
           "window_coverage_daily", "search_date_range", "inventory_to_metadata", "approx_daily_distinct_sensors",
           "daily_rollup_job", "window_stats_upsert"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_results_in_another_session_zone(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    utc = [tuple(r) for r in getattr(catalog, name)(spark, folder).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [tuple(r) for r in getattr(catalog, name)(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other, utc)
