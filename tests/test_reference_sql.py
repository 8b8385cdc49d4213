"""Every query with reference SQL agrees with DuckDB running that SQL over the same tables."""

import os

import duckdb
import pytest

from hivewatch.plans import catalog
from hivewatch.plans import reference_sql as ref
from tests.rows import assert_same_rows

TABLES = ("reading_lines", "inventory_lines", "sensor_inventory", "window_stats", "stat_writes",
          "daily_rollup")

CHECKED = {
    "parse_readings": ref.PARSE_READINGS_SQL,
    "filter_metric": ref.FILTER_METRIC_SQL,
    "reading_line_rejects": ref.READING_LINE_REJECTS_SQL,
    "reading_stream_source": ref.READING_STREAM_SOURCE_SQL,
    "stream_reading_rejects": ref.STREAM_READING_REJECTS_SQL,
    "window_stats": ref.WINDOW_STATS_SQL,
    "window_avg": ref.WINDOW_AVG_SQL,
    "window_min": ref.WINDOW_MIN_SQL,
    "window_max": ref.WINDOW_MAX_SQL,
    "reading_dedup": ref.READING_DEDUP_SQL,
    "reading_counts_per_sensor": ref.READING_COUNTS_PER_SENSOR_SQL,
    "unregistered_sensors": ref.UNREGISTERED_SENSORS_SQL,
    "reject_rates": ref.REJECT_RATES_SQL,
    "late_readings": ref.LATE_READINGS_SQL,
    "filter_rollup_day": ref.FILTER_ROLLUP_DAY_SQL,
    "daily_min": ref.DAILY_MIN_SQL,
    "daily_max": ref.DAILY_MAX_SQL,
    "daily_avg": ref.DAILY_AVG_SQL,
    "rollup_input_count": ref.ROLLUP_INPUT_COUNT_SQL,
    "daily_rollup": ref.DAILY_ROLLUP_SQL,
    "window_stats_scan": ref.WINDOW_STATS_SCAN_SQL,
    "latest_window_stats": ref.LATEST_WINDOW_STATS_SQL,
    "latest_daily_rollups": ref.LATEST_DAILY_ROLLUPS_SQL,
    "window_coverage_daily": ref.WINDOW_COVERAGE_DAILY_SQL,
    "silent_sensors": ref.SILENT_SENSORS_SQL,
    "window_stats_gaps": ref.WINDOW_STATS_GAPS_SQL,
    "hive_daily_summary": ref.HIVE_DAILY_SUMMARY_SQL,
    "window_stats_anomalies": ref.WINDOW_STATS_ANOMALIES_SQL,
    "inventory_csv_scan": ref.INVENTORY_CSV_SCAN_SQL,
    "inventory_to_metadata": ref.INVENTORY_TO_METADATA_SQL,
    "inventory_line_rejects": ref.INVENTORY_LINE_REJECTS_SQL,
    "metadata_upsert": ref.METADATA_UPSERT_SQL,
    "inventory_ingest": ref.INVENTORY_INGEST_SQL,
    "inventory_load_changes": ref.INVENTORY_LOAD_CHANGES_SQL,
    "sensor_moves": ref.SENSOR_MOVES_SQL,
    "filter_complete_metadata": ref.FILTER_COMPLETE_METADATA_SQL,
    "sensors_by_hive": ref.SENSORS_BY_HIVE_SQL,
    "sensors_by_type": ref.SENSORS_BY_TYPE_SQL,
    "sensors_by_id": ref.SENSORS_BY_ID_SQL,
    "sensors_by_geolocation": ref.SENSORS_BY_GEOLOCATION_SQL,
    "lookup_views_refresh": ref.LOOKUP_VIEWS_REFRESH_SQL,
    "search_table": ref.SEARCH_TABLE_SQL,
    "search_field": ref.SEARCH_FIELD_SQL,
    "search_geo_radius": ref.SEARCH_GEO_RADIUS_SQL,
    "search_text": ref.SEARCH_TEXT_SQL,
    "search_date_range": ref.SEARCH_DATE_RANGE_SQL,
    "search_multivalued": ref.SEARCH_MULTIVALUED_SQL,
    "search_limit": ref.SEARCH_LIMIT_SQL,
    "search_compound": ref.SEARCH_COMPOUND_SQL,
    "search_demo_hive": ref.SEARCH_DEMO_HIVE_SQL,
    "search_demo_radius": ref.SEARCH_DEMO_RADIUS_SQL,
    "radius_daily_rollup": ref.RADIUS_DAILY_ROLLUP_SQL,
    "window_stats_upsert": ref.WINDOW_STATS_UPSERT_SQL,
    "stream_to_table": ref.STREAM_TO_TABLE_SQL,
    "window_stats_backfill": ref.WINDOW_STATS_BACKFILL_SQL,
    "daily_rollup_job": ref.DAILY_ROLLUP_JOB_SQL,
    "daily_rollup_upsert": ref.DAILY_ROLLUP_UPSERT_SQL,
    "daily_rollup_backfill": ref.DAILY_ROLLUP_BACKFILL_SQL,
    "late_window_repair": ref.LATE_WINDOW_REPAIR_SQL,
    "daily_rollup_repair": ref.DAILY_ROLLUP_REPAIR_SQL,
    "continuous_feed_job": ref.CONTINUOUS_FEED_JOB_SQL,
    "sensor_last_values": ref.SENSOR_LAST_VALUES_SQL,
    "sensor_hive_deviation": ref.SENSOR_HIVE_DEVIATION_SQL,
    "sensor_placement_history": ref.SENSOR_PLACEMENT_HISTORY_SQL,
    "floor_window_stats": ref.FLOOR_WINDOW_STATS_SQL,
    "window_stats_expiry": ref.WINDOW_STATS_EXPIRY_SQL,
    "sensor_alarms": ref.SENSOR_ALARMS_SQL,
}
ORDERED = {"sensors_by_hive", "sensors_by_type", "sensors_by_id", "sensors_by_geolocation",
           "search_limit", "search_compound", "search_demo_hive", "search_demo_radius"}
SCALES = [s for s in os.environ.get("HIVEWATCH_TEST_SCALES", "sf0.01,odd").split(",") if s]


def _duckdb(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    actual = getattr(catalog, name)(spark, folder)
    expected = _duckdb(folder).execute(CHECKED[name]).fetchall()
    assert_same_rows([tuple(r) for r in actual.collect()], expected, ordered=name in ORDERED)
