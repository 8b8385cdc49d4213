"""Every query and job of the library, run over a folder of tables.

Each function takes a session and a folder holding the project's tables as
``<name>.parquet`` (``reading_lines``, ``inventory_lines``, ``sensor_inventory``,
``window_stats``, ``stat_writes``, ``daily_rollup``) and returns a DataFrame.  The
parameters are the standard ones of each report (the demo searches, a rollup as of
3 March 2026, and so on).  Jobs that write tables never touch the
input folder: they copy the stored table they maintain into a fresh folder under the
session's shared checkpoint root, run against that copy, and return the result read
back.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivewatch.operators import inventory as inv
from hivewatch.operators import quality, readings, rollup, search, views, windows
from hivewatch.plans import jobs
from hivewatch.schemas import DAILY_COLUMNS, METADATA_COLUMNS
from hivewatch.session import work_dir
from hivewatch.sources.tables import (
    TableSet, read_stored, scan_daily_rollup, scan_window_stats, write_daily_rollup, write_sensor_inventory,
    write_window_stats,
)
from hivewatch.streaming import alarms, live
from hivewatch.streaming import feed as streams


def _utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


ROLLUP_AS_OF = _utc(2026, 3, 3, 10, 0, 0)
UPSERT_AS_OF = _utc(2026, 3, 1, 6, 0, 0)
EXPIRY_AS_OF = _utc(2026, 3, 5, 10, 0, 0)
SILENT_DAY = date(2026, 3, 3)
# The demo search point: the hive-4 site, and a 500 km radius.
SITE_LAT, SITE_LON = 37.238754, -76.509674
DEMO_RADIUS_KM = 500.0
# The highest normal values, above which a sensor raises an alarm.
ALARM_LIMITS = {"temperature": 35.0, "humidity": 70.0}


def _tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


def _readings(spark, tables_dir) -> DataFrame:
    return readings.parse_readings(_tables(spark, tables_dir).reading_lines())


def _metric_readings(spark, tables_dir) -> DataFrame:
    return readings.filter_metric(_readings(spark, tables_dir))


# ---------------------------------------------------------------- feed and readings

def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from every valid feed line, repeats kept."""
    return _readings(spark, tables_dir)


def reading_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed lines, also written to a quarantine table."""
    lines = _tables(spark, tables_dir).reading_lines()
    path = f"{work_dir(spark, 'reading-rejects')}/quarantine"
    jobs.write_reading_rejects(lines, path)
    return read_stored(spark, path)


def filter_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of temperature, humidity and movement only, names matched exactly."""
    return _metric_readings(spark, tables_dir)


def reading_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct feed line: its first arrival and how many copies came."""
    return readings.reading_dedup(_tables(spark, tables_dir).reading_lines())


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than two minutes behind the feed's event-time front, which a watermarked stream may drop."""
    lines = _tables(spark, tables_dir).reading_lines()
    return readings.late_readings(readings.parse_readings(lines))


def reading_counts_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading volume per sensor and metric as written, with first and last event and share of the feed."""
    return readings.reading_counts_per_sensor(_readings(spark, tables_dir))


def unregistered_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors sending readings that the inventory does not know."""
    t = _tables(spark, tables_dir)
    return readings.unregistered_sensors(_readings(spark, tables_dir), t.sensor_inventory())


def reject_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender, the share of its feed lines that cannot be parsed."""
    return readings.reject_rates(_tables(spark, tables_dir).reading_lines())


def approx_daily_distinct_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sensors (within a few percent) and exact readings per UTC day and metric."""
    return readings.approx_daily_distinct_sensors(_metric_readings(spark, tables_dir))


def approx_reading_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each sensor's readings per metric."""
    return readings.approx_reading_quantiles(_metric_readings(spark, tables_dir))


# ---------------------------------------------------------------- windows

def window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute window statistics sliding by one minute, one wide row per sensor and window."""
    return windows.window_stats_by_minute(_readings(spark, tables_dir))


def window_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per sensor, metric and sliding window."""
    return windows.window_avg(_readings(spark, tables_dir))


def window_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum value per sensor, metric and sliding window."""
    return windows.window_min(_readings(spark, tables_dir))


def window_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum value per sensor, metric and sliding window."""
    return windows.window_max(_readings(spark, tables_dir))


def window_stats_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored window table as stored, nulls and NaN kept."""
    return _tables(spark, tables_dir).window_stats()


def window_stats_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored window rows with NaN, contradictory or half-written measures."""
    return quality.window_stats_anomalies(_tables(spark, tables_dir).window_stats())


def window_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC day, stored windows against one per minute."""
    return quality.window_coverage_daily(_tables(spark, tables_dir).window_stats())


def window_stats_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing minutes in each sensor's stored window series, to date feed outages."""
    return quality.window_stats_gaps(_tables(spark, tables_dir).window_stats())


def floor_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The climate of every floor, minute by minute, each reading counted where its sensor stood at the time."""
    t, path = _tables(spark, tables_dir), f"{work_dir(spark, 'floor-windows')}/floor_window_stats"
    jobs.floor_windows_job(spark, t.reading_lines(), t.inventory_lines(), path)
    return read_stored(spark, path)


def window_stats_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window table without rows older than three days whose day the daily table already holds."""
    t, path = _tables(spark, tables_dir), f"{work_dir(spark, 'window-stats-expiry')}/window_stats"
    jobs.expire_window_stats(spark, t.path("window_stats"), t.path("daily_rollup"), path, EXPIRY_AS_OF, 3)
    return scan_window_stats(spark, path)


def latest_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's five most recent window rows, newest first."""
    return rollup.latest_window_stats(_tables(spark, tables_dir).window_stats(), 5)


def _seed_window_table(spark, tables_dir, name) -> tuple[str, str]:
    """A writable copy of the stored window table, partitioned as the jobs maintain it."""
    work = work_dir(spark, name)
    path = f"{work}/window_stats"
    write_window_stats(_tables(spark, tables_dir).window_stats(), path, "overwrite")
    return work, path


def late_window_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored windows that late readings belong to, computed anew and merged into the window table."""
    _, path = _seed_window_table(spark, tables_dir, "late-window-repair")
    jobs.late_window_repair(spark, _tables(spark, tables_dir).reading_lines(), path)
    return scan_window_stats(spark, path)


def daily_rollup_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table after late readings: their windows repaired, and the days they fall in rolled up again."""
    work, path = _seed_window_table(spark, tables_dir, "daily-rollup-repair")
    daily_path = _seed_daily_table(spark, tables_dir, work)
    jobs.daily_rollup_repair(spark, _tables(spark, tables_dir).reading_lines(), path, daily_path)
    return scan_daily_rollup(spark, daily_path)


def _seed_daily_table(spark, tables_dir, work) -> str:
    path = f"{work}/daily_rollup"
    write_daily_rollup(_tables(spark, tables_dir).daily_rollup(), path, "overwrite")
    return path


def window_stats_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial measure writes merged into the window table, latest non-null value winning."""
    _, path = _seed_window_table(spark, tables_dir, "window-stats-upsert")
    jobs.upsert_window_stats(spark, path, _tables(spark, tables_dir).stat_writes(), ordered=True)
    return scan_window_stats(spark, path)


def window_stats_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window statistics recomputed over the whole feed and merged into the window table."""
    work, path = _seed_window_table(spark, tables_dir, "window-stats-backfill")
    jobs.window_stats_backfill(spark, _tables(spark, tables_dir).reading_lines(), path,
                               f"{work}/reading_rejects")
    return scan_window_stats(spark, path)


# ---------------------------------------------------------------- daily rollup

def _day_rows(spark, tables_dir, include_start=False) -> DataFrame:
    return rollup.filter_rollup_day(_tables(spark, tables_dir).window_stats(), ROLLUP_AS_OF,
                                    1, include_start)


def filter_rollup_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored window rows of 2 March 2026 (UTC), strict bounds."""
    return _day_rows(spark, tables_dir)


def daily_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the smallest window minimum of each metric on the selected day."""
    return rollup.daily_min(_day_rows(spark, tables_dir))


def daily_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the largest window maximum of each metric on the selected day."""
    return rollup.daily_max(_day_rows(spark, tables_dir))


def daily_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the unweighted mean of window means of each metric on the selected day."""
    return rollup.daily_avg(_day_rows(spark, tables_dir))


def rollup_input_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of window rows the day's rollup reads."""
    return rollup.rollup_input_count(_day_rows(spark, tables_dir))


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide daily row per sensor for the selected day, labelled with the day's end."""
    return rollup.daily_rollup(_tables(spark, tables_dir).window_stats(), ROLLUP_AS_OF)


def latest_daily_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's seven most recent daily rows, newest first."""
    return rollup.latest_daily_rollups(_tables(spark, tables_dir).daily_rollup(), 7)


def daily_rollup_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows for 28 February (labelled 1 March) merged into the daily table, new non-null values winning."""
    work = work_dir(spark, "daily-rollup-upsert")
    path = _seed_daily_table(spark, tables_dir, work)
    new_rows = rollup.daily_rollup(_tables(spark, tables_dir).window_stats(), UPSERT_AS_OF)
    jobs.upsert_daily_rollup(spark, path, new_rows)
    return scan_daily_rollup(spark, path)


def daily_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job: roll up 2 March and merge into the daily table, skipping an empty day."""
    path = _seed_daily_table(spark, tables_dir, work_dir(spark, "daily-rollup-job"))
    jobs.daily_rollup_job(spark, _tables(spark, tables_dir).path("window_stats"), path, ROLLUP_AS_OF)
    return scan_daily_rollup(spark, path)


def daily_rollup_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows for every day the window table covers, merged into the daily table."""
    path = _seed_daily_table(spark, tables_dir, work_dir(spark, "daily-rollup-backfill"))
    jobs.daily_rollup_backfill(spark, _tables(spark, tables_dir).path("window_stats"), path)
    return scan_daily_rollup(spark, path)


def radius_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows of sensors with a location within 500 km of the hive-4 site."""
    t = _tables(spark, tables_dir)
    nearby = (search.search_geo_radius(t.sensor_inventory(), SITE_LAT, SITE_LON, DEMO_RADIUS_KM)
              .select("sensor_id").distinct())
    return (rollup.daily_rollup(t.window_stats(), ROLLUP_AS_OF)
            .join(nearby, "sensor_id", "left_semi").select(*DAILY_COLUMNS))


def hive_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-level daily statistics: the stored daily rows grouped by the hives their sensors are in."""
    t = _tables(spark, tables_dir)
    return quality.hive_daily_summary(t.daily_rollup(), t.sensor_inventory())


def sensor_hive_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each sensor's daily means lie from the medians of its hives."""
    t = _tables(spark, tables_dir)
    return quality.sensor_hive_deviation(t.daily_rollup(), t.sensor_inventory())


def silent_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory sensors without any window row on 3 March 2026."""
    t = _tables(spark, tables_dir)
    return quality.silent_sensors(t.sensor_inventory(), t.window_stats(), SILENT_DAY)


# ---------------------------------------------------------------- inventory

def inventory_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve raw text fields of every inventory line."""
    return inv.inventory_csv_scan(_tables(spark, tables_dir).inventory_lines())


def inventory_to_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid inventory lines as the eleven typed metadata columns."""
    return inv.inventory_to_metadata(_tables(spark, tables_dir).inventory_lines())


def inventory_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected inventory lines, also written to a quarantine table."""
    path = f"{work_dir(spark, 'inventory-rejects')}/quarantine"
    jobs.write_inventory_rejects(_tables(spark, tables_dir).inventory_lines(), path)
    return read_stored(spark, path)


def _seed_metadata(spark, tables_dir, name) -> tuple[str, str]:
    work = work_dir(spark, name)
    path = f"{work}/sensor_metadata"
    write_sensor_inventory(_tables(spark, tables_dir).sensor_inventory(), path)
    return work, path


def metadata_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge load 2 of the inventory lines into the stored metadata."""
    _, path = _seed_metadata(spark, tables_dir, "metadata-upsert")
    rows = inv.inventory_to_metadata(_tables(spark, tables_dir).inventory_lines())
    return jobs.metadata_upsert(spark, path, rows.where(F.col("load_id") == 2))


def inventory_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory load job: quarantine bad lines, merge every load into the stored metadata,
    refresh the lookup views, and return the merged table."""
    work, path = _seed_metadata(spark, tables_dir, "inventory-ingest")
    return jobs.inventory_ingest(spark, _tables(spark, tables_dir).inventory_lines(), path,
                                 f"{work}/inventory_rejects", f"{work}/views")


def inventory_load_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inventory load: sensors that are new, moved or merely reloaded."""
    t = _tables(spark, tables_dir)
    return inv.inventory_load_changes(inv.inventory_to_metadata(t.inventory_lines()),
                                      t.sensor_inventory())


def sensor_placement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each sensor was installed and since when, traced through the inventory loads."""
    return inv.sensor_placement_history(_tables(spark, tables_dir).inventory_lines())


def sensor_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors held at more than one location, with their hives, wings and floors."""
    return inv.sensor_moves(_tables(spark, tables_dir).sensor_inventory())


# ---------------------------------------------------------------- views

def filter_complete_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory rows with all eleven columns present."""
    return views.filter_complete_metadata(_tables(spark, tables_dir).sensor_inventory())


def sensors_by_hive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup: complete rows in hive 4, North wing, ordered by the view key."""
    return views.sensors_by_hive(_tables(spark, tables_dir).sensor_inventory(), "4", "North")


def sensors_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup: complete humidity sensors, ordered by the view key."""
    return views.sensors_by_type(_tables(spark, tables_dir).sensor_inventory(), "humidity")


def sensors_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup: every complete row by sensor id, one per location."""
    return views.sensors_by_id(_tables(spark, tables_dir).sensor_inventory())


def sensors_by_geolocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup: complete rows at one location text, ordered by the view key."""
    return views.sensors_by_geolocation(_tables(spark, tables_dir).sensor_inventory(),
                                        "37.2415,-76.5123")


def lookup_views_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four lookup views, written sorted by their keys and returned stacked."""
    root = f"{work_dir(spark, 'lookup-views')}/views"
    paths = views.write_lookup_views(_tables(spark, tables_dir).sensor_inventory(), root)
    return views.stacked_views(spark, paths)


# ---------------------------------------------------------------- search

def search_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searchable inventory, written (replacing any earlier build) and read back."""
    path = f"{work_dir(spark, 'search-table')}/searchable"
    jobs.write_search_table(_tables(spark, tables_dir).sensor_inventory(), path)
    return read_stored(spark, path)


SAVED_SEARCHES = {
    "service": {"term": ("maintenance_history", "service")},
    "near_hive_4": {"radius": (SITE_LAT, SITE_LON, DEMO_RADIUS_KM)},
    "date_line": {"radius": (0.0, -179.95, 50.0)},
    "hive_4_retiring": {"equals": {"hive": "4"}, "date_range": (
        "retirement_date", _utc(2028, 1, 1, 0, 0, 0), _utc(2028, 12, 31, 23, 59, 59))},
}


def saved_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hits of four saved searches, answered from a freshly written search table."""
    path = f"{work_dir(spark, 'saved-searches')}/search_table"
    jobs.write_search_table(_tables(spark, tables_dir).sensor_inventory(), path)
    return search.saved_searches(read_stored(spark, path), SAVED_SEARCHES)


def search_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory rows matching exact field values (temperature sensors in hive 4)."""
    return search.search_field(_tables(spark, tables_dir).sensor_inventory(),
                               {"hive": "4", "sensor_type": "temperature"})


def search_geo_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory rows within 500 km of the hive-4 site, with their distance."""
    rows = search.search_geo_radius(_tables(spark, tables_dir).sensor_inventory(),
                                    SITE_LAT, SITE_LON, DEMO_RADIUS_KM)
    return rows.select(*METADATA_COLUMNS, "distance_km")


def search_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory rows whose maintenance notes contain the word 'service'."""
    return search.search_text(_tables(spark, tables_dir).sensor_inventory(),
                              "maintenance_history", "SERVICE")


def search_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory rows retiring during 2028."""
    return search.search_date_range(_tables(spark, tables_dir).sensor_inventory(), "retirement_date",
                                    _utc(2028, 1, 1, 0, 0, 0), _utc(2028, 12, 31, 23, 59, 59))


def search_multivalued(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per sensor with every value it has had; those that were ever in hive 4."""
    return search.search_multivalued(_tables(spark, tables_dir).sensor_inventory(), {"hive": "4"})


def search_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten radius-search hits by the inventory key."""
    return search.search_limit(search_geo_radius(spark, tables_dir), 10)


def search_compound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text, field, radius and date predicates at once, first fifty hits by the key."""
    return search.search_compound(
        _tables(spark, tables_dir).sensor_inventory(),
        term=("maintenance_history", "replaced"), equals={"hive": "4"},
        radius=(SITE_LAT, SITE_LON, DEMO_RADIUS_KM),
        date_range=("deployment_date", _utc(2025, 8, 1, 0, 0, 0), None), n=50)


def search_demo_hive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demo field search: the first ten rows of hive 4 by the table key."""
    rows = search.search_field(_tables(spark, tables_dir).sensor_inventory(), {"hive": "4"})
    return search.search_limit(rows, 10).select("sensor_id", "hive", "wing", "floor")


def search_demo_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demo radius search: the first hundred rows within 500 km of the hive-4 site."""
    rows = search.search_geo_radius(_tables(spark, tables_dir).sensor_inventory(),
                                    SITE_LAT, SITE_LON, DEMO_RADIUS_KM)
    return search.search_limit(rows, 100).select(
        "sensor_id", "sensor_type", "hive", "wing", "floor", "deployment_date", "maintenance_history")


# ---------------------------------------------------------------- streaming
# The folder's feed file is consumed as a file stream until nothing is left
# (``availableNow``); the same jobs run continuously with a processing-time trigger.

def _feed(spark, tables_dir) -> DataFrame:
    return streams.feed_stream(spark, tables_dir, glob="reading_lines.parquet")


def _run(query) -> None:
    query.awaitTermination()


def reading_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed consumed as a stream and passed through unchanged."""
    work = work_dir(spark, "feed-copy")
    lines = _feed(spark, tables_dir)
    _run(streams.start_feed_copy(lines, f"{work}/lines", f"{work}/checkpoint"))
    return read_stored(spark, f"{work}/lines", lines.schema)


def stream_reading_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed lines quarantined continuously by a stream."""
    work = work_dir(spark, "stream-rejects")
    lines = _feed(spark, tables_dir)
    _run(streams.start_reject_quarantine(lines, f"{work}/quarantine", f"{work}/checkpoint"))
    return read_stored(spark, f"{work}/quarantine", reading_line_rejects_schema(lines))


def stream_dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without copies resent within thirty minutes, as a stream."""
    work = work_dir(spark, "stream-dedup")
    lines = _feed(spark, tables_dir)
    _run(streams.start_dedup_merge(lines, f"{work}/lines", f"{work}/checkpoint"))
    return read_stored(spark, f"{work}/lines", lines.schema)


def stream_sliding_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time window statistics as a stream with two minutes of lateness, written to files."""
    work = work_dir(spark, "stream-windows")
    stats = streams.sliding_window_stream(_feed(spark, tables_dir))
    _run(streams.start_stream_to_files(stats, f"{work}/windows", f"{work}/checkpoint"))
    return read_stored(spark, f"{work}/windows", stats.schema)


def stream_arrival_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-time windows in update mode, each emission merged into a fresh window table."""
    work = work_dir(spark, "stream-arrival")
    path = f"{work}/window_stats"
    stats = streams.arrival_window_stream(_feed(spark, tables_dir))
    _run(streams.start_window_table_merge(stats, path, f"{work}/checkpoint", output_mode="update"))
    return read_stored(spark, path, stats.schema)


def reading_line_rejects_schema(lines: DataFrame):
    return readings.reading_line_rejects(lines).schema


def window_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed job on event time: rejects quarantined, closed windows merged into the window table."""
    work, path = _seed_window_table(spark, tables_dir, "window-stats-stream")
    _run(streams.start_reject_quarantine(_feed(spark, tables_dir), f"{work}/quarantine",
                                         f"{work}/checkpoint-rejects"))
    _run(streams.start_window_table_merge(streams.sliding_window_stream(_feed(spark, tables_dir)),
                                          path, f"{work}/checkpoint-windows"))
    return scan_window_stats(spark, path)


def window_stats_stream_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed job on arrival time, merged into the window table."""
    work, path = _seed_window_table(spark, tables_dir, "window-stats-stream-arrival")
    _run(streams.start_window_table_merge(streams.arrival_window_stream(_feed(spark, tables_dir)),
                                          path, f"{work}/checkpoint", output_mode="update"))
    return scan_window_stats(spark, path)


def continuous_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed run as one job: bad lines set aside, windows stored by arrival, and every finished day rolled up."""
    work, path = _seed_window_table(spark, tables_dir, "continuous-feed-job")
    daily_path = _seed_daily_table(spark, tables_dir, work)
    _run(live.start_feed_job(_feed(spark, tables_dir), path, daily_path, f"{work}/quarantine", f"{work}/progress",
                             f"{work}/checkpoint"))
    return scan_daily_rollup(spark, daily_path)


def sensor_last_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live status board: each sensor's latest value of every metric, kept current by a stream."""
    work = work_dir(spark, "last-values")
    board = readings.sensor_last_values(_readings(spark, tables_dir)).schema
    _run(live.start_last_values(_feed(spark, tables_dir), f"{work}/board", f"{work}/checkpoint"))
    return read_stored(spark, f"{work}/board", board)


def sensor_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alarm of a sensor above its limit, raised and cleared by a stream over the feed."""
    work = work_dir(spark, "alarms")
    _run(alarms.start_alarms(_feed(spark, tables_dir), ALARM_LIMITS, f"{work}/alarms", f"{work}/checkpoint"))
    return alarms.read_alarms(spark, f"{work}/alarms")


def stream_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream of partial writes merged into the window table batch by batch."""
    work, path = _seed_window_table(spark, tables_dir, "stream-to-table")
    writes = streams.stat_writes_stream(spark, tables_dir, glob="stat_writes.parquet")
    _run(streams.start_stat_writes_merge(writes, path, f"{work}/checkpoint"))
    return scan_window_stats(spark, path)
