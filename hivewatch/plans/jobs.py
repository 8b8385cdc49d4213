"""Jobs that maintain the stored tables.

Upserts read only the partitions the new rows touch, merge them, cut the lineage of the merged rows with a reliable
``checkpoint()`` (so the plan no longer reads the folder it is about to overwrite, and a
lost executor recomputes from the checkpoint), and overwrite exactly those partitions.  An empty
set of new rows writes nothing.  A table is created on its first write.  The jobs
assume one writer per table; readers may see a partly replaced set of partitions
while a write commits.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivewatch.functions.time import day_bounds, utc_date
from hivewatch.operators.inventory import (
    inventory_line_rejects, inventory_to_metadata, merge_metadata, sensor_placement_history,
)
from hivewatch.operators.merge import merge_by_version, merge_latest_non_null, write_version
from hivewatch.operators.readings import parse_readings, place_readings, reading_line_rejects, windows_to_repair
from hivewatch.operators.rollup import daily_rollup_all_days, filter_rollup_day, rollup_day_rows, rows_not_rolled_up
from hivewatch.operators.search import search_table
from hivewatch.operators.views import write_lookup_views
from hivewatch.operators.windows import minute_parts, place_windows_from_parts, window_stats_by_minute
from hivewatch.schemas import (
    DAILY_COLUMNS, DAILY_KEY, MEASURES, METADATA_COLUMNS, METRICS, VERSIONED_STATS_SCHEMA, WINDOW_KEY,
)
from hivewatch.session import checkpoint_root
from hivewatch.sources.tables import (
    DAILY_PARTITIONS, WINDOW_PARTITIONS, daily_partitions, read_sensor_inventory,
    scan_daily_partitions, scan_daily_rollup, scan_window_partitions, scan_window_stats, stored_inventory, to_instants,
    window_partitions, write_daily_rollup, write_sensor_inventory, write_table, write_window_stats,
)

log = logging.getLogger(__name__)


def _touched(df: DataFrame, partitions) -> list[tuple]:
    """Distinct partition values of new rows: bounded by the calendar (days x hours), not by rows."""
    return [tuple(r) for r in df.select(*partitions).distinct().collect()]


def _empty(spark: SparkSession, like: DataFrame, columns) -> DataFrame:
    return spark.createDataFrame([], like.select(*columns).schema)


def _with_is_active(df: DataFrame) -> DataFrame:
    if "is_active" in df.columns:
        return df
    return df.withColumn("is_active", F.lit(None).cast("boolean"))


def upsert_window_stats(spark: SparkSession, table_path: str, updates: DataFrame, ordered: bool = False) -> int:
    """Merge partial window rows into the window table at ``table_path``.

    Per key and measure the latest non-null value wins, and ``is_active`` keeps its stored value.  Plain
    updates are newer than every stored row.  ``ordered`` ones have ``written_at`` and ``batch_id``, which
    are stored with each measure they set, so they may come in any order, and again: an old write
    never replaces a newer one.  Only the day/hour partitions the updates touch are read and
    rewritten.  Returns the number of touched partitions; 0 means nothing was written.
    """
    checkpoint_root(spark)
    # Persisted, not checkpointed: the updates are read twice (partition list, merge) and a
    # lost block is recomputed from their durable source.  The merged rows are checkpointed
    # below, which cuts the lineage to the partitions about to be overwritten.
    updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = _touched(window_partitions(updates), WINDOW_PARTITIONS)
        if not touched:
            return 0
        stored = scan_window_partitions(spark, table_path, touched, versions=True)
        if stored is None:
            stored = to_instants(spark.createDataFrame([], VERSIONED_STATS_SCHEMA), VERSIONED_STATS_SCHEMA)
        version = write_version(F.col("written_at"), F.col("batch_id")) if ordered else None
        merged = merge_by_version(stored, updates, WINDOW_KEY, MEASURES, version, ("is_active",)).checkpoint()
    finally:
        updates.unpersist()
    write_window_stats(merged, table_path, "overwrite_partitions")
    return len(touched)


def upsert_daily_rollup(spark: SparkSession, table_path: str, updates: DataFrame) -> int:
    """Merge daily rows into the daily table: a new non-null measure replaces the stored one,
    otherwise the stored value stays; ``is_active`` keeps its stored value.  Only the day
    partitions the new rows touch are rewritten; no rows, no write.  Returns the number of
    touched partitions."""
    checkpoint_root(spark)
    updates = _with_is_active(updates).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = _touched(daily_partitions(updates), DAILY_PARTITIONS)
        if not touched:
            return 0
        stored = scan_daily_partitions(spark, table_path, touched)
        if stored is None:
            stored = _empty(spark, updates, DAILY_COLUMNS)
        merged = merge_latest_non_null(stored, updates, DAILY_KEY, MEASURES, ("is_active",))
        merged = merged.select(*DAILY_COLUMNS).checkpoint()
    finally:
        updates.unpersist()
    write_daily_rollup(merged, table_path, "overwrite_partitions")
    return len(touched)


def daily_rollup_job(spark: SparkSession, window_path: str, daily_path: str, as_of: datetime,
                     days_before: int = 1, include_start: bool = False) -> int:
    """Roll one UTC day of the window table up to one row per sensor and merge it into the daily table.

    Reads only that day's window rows (pushed-down bounds and day/hour partition pruning)
    and reports how many it read: each sensor's row carries its input count, summed from the
    checkpointed rollup, so the count costs no second pass over the input.  An empty day
    writes nothing.  Rerunning with the same ``as_of`` changes nothing.  Returns the number
    of window rows read.
    """
    checkpoint_root(spark)
    start, end = day_bounds(as_of, days_before)
    scanned = scan_window_stats(spark, window_path, lo=start, hi=end)
    day_rows = filter_rollup_day(scanned, as_of, days_before, include_start)
    rolled = rollup_day_rows(day_rows, end, with_count=True).checkpoint()
    read = int(rolled.agg(F.coalesce(F.sum("window_rows"), F.lit(0))).first()[0])
    log.info("daily rollup for %s read %d window rows", end.date(), read)
    if read:
        upsert_daily_rollup(spark, daily_path, rolled.drop("window_rows"))
    return read


def daily_rollup_backfill(spark: SparkSession, window_path: str, daily_path: str) -> int:
    """Daily rows for every UTC day the window table covers (``d <= reading_time < d + 1``),
    merged into the daily table.  One aggregation keyed by sensor and day; a rerun leaves the
    table unchanged.  Returns the number of day partitions written."""
    rows = daily_rollup_all_days(scan_window_stats(spark, window_path))
    return upsert_daily_rollup(spark, daily_path, rows)


def roll_up_days(spark: SparkSession, window_path: str, daily_path: str, days: Collection[date]) -> int:
    """Daily rows of the given UTC days (``d <= reading_time < d + 1``) over all their window rows, merged into
    the daily table.  Only those days' partitions are read and written.  Returns the number of days written."""
    if not days:
        return 0
    stored = scan_window_partitions(spark, window_path, [(day, hour) for day in days for hour in range(24)])
    return 0 if stored is None else upsert_daily_rollup(spark, daily_path, daily_rollup_all_days(stored))


def window_stats_backfill(spark: SparkSession, lines: DataFrame, window_path: str,
                          quarantine_path: str) -> int:
    """Recompute window statistics over the whole feed in one batch and merge them into the window
    table, every computed row newer than every stored row; rejected lines go to the quarantine.
    Only the day/hour partitions the feed touches are rewritten.  Returns touched partitions."""
    write_table(reading_line_rejects(lines), quarantine_path, "overwrite")
    return upsert_window_stats(spark, window_path, window_stats_by_minute(parse_readings(lines)))


def late_window_repair(spark: SparkSession, lines: DataFrame, window_path: str) -> dict[date, int]:
    """Recompute the windows that late readings belong to and merge them into the window table.

    Returns the number of repaired windows by UTC day; without late readings nothing is written.
    """
    checkpoint_root(spark)
    repaired = windows_to_repair(parse_readings(lines)).checkpoint()
    counts = {r.day: r["count"] for r in repaired.groupBy(utc_date("reading_time").alias("day")).count().collect()}
    log.info("repaired %d windows with late readings", sum(counts.values()))
    if counts:
        upsert_window_stats(spark, window_path, repaired)
    return counts


def daily_rollup_repair(spark: SparkSession, lines: DataFrame, window_path: str, daily_path: str) -> list[date]:
    """Bring both stored tables up to date after late readings: repair the windows, then roll up
    again only the UTC days they fall in.  Returns those days; a second run changes nothing."""
    days = sorted(late_window_repair(spark, lines, window_path))
    roll_up_days(spark, window_path, daily_path, days)
    log.info("rolled up again: %s", ", ".join(map(str, days)) or "no day")
    return days


def expire_window_stats(spark: SparkSession, window_path: str, daily_path: str, target_path: str, as_of: datetime,
                        keep_days: int) -> None:
    """Write the window table without old rows that the daily table holds to a new folder, ``target_path``.

    Old are UTC days that ended at least ``keep_days`` days before the start of ``as_of``'s day.  Of those, a
    sensor's rows go only if ``rows_not_rolled_up`` says so.  The present table stays as it is until
    its readers have moved to the new one.  Newer rows are copied without being compared.
    """
    limit, _ = day_bounds(as_of, keep_days)
    daily = scan_daily_rollup(spark, daily_path, hi=limit + timedelta(microseconds=1))
    kept = rows_not_rolled_up(scan_window_stats(spark, window_path, hi=limit, versions=True), daily)
    write_window_stats(kept.unionByName(scan_window_stats(spark, window_path, lo=limit, versions=True)), target_path, "error")


def floor_windows_job(spark: SparkSession, lines: DataFrame, inventory_lines: DataFrame, target_path: str) -> int:
    """Write the window statistics of every floor over the whole feed to a new folder, ``target_path``.

    Each reading counts where its sensor stood when it was taken.  Returns the number of readings
    of the known metrics without a place, which count nowhere.
    """
    checkpoint_root(spark)
    placed = place_readings(parse_readings(lines), sensor_placement_history(inventory_lines))
    parts = minute_parts(placed, "hive", "floor").checkpoint()
    lost = parts.where(F.col("hive").isNull()).agg(F.sum(sum(F.col(f"n_{m}") for m in METRICS))).first()[0] or 0
    log.info("%d readings without a place", lost)
    write_table(place_windows_from_parts(parts.where(F.col("hive").isNotNull()), "hive", "floor"), target_path, "error")
    return lost


def write_reading_rejects(lines: DataFrame, quarantine_path: str) -> None:
    """Write the feed lines ``parse_readings`` refuses, with their reasons, to a quarantine table."""
    write_table(reading_line_rejects(lines), quarantine_path, "overwrite")


def write_inventory_rejects(lines: DataFrame, quarantine_path: str) -> None:
    """Write the inventory lines that cannot become metadata rows to a quarantine table."""
    write_table(inventory_line_rejects(lines), quarantine_path, "overwrite")


def _stored_metadata(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    stored = stored_inventory(spark, path)
    return _empty(spark, like, METADATA_COLUMNS) if stored is None else stored


def metadata_upsert(spark: SparkSession, metadata_path: str, new_rows: DataFrame) -> DataFrame:
    """Merge typed inventory rows (with ``load_id``) into the metadata table at ``metadata_path``,
    creating it on first write.  An equal six-column key replaces the whole row; applying the
    same load twice gives the same table, and a failed write leaves the old one.  Returns the merged table as read back."""
    checkpoint_root(spark)
    merged = merge_metadata(_stored_metadata(spark, metadata_path, new_rows), new_rows)
    write_sensor_inventory(merged.checkpoint(), metadata_path)
    return read_sensor_inventory(spark, metadata_path)


def inventory_ingest(spark: SparkSession, lines: DataFrame, metadata_path: str,
                     quarantine_path: str, views_root: str) -> DataFrame:
    """Load raw inventory lines into the metadata table: quarantine malformed lines, merge every
    load (later loads win) with the stored inventory, write the table and refresh the four
    lookup views.  A rerun over the same lines leaves the table unchanged."""
    write_inventory_rejects(lines, quarantine_path)
    merged = metadata_upsert(spark, metadata_path, inventory_to_metadata(lines))
    write_lookup_views(merged, views_root)
    return merged


def write_search_table(metadata: DataFrame, path: str) -> None:
    """Build the searchable inventory and replace any earlier build at ``path``."""
    write_table(search_table(metadata), path, "overwrite")
