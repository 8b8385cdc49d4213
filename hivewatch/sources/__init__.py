"""Readers and writers: the feed and inventory tables, stored window and daily tables, and CSV files."""

from hivewatch.sources.files import read_feed_files, read_inventory_files
from hivewatch.sources.tables import (
    TableSet, read_inventory_lines, read_reading_lines, read_sensor_inventory, read_stat_writes,
    scan_daily_rollup, scan_window_stats, write_daily_rollup, write_window_stats,
)

__all__ = [
    "read_feed_files", "read_inventory_files",
    "TableSet", "read_inventory_lines", "read_reading_lines", "read_sensor_inventory",
    "read_stat_writes", "scan_daily_rollup", "scan_window_stats", "write_daily_rollup",
    "write_window_stats",
]
