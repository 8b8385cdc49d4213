"""Small input tables built inside the tests (invented rows, not real sensor data)."""

from datetime import datetime, timedelta

from hivewatch.schemas import (
    DAILY_ROLLUP_SCHEMA, INVENTORY_LINES_SCHEMA, READING_LINES_SCHEMA, SENSOR_INVENTORY_SCHEMA,
    STAT_WRITES_SCHEMA, WINDOW_STATS_SCHEMA,
)
from hivewatch.sources.tables import to_instants

T0 = datetime(2016, 9, 6, 23, 50, 0)


def feed_rows(lines, start=T0, step_seconds=1, first_offset=1):
    return [(first_offset + i, start + timedelta(seconds=i * step_seconds), line)
            for i, line in enumerate(lines)]


def feed(spark, lines, **kw):
    """Feed lines as the reader returns them; ``lines`` may be text or (offset, arrived_at, line)."""
    rows = feed_rows(lines, **kw) if lines and isinstance(lines[0], str) else lines
    return to_instants(spark.createDataFrame(rows, READING_LINES_SCHEMA), READING_LINES_SCHEMA)


def stored(spark, rows, schema):
    return to_instants(spark.createDataFrame(rows, schema), schema)


def window_rows(spark, rows):
    """rows: (sensor_id, is_active, reading_time, nine measures)."""
    return stored(spark, rows, WINDOW_STATS_SCHEMA)


def daily_rows(spark, rows):
    return stored(spark, rows, DAILY_ROLLUP_SCHEMA)


def write_rows(spark, rows):
    """rows: (batch_id, written_at, sensor_id, reading_time, nine measures)."""
    return stored(spark, rows, STAT_WRITES_SCHEMA)


def inventory_lines(spark, rows):
    """rows: (line_no, load_id, line)."""
    full = [(n, load, datetime(2026, 2, load, 6), f"load{load}.csv", line) for n, load, line in rows]
    return stored(spark, full, INVENTORY_LINES_SCHEMA)


def inventory(spark, rows):
    return stored(spark, rows, SENSOR_INVENTORY_SCHEMA)


def measures(**given):
    names = ["min_temperature", "max_temperature", "avg_temperature", "min_humidity", "max_humidity",
             "avg_humidity", "min_movement", "max_movement", "avg_movement"]
    return tuple(given.get(n) for n in names)
