"""Column names and fixed schemas of the stored tables and the feed."""

from __future__ import annotations

from pyspark.sql import types as T

METRICS = ("temperature", "humidity", "movement")
"""The three metrics a sensor reports, in the order of the stored columns."""

MEASURES = tuple(f"{stat}_{metric}" for metric in METRICS for stat in ("min", "max", "avg"))
"""The nine measures: min, max and mean of each metric."""

METADATA_COLUMNS = (
    "vendor_id", "sensor_id", "manufacture_date", "deployment_date", "maintenance_history",
    "retirement_date", "sensor_type", "floor", "wing", "hive", "geolocation",
)
METADATA_KEY = ("sensor_id", "sensor_type", "hive", "wing", "floor", "geolocation")
METADATA_DATES = ("manufacture_date", "deployment_date", "retirement_date")
# Non-key columns that break ties between rows of one load with one key.
METADATA_TIEBREAK = ("vendor_id", "manufacture_date", "deployment_date",
                     "maintenance_history", "retirement_date")

INVENTORY_FIELDS = (
    "vendor_id", "sensor_id", "manufacture_date", "deployment_date", "maintenance_history",
    "retirement_date", "sensor_type", "floor", "wing", "hive", "latitude", "longitude",
)
"""The twelve comma-separated fields of an inventory line, in file order."""

WINDOW_KEY = ("sensor_id", "reading_time")
WINDOW_COLUMNS = ("sensor_id", "is_active", "reading_time") + MEASURES
DAILY_KEY = ("sensor_id", "date")
DAILY_COLUMNS = ("sensor_id", "date", "is_active") + MEASURES


def _fields(spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


_MEASURE_FIELDS = [(m, T.DoubleType()) for m in MEASURES]

# On-disk layouts: timestamps are UTC wall-clock values without a zone.
READING_LINES_SCHEMA = _fields([
    ("offset", T.LongType()), ("arrived_at", T.TimestampNTZType()), ("line", T.StringType())])
INVENTORY_LINES_SCHEMA = _fields([
    ("line_no", T.LongType()), ("load_id", T.IntegerType()), ("loaded_at", T.TimestampNTZType()),
    ("source_file", T.StringType()), ("line", T.StringType())])
SENSOR_INVENTORY_SCHEMA = _fields(
    [(c, T.TimestampNTZType() if c in METADATA_DATES else T.StringType()) for c in METADATA_COLUMNS])
WINDOW_STATS_SCHEMA = _fields(
    [("sensor_id", T.StringType()), ("is_active", T.BooleanType()),
     ("reading_time", T.TimestampNTZType())] + _MEASURE_FIELDS)
STAT_WRITES_SCHEMA = _fields(
    [("batch_id", T.LongType()), ("written_at", T.TimestampNTZType()), ("sensor_id", T.StringType()),
     ("reading_time", T.TimestampNTZType())] + _MEASURE_FIELDS)
# Which write a measure comes from, a greater number being later; null unless it came from an ordered write.
VERSIONS = tuple(f"version_{m}" for m in MEASURES)
VERSION_TYPE = T.DecimalType(38, 0)
VERSIONED_STATS_SCHEMA = T.StructType([*WINDOW_STATS_SCHEMA, *[T.StructField(v, VERSION_TYPE) for v in VERSIONS]])
DAILY_ROLLUP_SCHEMA = _fields(
    [("sensor_id", T.StringType()), ("date", T.TimestampNTZType()),
     ("is_active", T.BooleanType())] + _MEASURE_FIELDS)

TABLE_SCHEMAS = {
    "reading_lines": READING_LINES_SCHEMA,
    "inventory_lines": INVENTORY_LINES_SCHEMA,
    "sensor_inventory": SENSOR_INVENTORY_SCHEMA,
    "window_stats": WINDOW_STATS_SCHEMA,
    "stat_writes": STAT_WRITES_SCHEMA,
    "daily_rollup": DAILY_ROLLUP_SCHEMA,
}

READINGS_SCHEMA = _fields([
    ("offset", T.LongType()), ("arrived_at", T.TimestampType()), ("sensor_id", T.StringType()),
    ("is_active", T.BooleanType()), ("metric", T.StringType()), ("value", T.DoubleType()),
    ("event_time", T.TimestampType())])
"""Typed readings, the output of parsing feed lines."""
