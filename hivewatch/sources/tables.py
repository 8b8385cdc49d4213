"""Stored tables: fixed-schema reads with pushed-down time bounds, and partitioned writes.

On disk every timestamp is a UTC wall-clock ``TIMESTAMP_NTZ``.  Readers turn them
into ``TIMESTAMP`` instants after applying any time bounds to the raw column, so
the bounds reach the Parquet scan as pushed filters and, for tables written by
this library, prune ``day`` (and ``hour``) partitions.
"""

from __future__ import annotations

from datetime import datetime, time, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hivewatch.functions.time import as_instant, as_utc_wallclock, utc_datetime, wallclock_lit
from hivewatch.schemas import (
    DAILY_COLUMNS, DAILY_ROLLUP_SCHEMA, INVENTORY_LINES_SCHEMA, READING_LINES_SCHEMA,
    SENSOR_INVENTORY_SCHEMA, STAT_WRITES_SCHEMA, VERSIONED_STATS_SCHEMA, VERSIONS, WINDOW_COLUMNS,
    WINDOW_STATS_SCHEMA,
)

WINDOW_PARTITIONS = ("day", "hour")
DAILY_PARTITIONS = ("day",)
INVENTORY_PARTITION = "part"
_PARTITION_FIELDS = {"day": T.StructField("day", T.DateType()), "hour": T.StructField("hour", T.IntegerType())}


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _to_instants(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project the schema's columns, turning stored wall-clock columns into instants."""
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            cols.append(as_instant(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _bounded(df: DataFrame, column: str, lo: datetime | None, hi: datetime | None) -> DataFrame:
    """Keep ``lo <= column < hi`` on the raw stored column, plus partition pruning when the
    table is partitioned by ``day`` (and ``hour``)."""
    if lo is not None:
        df = df.where(F.col(column) >= wallclock_lit(lo))
    if hi is not None:
        df = df.where(F.col(column) < wallclock_lit(hi))
    if "day" not in df.columns:
        return df
    hourly = "hour" in df.columns
    if lo is not None:
        df = df.where(_at_or_after(utc_datetime(lo), hourly))
    if hi is not None:
        df = df.where(_before(utc_datetime(hi), hourly))
    return df


def _at_or_after(start: datetime, hourly: bool) -> Column:
    """Partitions that may hold times at or after ``start``."""
    day = F.lit(start.date())
    if not hourly:
        return F.col("day") >= day
    return (F.col("day") > day) | ((F.col("day") == day) & (F.col("hour") >= F.lit(start.hour)))


def _before(end: datetime, hourly: bool) -> Column:
    """Partitions that may hold times before the exclusive ``end``."""
    day = F.lit(end.date())
    on_day = end > datetime.combine(end.date(), time(0), tzinfo=timezone.utc)
    if not hourly:
        return (F.col("day") <= day) if on_day else (F.col("day") < day)
    on_hour = end > end.replace(minute=0, second=0, microsecond=0)
    last_hour = end.hour if on_hour else end.hour - 1
    return (F.col("day") < day) | ((F.col("day") == day) & (F.col("hour") <= F.lit(last_hour)))


def read_reading_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed: ``offset, arrived_at, line``."""
    return _to_instants(_read(spark, path, READING_LINES_SCHEMA), READING_LINES_SCHEMA)


def read_inventory_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw inventory files as lines: ``line_no, load_id, loaded_at, source_file, line``."""
    return _to_instants(_read(spark, path, INVENTORY_LINES_SCHEMA), INVENTORY_LINES_SCHEMA)


def read_sensor_inventory(spark: SparkSession, path: str) -> DataFrame:
    """The stored sensor metadata table, 11 columns."""
    return _to_instants(_read(spark, path, SENSOR_INVENTORY_SCHEMA), SENSOR_INVENTORY_SCHEMA)


def read_stat_writes(spark: SparkSession, path: str) -> DataFrame:
    """Partial window-measure writes waiting to be merged."""
    return _to_instants(_read(spark, path, STAT_WRITES_SCHEMA), STAT_WRITES_SCHEMA)


def scan_window_stats(spark: SparkSession, path: str, lo: datetime | None = None,
                      hi: datetime | None = None, versions: bool = False) -> DataFrame:
    """The stored window table with its fixed schema, optionally limited to ``lo <= reading_time < hi``.

    Values are returned as stored, nulls and NaN included; with ``versions``, also which write
    each measure comes from.
    """
    schema = VERSIONED_STATS_SCHEMA if versions else WINDOW_STATS_SCHEMA
    return _to_instants(_bounded(_read(spark, path, schema), "reading_time", lo, hi), schema)


def scan_daily_rollup(spark: SparkSession, path: str, lo: datetime | None = None,
                      hi: datetime | None = None) -> DataFrame:
    """The stored daily table, optionally limited to ``lo <= date < hi``."""
    raw = _bounded(_read(spark, path, DAILY_ROLLUP_SCHEMA), "date", lo, hi)
    return _to_instants(raw, DAILY_ROLLUP_SCHEMA)


def partition_filter(partitions, values) -> Column:
    """A predicate on partition columns only, which Spark evaluates while listing files, so
    exactly the partitions in ``values`` are read."""
    label = F.concat_ws("/", *[F.col(p).cast("string") for p in partitions])
    return label.isin(["/".join(str(v) for v in t) for t in values])


def _partition_glob(path: str, partitions, values) -> str:
    """A glob naming only the directories of the given partition values (a superset when there
    are several columns; ``partition_filter`` then keeps the exact combinations)."""
    parts = []
    for i, column in enumerate(partitions):
        choices = sorted({str(v[i]) for v in values})
        parts.append(f"{column}={{{','.join(choices)}}}")
    return "/".join([path.rstrip("/")] + parts)


def _scan_partitions(spark: SparkSession, path: str, partitions, values,
                     schema: T.StructType) -> DataFrame | None:
    """Rows of the given partitions, listing only their directories instead of the whole
    table; None when none of them exists yet.  A table stored without these partitions is an
    error, as its rows would be taken for missing."""
    try:
        # A given schema also reads files that lack some of its columns.
        whole = T.StructType([*schema, *[_PARTITION_FIELDS[p] for p in partitions]])
        raw = (spark.read.schema(whole).option("basePath", path)
               .parquet(_partition_glob(path, partitions, values)))
    except AnalysisException as error:
        _expect_missing(error)
        if table_exists(spark, path) and not set(partitions) <= set(spark.read.parquet(path).columns):
            raise ValueError(f"{path} is not partitioned by {', '.join(partitions)}") from None
        return None
    return _to_instants(raw.where(partition_filter(partitions, values)), schema)


def scan_window_partitions(spark: SparkSession, path: str, values, versions: bool = False) -> DataFrame | None:
    """Rows of the given ``(day, hour)`` partitions of a window table written by this library,
    or None when none of them exists; with ``versions``, also which write each measure comes from."""
    return _scan_partitions(spark, path, WINDOW_PARTITIONS, values, VERSIONED_STATS_SCHEMA if versions else WINDOW_STATS_SCHEMA)


def scan_daily_partitions(spark: SparkSession, path: str, values) -> DataFrame | None:
    """Rows of the given ``(day,)`` partitions of a daily table written by this library, or None
    when none of them exists."""
    return _scan_partitions(spark, path, DAILY_PARTITIONS, values, DAILY_ROLLUP_SCHEMA)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Any table written by this library, with its stored wall-clock columns turned into instants.

    With ``schema`` (the in-memory form), a table that has no data files yet, such as the
    output of a stream that consumed an empty feed, reads as an empty frame of that schema.
    """
    if schema is not None and not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    out = _to_instants(df, df.schema)
    return out.select(*schema.fieldNames()) if schema is not None else out


def read_stored_range(spark: SparkSession, path: str, column: str, lo: datetime) -> DataFrame:
    """Rows of a table written by this library with ``column >= lo``, the bound pushed into the
    scan and, when the table has a ``day`` partition, used to prune days."""
    raw = spark.read.parquet(path).where(F.col(column) >= wallclock_lit(lo))
    if "day" in raw.columns:
        raw = raw.where(F.col("day") >= F.lit(utc_datetime(lo).date()))
    return _to_instants(raw, raw.schema)


def _expect_missing(error: AnalysisException) -> None:
    """Raises ``error`` again unless it says that there is no such folder or no data file in it."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` can be read as a table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def stored_form(df: DataFrame, columns=None) -> DataFrame:
    """``df`` with instants turned into UTC wall-clock ``TIMESTAMP_NTZ``, the on-disk form."""
    return _stored_form(df, columns or df.columns)


def to_instants(df: DataFrame, schema: T.StructType) -> DataFrame:
    """A frame in the stored form of ``schema`` with its wall-clock columns turned into instants."""
    return _to_instants(df, schema)


def _stored_form(df: DataFrame, columns) -> DataFrame:
    cols = []
    for name in columns:
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.TimestampType):
            cols.append(as_utc_wallclock(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def window_partitions(df: DataFrame) -> DataFrame:
    """Add the ``day`` and ``hour`` partition columns of the window table (UTC, from ``reading_time``)."""
    wall = as_utc_wallclock(F.col("reading_time"))
    return df.withColumns({"day": F.to_date(wall), "hour": F.hour(wall)})


def daily_partitions(df: DataFrame) -> DataFrame:
    """Add the ``day`` partition column of the daily table, the UTC date of its ``date`` label."""
    return df.withColumn("day", F.to_date(as_utc_wallclock(F.col("date"))))


def write_window_stats(df: DataFrame, path: str, mode: str = "overwrite_partitions") -> None:
    """Write window rows partitioned by UTC day and hour.

    ``overwrite_partitions`` replaces only the partitions present in ``df`` (creating the
    table on first write); ``overwrite`` replaces the whole table.  Versions of measures are
    stored where ``df`` has them.
    """
    _write(window_partitions(df), [*WINDOW_COLUMNS, *(v for v in VERSIONS if v in df.columns)], WINDOW_PARTITIONS, ("sensor_id",), path, mode)


def write_daily_rollup(df: DataFrame, path: str, mode: str = "overwrite_partitions") -> None:
    """Write daily rows partitioned by the UTC day of their label; modes as ``write_window_stats``."""
    _write(daily_partitions(df), DAILY_COLUMNS, DAILY_PARTITIONS, ("sensor_id",), path, mode)


def _write(df: DataFrame, columns, partitions, cluster_by, path: str, mode: str) -> None:
    stored = _stored_form(df, list(columns) + list(partitions))
    # Range-partition on (partitions..., sensor_id): each task writes one or two table
    # partitions, a busy hour is split across tasks by sensor, and files carry tight
    # sensor_id min/max statistics for later pushed-down lookups.
    stored = stored.repartitionByRange(*partitions, *cluster_by)
    writer = stored.sortWithinPartitions(*partitions, *cluster_by).write.partitionBy(*partitions)
    if mode == "overwrite_partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)


def stored_inventory(spark: SparkSession, path: str) -> DataFrame | None:
    """The sensor metadata table at ``path``, or None when there is none yet."""
    try:
        columns = spark.read.parquet(path).columns
    except AnalysisException as error:
        _expect_missing(error)
        return None
    if INVENTORY_PARTITION not in columns:
        raise ValueError(f"{path} was not written by write_sensor_inventory")
    return read_sensor_inventory(spark, path)


def write_partition(df: DataFrame, path: str, **partition) -> None:
    """Replace one partition of the table at ``path``, which stays whole if the write fails.

    Spark stages its files and swaps them in once all are written.  Without rows nothing is written.
    """
    (_stored_form(df, df.columns).withColumns({name: F.lit(value) for name, value in partition.items()})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition).parquet(path))


def write_sensor_inventory(df: DataFrame, path: str) -> None:
    """Replace the sensor metadata table.  All its rows lie in one partition."""
    write_partition(df, path, **{INVENTORY_PARTITION: 0})


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an unpartitioned table in the stored form (UTC wall-clock timestamps)."""
    _stored_form(df, df.columns).write.mode(mode).parquet(path)


class TableSet:
    """A folder holding the project's tables as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def reading_lines(self) -> DataFrame:
        return read_reading_lines(self.spark, self.path("reading_lines"))

    def inventory_lines(self) -> DataFrame:
        return read_inventory_lines(self.spark, self.path("inventory_lines"))

    def sensor_inventory(self) -> DataFrame:
        return read_sensor_inventory(self.spark, self.path("sensor_inventory"))

    def window_stats(self, lo: datetime | None = None, hi: datetime | None = None) -> DataFrame:
        return scan_window_stats(self.spark, self.path("window_stats"), lo, hi)

    def stat_writes(self) -> DataFrame:
        return read_stat_writes(self.spark, self.path("stat_writes"))

    def daily_rollup(self, lo: datetime | None = None, hi: datetime | None = None) -> DataFrame:
        return scan_daily_rollup(self.spark, self.path("daily_rollup"), lo, hi)

