"""Lookup views of complete inventory rows, each keyed for its own access path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivewatch.schemas import METADATA_COLUMNS

# Key order of each lookup view.
VIEW_KEYS = {
    "by_hive": ("hive", "wing", "floor", "sensor_id", "sensor_type", "geolocation"),
    "by_type": ("sensor_type", "sensor_id", "hive", "wing", "floor", "geolocation"),
    "by_id": ("sensor_id", "hive", "wing", "floor", "sensor_type", "geolocation"),
    "by_geolocation": ("geolocation", "hive", "wing", "floor", "sensor_type", "sensor_id"),
}


def filter_complete_metadata(metadata: DataFrame) -> DataFrame:
    """Rows whose 11 columns are all non-null; empty or blank strings count as present."""
    return metadata.dropna(how="any", subset=list(METADATA_COLUMNS))


def lookup_view(metadata: DataFrame, view: str, *prefix: str, ordered: bool = True) -> DataFrame:
    """The six key columns of complete rows in ``view``'s key order, filtered on leading key values.

    ``prefix`` gives values for the first key columns, compared exactly.  One row per
    distinct combination, sorted by the key (text by code point, so floor ``"10"``
    precedes ``"9"``) unless ``ordered`` is false.
    """
    key = list(VIEW_KEYS[view])
    if len(prefix) > len(key):
        raise ValueError(f"{view} has {len(key)} key columns, got {len(prefix)} values")
    rows = filter_complete_metadata(metadata)
    for column, value in zip(key, prefix):
        rows = rows.where(F.col(column) == value)
    rows = rows.select(*key).distinct()
    return rows.orderBy(*key) if ordered else rows


def sensors_by_hive(metadata: DataFrame, *prefix: str) -> DataFrame:
    """Complete rows by hive, then wing, floor, sensor, type and location."""
    return lookup_view(metadata, "by_hive", *prefix)


def sensors_by_type(metadata: DataFrame, *prefix: str) -> DataFrame:
    """Complete rows by sensor type, then sensor, hive, wing, floor and location."""
    return lookup_view(metadata, "by_type", *prefix)


def sensors_by_id(metadata: DataFrame, *prefix: str) -> DataFrame:
    """Complete rows by sensor id; a moved sensor has one row per location."""
    return lookup_view(metadata, "by_id", *prefix)


def sensors_by_geolocation(metadata: DataFrame, *prefix: str) -> DataFrame:
    """Complete rows by location text (text equality, not distance), then hive, wing, floor, type, sensor."""
    return lookup_view(metadata, "by_geolocation", *prefix)


def write_lookup_views(metadata: DataFrame, root: str) -> dict[str, str]:
    """Materialise the four views under ``root``, each range-partitioned and sorted by its own key,
    so files hold disjoint key ranges with tight min/max statistics for pushed-down lookups."""
    complete = filter_complete_metadata(metadata)
    paths = {}
    for view, key in VIEW_KEYS.items():
        path = f"{root}/{view}"
        (complete.select(*key).distinct()
         .repartitionByRange(*key).sortWithinPartitions(*key)
         .write.mode("overwrite").parquet(path))
        paths[view] = path
    return paths


def stacked_views(spark, paths: dict[str, str]) -> DataFrame:
    """The written views stacked into one frame with a ``view`` column."""
    frames = [spark.read.parquet(path).select(
        F.lit(view).alias("view"), "sensor_id", "sensor_type", "hive", "wing", "floor", "geolocation")
        for view, path in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
