"""Inventory lines to keyed sensor metadata: splitting, typing, rejects, merging and change reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hivewatch.functions.parsing import field, split_fields, strict_date
from hivewatch.operators.merge import latest_row_per_key
from hivewatch.schemas import (
    INVENTORY_FIELDS, METADATA_COLUMNS, METADATA_DATES, METADATA_KEY, METADATA_TIEBREAK,
)


def inventory_csv_scan(lines: DataFrame) -> DataFrame:
    """The twelve raw text fields of each inventory line, split at every comma.

    No quoting, unescaping or trimming: an empty field stays an empty string, a trailing
    carriage return stays in the last field, missing fields are null and fields past the
    twelfth are dropped.  ``n_fields`` counts every field (a blank line has 1).
    """
    fields = split_fields("line")
    return lines.select(
        "line_no", "load_id", F.size(fields).alias("n_fields"),
        *[field(fields, i + 1).alias(name) for i, name in enumerate(INVENTORY_FIELDS)])


def _validity(raw: DataFrame) -> DataFrame:
    reason = (F.when(F.col("n_fields") != 12, F.lit("field_count"))
              .when(F.col("sensor_id") == "", F.lit("empty_id")))
    return raw.withColumn("reason", reason)


def inventory_to_metadata(lines: DataFrame) -> DataFrame:
    """Valid inventory lines as the eleven typed metadata columns, repeats kept.

    Valid means exactly 12 fields and a non-empty sensor id.  Dates are ``yyyy-MM-dd`` at
    UTC midnight; any other text, including impossible dates, is null.  ``geolocation``
    joins the latitude and longitude fields with a comma, unchanged.
    """
    raw = _validity(inventory_csv_scan(lines)).where(F.col("reason").isNull())
    cols = []
    for name in METADATA_COLUMNS:
        if name == "geolocation":
            cols.append(F.concat(F.col("latitude"), F.lit(","), F.col("longitude")).alias(name))
        elif name in METADATA_DATES:
            cols.append(strict_date(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select("line_no", "load_id", *cols)


def inventory_line_rejects(lines: DataFrame) -> DataFrame:
    """Inventory lines that cannot become metadata rows, with ``field_count`` or ``empty_id``.

    Bad dates are not a reason; they become null.  With ``inventory_to_metadata`` every
    line appears exactly once.
    """
    fields = split_fields("line")
    return (_validity(lines.select("line_no", "load_id", "line", F.size(fields).alias("n_fields"),
                                   field(fields, 2).alias("sensor_id")))
            .where(F.col("reason").isNotNull())
            .select("line_no", "load_id", "line", "n_fields", "reason"))


def merge_metadata(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored metadata merged with typed rows of one or more loads, one row per six-column key.

    A higher ``load_id`` beats a lower one and every load beats the stored rows; among rows
    of one load with one key the greatest (vendor, dates, notes) wins, nulls lowest and text
    by code point.  The winner replaces all 11 columns, even with nulls or empty strings.  A
    sensor that moved keeps its old row and gains one for the new key.
    """
    s = stored.select(F.lit(-1).alias("_load"), *METADATA_COLUMNS)
    n = new_rows.select(F.col("load_id").cast("int").alias("_load"), *METADATA_COLUMNS)
    return latest_row_per_key(s.unionByName(n), METADATA_KEY, ["_load", *METADATA_TIEBREAK],
                              METADATA_COLUMNS)


def inventory_load_changes(metadata_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Per load: distinct sensors, and how many were new, moved or merely reloaded.

    A sensor is seen before load L if the stored inventory or a lower load holds it; it
    moved if it was seen before and one of its keys in L appears neither in the stored
    inventory nor in a lower load.  Computed with keyed aggregations and joins on the
    sensor id and the key, no pairwise comparison of loads.
    """
    key = list(METADATA_KEY)
    rows = metadata_rows.select(F.col("load_id").cast("int").alias("load_id"), *key)
    known = stored.select(F.lit(0).alias("load_id"), *key)
    both = known.unionByName(rows)
    first_key = both.groupBy(*key).agg(F.min("load_id").alias("_key_first"))
    first_sensor = both.groupBy("sensor_id").agg(F.min("load_id").alias("_sensor_first"))
    per_sensor = (rows.distinct()
                  .join(first_key, key)
                  .groupBy("load_id", "sensor_id")
                  .agg(F.max((F.col("_key_first") == F.col("load_id")).cast("int")).alias("_new_key"))
                  .join(first_sensor, "sensor_id"))
    seen = F.col("_sensor_first") < F.col("load_id")
    return (per_sensor.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("sensors"),
        F.count(F.when(~seen, 1)).alias("new_sensors"),
        F.count(F.when(seen & (F.col("_new_key") == 1), 1)).alias("moved_sensors"),
        F.count(F.when(seen & (F.col("_new_key") == 0), 1)).alias("unchanged_sensors")))


def sensor_moves(inventory: DataFrame) -> DataFrame:
    """Sensors held at more than one location, with their distinct hives, wings and floors."""
    return (inventory.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sort_array(F.collect_set("hive")).alias("hives"),
        F.sort_array(F.collect_set("wing")).alias("wings"),
        F.sort_array(F.collect_set("floor")).alias("floors"))
        .where(F.col("locations") > 1))


def sensor_placement_history(lines: DataFrame) -> DataFrame:
    """Each sensor's stays: the loads' successive places (hive, wing, floor), and since when.

    In each load the last valid line of a sensor gives its place; loads that do not list it
    change nothing.  ``valid_to`` is the start of the sensor's next stay, null for its present
    place.  Lines are reduced to one row per sensor and load before they are ordered.
    """
    fields = split_fields("line")
    rows = _validity(lines.select("line_no", "load_id", "loaded_at", F.size(fields).alias("n_fields"), *[
        field(fields, INVENTORY_FIELDS.index(c) + 1).alias(c) for c in ("sensor_id", "hive", "wing", "floor")]))
    placed = rows.where(F.col("reason").isNull()).groupBy("sensor_id", "load_id").agg(
        F.max_by(F.struct("loaded_at", F.struct("hive", "wing", "floor").alias("place")), "line_no").alias("last"))
    in_order = Window.partitionBy("sensor_id").orderBy("from_load")
    stays = (placed.select("sensor_id", F.col("load_id").alias("from_load"), "last.*")
             .withColumn("_before", F.lag("place").over(in_order))
             .where(~F.col("place").eqNullSafe(F.col("_before"))))
    return stays.select(
        "sensor_id", "from_load", F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"), "place.*")
