"""Raw text files as the line tables the operators consume.

Inventory files are headerless comma-separated text with no quoting.  Spark's CSV
reader would turn empty fields into nulls, so files are read as text lines with the
fixed schema of the line tables, and ``inventory_csv_scan`` / ``inventory_to_metadata``
split them at every comma.  Line terminators (``\\n`` or ``\\r\\n``) are removed by the
text reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_inventory_files(spark: SparkSession, path: str, load_id: int) -> DataFrame:
    """Inventory files under ``path`` as ``line_no, load_id, loaded_at, source_file, line``.

    ``line_no`` is unique across the read (not contiguous); ``loaded_at`` is the file's
    modification time.  All files of one call form load ``load_id``.
    """
    lines = spark.read.format("text").load(path)
    return lines.select(
        F.monotonically_increasing_id().alias("line_no"),
        F.lit(load_id).cast("int").alias("load_id"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("value").alias("line"))


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Feed text files as ``offset, arrived_at, line``: ``offset`` unique across the read and
    increasing within a file, ``arrived_at`` the file's modification time."""
    lines = spark.read.format("text").load(path)
    return lines.select(
        F.monotonically_increasing_id().alias("offset"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"))
