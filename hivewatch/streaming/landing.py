"""Landing text files of the feed as a table of raw lines with lasting numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hivewatch.session import checkpoint_root
from hivewatch.streaming.feed import start_batches

LINES_PER_FILE = 1_000_000_000


def digits_of_name(name: Column) -> Column:
    """The digits of a file's name as one number, which rises with names such as ``2026-03-02_10.txt``."""
    return F.coalesce(F.regexp_replace(name, "[^0-9]", "").try_cast("bigint"), F.lit(0))


def number_lines(lines: DataFrame, file_number: Column) -> DataFrame:
    """``source_file``, ``line_no`` from 1, ``offset`` and ``line`` of raw lines (source_file, block, line).

    Large files are read in blocks.  Lines are numbered within each block, and what stands in a
    file's earlier blocks is known from one row per block.  ``offset`` depends on the file's number
    and the line's alone.
    """
    checkpoint_root(lines.sparkSession)
    # Stored once, so that blocks and the order within them stay the same for both steps.
    read = lines.withColumn("_order", F.monotonically_increasing_id()).checkpoint()
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = read.groupBy("source_file", "block").count().select(
        "source_file", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("source_file", "block").orderBy("_order"))
    numbered = read.withColumn("_inside", inside).join(blocks, ["source_file", "block"])
    line_no = F.col("_before") + F.col("_inside")
    return numbered.select("source_file", line_no.alias("line_no"),
                           (file_number * LINES_PER_FILE + line_no).alias("offset"), "line")


def start_file_landing(spark: SparkSession, folder: str, table_path: str, checkpoint: str, *, glob: str = "*.txt",
                       file_number: Column | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True, interval: str | None = "1 minute") -> StreamingQuery:
    """Appends the lines of every text file that appears in ``folder`` to the table at ``table_path``.

    Only a line feed ends a line, so a carriage return stays and blank lines count.  A line's
    ``offset`` is made of its file's number and its place there.  So it tells resent lines apart and is the same in
    every run.  The number is ``file_number``, by default the digits of the name; it must differ between
    files and be at most 9,223,372,035.  A file has to be complete when it appears.  A micro-batch repeated after a failure writes its rows again in place.
    """
    reader = spark.readStream.option("lineSep", "\n").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder).select(F.col("_metadata.file_name").alias("source_file"),
                                       F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    number = digits_of_name(F.col("source_file")) if file_number is None else file_number

    def land(batch: DataFrame, batch_id: int) -> None:
        (number_lines(batch, number).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_path))

    return start_batches(lines, land, checkpoint, available_now=available_now, interval=interval)
