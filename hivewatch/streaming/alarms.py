"""Alarms raised and cleared while the feed runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hivewatch.operators.alarms import ALARM_COLUMNS, STATE_SCHEMA, follow_alarms, limited_readings
from hivewatch.operators.readings import parse_readings
from hivewatch.session import checkpoint_root
from hivewatch.sources.tables import read_stored, table_exists, write_partition
from hivewatch.streaming.feed import start_batches


def _last_state(spark: SparkSession, path: str, before: int | None = None) -> tuple[DataFrame, Row | None]:
    """The newest state, or that from before micro-batch ``before``, with its ``batch_id`` and ``slot``."""
    if table_exists(spark, f"{path}/sensors"):
        stored = read_stored(spark, f"{path}/sensors")
        known = stored if before is None else stored.where(F.col("batch_id") < before)
        last = known.select(F.max(F.struct("batch_id", "slot")).alias("last")).first()["last"]
        if last is not None:
            return stored.where(F.col("slot") == last.slot).drop("batch_id", "slot"), last
    return spark.createDataFrame([], STATE_SCHEMA), None


def start_alarms(lines: DataFrame, limits: Mapping[str, float], path: str, checkpoint: str, *,
                 available_now: bool = True, interval: str | None = "1 minute") -> StreamingQuery:
    """Follows the feed and keeps the alarms of all sensors at ``path``, to be read with ``read_alarms``.

    ``limits`` holds the highest normal value of each watched metric.  An alarm can be read as soon
    as the micro-batch in which it opens is done.  Closed alarms are written once, by micro-batch.  The
    state has one row per sensor and metric, in two copies written in turn, so a batch that is repeated
    after a failure starts from what it saw the first time and writes the same again.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)

    def follow(batch: DataFrame, batch_id: int) -> None:
        state, last = _last_state(spark, path, batch_id)
        alarms, after = follow_alarms(limited_readings(parse_readings(batch), limits), state)
        write_partition(alarms.where(F.col("closed_at").isNotNull()), f"{path}/closed", batch_id=batch_id)
        after = after.withColumn("batch_id", F.lit(batch_id)).checkpoint()
        write_partition(after, f"{path}/sensors", slot=0 if last is None else 1 - last.slot)

    return start_batches(lines, follow, checkpoint, available_now=available_now, interval=interval)


def read_alarms(spark: SparkSession, path: str) -> DataFrame:
    """All alarms up to the last finished micro-batch, open ones without ``closed_at``."""
    state, last = _last_state(spark, path)
    alarms = state.where(F.col("opened_at").isNotNull()).withColumn("closed_at", F.lit(None).cast("timestamp")).select(*ALARM_COLUMNS)
    if last is not None and table_exists(spark, f"{path}/closed"):
        closed = read_stored(spark, f"{path}/closed").where(F.col("batch_id") <= last.batch_id)
        alarms = alarms.unionByName(closed.select(*ALARM_COLUMNS))
    return alarms
