"""Alarms of sensors above their limit, followed through a feed that comes in parts.

What one part leaves for the next is one row per sensor and metric: the last time that counted, and
the alarm that is open.  Within a part, the readings of a busy sensor are spread over several
blocks; what a block must know of those before it is one value per block.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ("sensor_id", "metric")
ALARM_COLUMNS = ("sensor_id", "metric", "opened_at", "closed_at", "readings", "peak")
STATE_SCHEMA = "sensor_id string, metric string, last_event timestamp, opened_at timestamp, readings long, peak double"


def limited_readings(readings: DataFrame, limits: Mapping[str, float], ahead_seconds: int = 120) -> DataFrame:
    """Readings of the metrics in ``limits``, with ``above``: whether the value exceeds the metric's limit.

    Readings timed more than ``ahead_seconds`` after their arrival are left out, as one wrong clock
    would otherwise make all later readings look old.
    """
    limit = F.coalesce(*[F.when(F.col("metric") == m, F.lit(float(v))) for m, v in limits.items()])
    ahead = F.unix_micros("event_time") - F.unix_micros("arrived_at")
    return (readings.where(F.col("metric").isin(list(limits)) & (ahead <= int(ahead_seconds) * 1_000_000))
            .select(*KEY, "offset", "event_time", "value", (F.col("value") > limit).alias("above")))


def _greatest_before(rows: DataFrame, value: Column, name: str, start: DataFrame | None = None) -> DataFrame:
    """Adds as ``name`` the greatest ``value`` among the earlier rows of the same sensor and metric.

    ``start`` may give a value, ``top``, from before the first row.
    """
    within = Window.partitionBy(*KEY, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy(*KEY, "block").agg(F.max(value).alias("top"))
    if start is not None:
        tops = tops.unionByName(start.withColumn("block", F.lit(-1)))
    incoming = tops.select(*KEY, "block", F.max("top").over(across).alias("_incoming"))
    return (rows.withColumn("_own", F.max(value).over(within)).join(incoming, [*KEY, "block"])
            .withColumn(name, F.greatest("_own", "_incoming")).drop("_own", "_incoming"))


def follow_alarms(readings: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The alarms of the next part of the feed, and the state after it.

    ``readings`` are ``limited_readings``, all with greater offsets than those of earlier parts.  A
    reading counts if it is later than every one before it.  An alarm opens at a counted reading above
    the limit and closes at the next one that isn't.  Alarms still open have no ``closed_at``.
    """
    rows = (readings.repartitionByRange(*KEY, "offset").withColumn("block", F.spark_partition_id())).checkpoint()
    event, above = F.col("event_time"), F.col("above")
    known = state.select(*KEY, F.col("last_event").alias("top"))
    counted = _greatest_before(rows, event, "front", known).where(F.col("front").isNull() | (event > F.col("front")))
    # Counted times only grow, so the last one at or below the limit tells the alarms of a sensor apart.
    parts = _greatest_before(counted, F.when(~above, event), "cleared").select(
        *KEY, "cleared", F.when(above, event).alias("opened_at"), F.when(~above, event).alias("closed_at"),
        above.cast("long").alias("readings"), F.when(above, F.col("value")).alias("peak"))
    still_open = state.where(F.col("opened_at").isNotNull()).drop("last_event")
    alarms = (parts.unionByName(still_open, allowMissingColumns=True).groupBy(*KEY, "cleared")
              .agg(F.min("opened_at").alias("opened_at"), F.min("closed_at").alias("closed_at"),
                   F.sum("readings").alias("readings"), F.max("peak").alias("peak"))
              .where(F.col("readings") > 0).select(*ALARM_COLUMNS)).checkpoint()
    last = (rows.select(*KEY, event.alias("top")).unionByName(known)
            .groupBy(*KEY).agg(F.max("top").alias("last_event")))
    after = last.join(alarms.where(F.col("closed_at").isNull()).drop("closed_at"), list(KEY), "left")
    return alarms, after
