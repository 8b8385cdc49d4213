"""Feed lines to typed readings, their rejects, and reports over the reading feed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hivewatch.functions.parsing import (
    finite_decimal, has_fields, last_field, nth_field, strict_datetime,
)
from hivewatch.functions.time import utc_date
from hivewatch.operators.windows import in_windows, minute_parts, windows_from_parts
from hivewatch.schemas import METRICS, WINDOW_KEY
from hivewatch.session import checkpoint_root

# Reasons a feed line is refused, checked in this order.
REJECT_REASONS = ("too_few_fields", "empty_id", "bad_value", "bad_time")
HOUR_MICROS = 3_600_000_000
SLICES = 1 << 18    # of the feed's offsets, at most, whose fronts one task puts in order


def _reading_fields(lines: DataFrame):
    """The parsed fields of a feed line as column expressions.

    Fields are cut with ``substring_index`` rather than a full split, and lengths are byte
    lengths, so each stays cheap wherever Catalyst inlines it into a pushed-down filter
    (metric filters, the arrival-time validity check).
    """
    active = F.lower(nth_field("line", 2))
    return {
        "enough": has_fields("line", 5),
        "sensor_id": nth_field("line", 1),
        "is_active": F.when(active == "true", True).when(active == "false", False),
        "metric": nth_field("line", 3),
        "value": finite_decimal(nth_field("line", 4)),
        "event_time": strict_datetime(last_field("line")),
    }


def _reject_reason(f) -> Column:
    return (F.when(~f["enough"], F.lit("too_few_fields"))
            .when(f["sensor_id"] == "", F.lit("empty_id"))
            .when(f["value"].isNull(), F.lit("bad_value"))
            .when(f["event_time"].isNull(), F.lit("bad_time")))


def _once(lines: DataFrame, columns: dict) -> DataFrame:
    """Project ``columns`` through a one-row generator so each is computed exactly once.

    Catalyst would push a validity filter on projected columns below the projection and
    inline their definitions, parsing the value and time twice per line; filters on a
    generator's output stay above it.
    """
    return lines.select(F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def parse_readings(lines: DataFrame) -> DataFrame:
    """Typed readings from feed lines: one row per valid line, repeats kept.

    A line is split at every comma without trimming.  It is valid with at least five
    fields, a non-empty first field (the sensor), a finite plain decimal in the fourth
    (the value) and an exact ``yyyy-MM-dd HH:mm:ss`` UTC time in the last.  The metric
    is the third field as written; the activity flag is ``true``/``false`` in any case,
    else null.  Works on batch and streaming frames alike.
    """
    f = _reading_fields(lines)
    parsed = _once(lines, {"offset": F.col("offset"), "arrived_at": F.col("arrived_at"), **f})
    valid = (F.col("enough") & (F.col("sensor_id") != "") & F.col("value").isNotNull()
             & F.col("event_time").isNotNull())
    return parsed.where(valid).select("offset", "arrived_at", "sensor_id", "is_active", "metric",
                                      "value", "event_time")


def reading_line_rejects(lines: DataFrame) -> DataFrame:
    """Feed lines ``parse_readings`` refuses, with the first failing check as ``reason``.

    Together with ``parse_readings`` every line appears exactly once.
    """
    reason = _reject_reason(_reading_fields(lines))
    tagged = _once(lines, {"offset": F.col("offset"), "arrived_at": F.col("arrived_at"),
                           "line": F.col("line"), "reason": reason})
    return tagged.where(F.col("reason").isNotNull())


def filter_metric(readings: DataFrame, metrics: Iterable[str] = METRICS) -> DataFrame:
    """Readings whose metric equals one of ``metrics`` exactly (case and spaces matter)."""
    return readings.where(F.col("metric").isin(list(metrics)))


def twelve_hour_readings(lines: DataFrame) -> DataFrame:
    """``parse_readings`` for senders that write the time on a 12-hour clock without AM or PM.

    A written time means two times of its date, twelve hours apart.  ``event_time`` is the one nearer
    to the line's arrival, the earlier one if both are equally near; so it is right for lines that
    arrive within six hours.  Hours that a 12-hour clock doesn't have, 00 and 13 to 23, stay as written.
    """
    written = F.unix_micros("event_time")
    hour = F.pmod(F.floor(written / HOUR_MICROS), F.lit(24))
    morning = F.when(hour == 12, written - 12 * HOUR_MICROS).otherwise(written)
    meant = F.when(F.unix_micros("arrived_at") - morning > 6 * HOUR_MICROS, morning + 12 * HOUR_MICROS).otherwise(morning)
    return parse_readings(lines).withColumn(
        "event_time", F.when(hour.between(1, 12), F.timestamp_micros(meant)).otherwise(F.col("event_time")))


def place_readings(readings: DataFrame, stays: DataFrame) -> DataFrame:
    """Readings with the hive, wing and floor where their sensor stood at ``event_time``, null where unknown.

    ``stays`` are those of ``sensor_placement_history``.  Of the stays that began by then, that of the
    latest load counts.  Each stay is first cut where one of a later load begins, so that a
    reading meets at most one.
    """
    later = Window.partitionBy("sensor_id").orderBy(F.desc("from_load")).rowsBetween(Window.unboundedPreceding, -1)
    spans = stays.select("sensor_id", "hive", "wing", "floor", F.col("valid_from").alias("_from"),
                         F.min("valid_from").over(later).alias("_to"))
    spans = spans.where(F.col("_to").isNull() | (F.col("_from") < F.col("_to"))).withColumnRenamed("sensor_id", "_sensor")
    stood = ((F.col("sensor_id") == F.col("_sensor")) & (F.col("event_time") >= F.col("_from"))
             & (F.col("_to").isNull() | (F.col("event_time") < F.col("_to"))))
    return readings.join(spans, stood, "left").drop("_sensor", "_from", "_to")


def arrival_readings(lines: DataFrame, metrics: Iterable[str] = METRICS,
                     clock: Column | None = None) -> DataFrame:
    """Readings timed by arrival: the line's own time field is never read.

    A line counts with at least four fields, a non-empty sensor, a metric in ``metrics``
    and a finite decimal value.  ``event_time`` is ``clock`` when given (for example
    ``current_timestamp()`` for the receiver's processing time), else ``arrived_at``.
    """
    f = _reading_fields(lines)
    valid = (has_fields("line", 4) & (f["sensor_id"] != "") & f["metric"].isin(list(metrics))
             & f["value"].isNotNull())
    event_time = clock if clock is not None else F.col("arrived_at")
    return lines.where(valid).select(
        "offset", "arrived_at", *[f[c].alias(c) for c in ("sensor_id", "is_active", "metric", "value")],
        event_time.alias("event_time"))


def reading_dedup(lines: DataFrame) -> DataFrame:
    """One row per distinct line text: the first arrival (smallest offset) and the number of copies.

    Lines compare character for character.  A map-side partial aggregate collapses
    repeats (blank lines included) before the shuffle, so a very common line costs one
    row per task.  A larger offset never arrived earlier, so both minimums are of one row.
    """
    return (lines.groupBy("line")
            .agg(F.min("offset").alias("offset"), F.min("arrived_at").alias("arrived_at"),
                 F.count(F.lit(1)).alias("copies")))


def reading_counts_per_sensor(readings: DataFrame) -> DataFrame:
    """Reading volume per sensor and metric (as written), with first and last event and share of all readings."""
    counts = readings.groupBy("sensor_id", "metric").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    # The total is a scalar subquery: one more pass over the input that shuffles a single
    # partial count per task, rather than pulling every group into one task for a window sum.
    total = readings.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("readings") / total)


def sensor_last_values(readings: DataFrame) -> DataFrame:
    """One row per sensor: the latest value of each metric with its time, and when it last reported.

    The latest reading is that with the greatest ``event_time``, then ``offset``, so one that
    arrives late never replaces a newer one.  ``is_active`` is that of the latest reading of any
    of the three metrics.  A metric without readings is null.
    """
    def latest(value: str, metric: str | None = None) -> Column:
        row = F.struct("event_time", "offset", F.col(value).alias("value"))
        return F.max(row if metric is None else F.when(F.col("metric") == metric, row))

    found = filter_metric(readings).groupBy("sensor_id").agg(
        latest("is_active").alias("any"), F.max("arrived_at").alias("last_arrival"), *[latest("value", m).alias(m) for m in METRICS])
    return found.select("sensor_id", F.col("any.value").alias("is_active"), "last_arrival", *[
        column for m in METRICS for column in (F.col(f"{m}.value").alias(f"last_{m}"), F.col(f"{m}.event_time").alias(f"{m}_time"))])


def unregistered_sensors(readings: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sensors sending readings whose id matches no inventory row exactly."""
    per_sensor = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    known = inventory.select("sensor_id").where(F.col("sensor_id").isNotNull()).distinct()
    return per_sensor.join(known, "sensor_id", "left_anti")


def reject_rates(lines: DataFrame) -> DataFrame:
    """Per sender (first comma-separated field as written), its lines, rejected lines and their share."""
    reason = _reject_reason(_reading_fields(lines))
    return (lines.select(nth_field("line", 1).alias("sender"), reason.isNotNull().alias("_rejected"))
            .groupBy("sender")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("_rejected"), 1)).alias("rejected"))
            .withColumn("rate", F.col("rejected") / F.col("lines")))


def late_readings(readings: DataFrame, lateness_seconds: int = 120) -> DataFrame:
    """Readings more than ``lateness_seconds`` behind the event-time front of the feed.

    The front of a reading is the greatest ``event_time`` among readings with a smaller offset.
    The feed is parsed once and divided into ranges of offsets with about equally many readings.  Each
    task streams through one range; what came before it is known from one row per range.
    """
    checkpoint_root(readings.sparkSession)
    return _late_rows(readings.select("offset", "sensor_id", "metric", "event_time").checkpoint(), lateness_seconds).select(
        "offset", "sensor_id", "event_time", F.timestamp_micros("front").alias("front"),
        ((F.col("front") - F.unix_micros("event_time")) / F.lit(1_000_000.0)).alias("lag_seconds"))


def _late_rows(rows: DataFrame, lateness_seconds: int) -> DataFrame:
    """Late rows of stored readings, with ``front`` in microseconds."""
    fronts = _fronts_by_range(rows)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    incoming = fronts.groupBy("block").agg(F.max("event").alias("greatest")).select(
        "block", F.max("greatest").over(before).alias("incoming"))
    front = F.greatest("own", "incoming")
    return (fronts.join(F.broadcast(incoming), "block").where(F.col("event") < front - int(lateness_seconds) * 1_000_000)
            .select("offset", "sensor_id", "metric", F.timestamp_micros("event").alias("event_time"), front.alias("front")))


def _fronts_by_range(rows: DataFrame) -> DataFrame:
    """Each stored reading with its range's number, ``block``, and the front ``own`` within that range."""
    return (rows.select("offset", "sensor_id", F.unix_micros("event_time").alias("event"), "metric")
            .repartitionByRange("offset").sortWithinPartitions("offset")
            .mapInArrow(_running_front, "offset long, sensor_id string, event long, metric string, own long, block long").checkpoint())


def _running_front(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the greatest event time before each row of a partition, null for its first, and the partition's number."""
    block, front = TaskContext.get().partitionId(), None
    for batch in batches:
        event = batch.column(2).to_numpy()
        if not len(event):
            continue
        running = np.maximum.accumulate(event if front is None else np.r_[front, event])
        own = pa.array(running[:-1]) if front is not None else pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(running[:-1])])
        front = running[-1]
        yield pa.RecordBatch.from_arrays([*batch.columns, own, pa.array(np.full(len(event), block))],
                                         ["offset", "sensor_id", "event", "metric", "own", "block"])


def _late_minutes(rows: DataFrame, lateness_seconds: int) -> DataFrame:
    """The sensors and minutes of stored readings of the known metrics that are late, perhaps repeated.

    The offsets are divided into slices.  A reading is late if it lies behind the front before its slice,
    and in time if it doesn't lie behind the greatest time within it either.  Only the few slices
    with readings in between are put in order.
    """
    least, most = rows.agg(F.min("offset"), F.max("offset")).first()
    width = 1 if least is None else (most - least) // SLICES + 1
    sliced = rows.withColumn("slice", F.coalesce(F.expr(f"offset div {width}L"), F.lit(-(1 << 63))))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    fronts = sliced.groupBy("slice").agg(F.max(F.unix_micros("event_time")).alias("within")).withColumn(
        "before", F.max("within").over(before))
    behind = F.unix_micros("event_time") + int(lateness_seconds) * 1_000_000
    found = (filter_metric(sliced).join(F.broadcast(fronts), "slice").where(behind < F.greatest("before", "within"))
             .select("slice", "sensor_id", F.date_trunc("minute", "event_time").alias("minute"),
                     F.coalesce(behind < F.col("before"), F.lit(False)).alias("sure")).checkpoint())
    unsure = found.where(~F.col("sure")).select("slice").distinct()
    ordered = filter_metric(_late_rows(sliced.join(unsure, "slice", "left_semi").checkpoint(), lateness_seconds))
    return found.where("sure").select("sensor_id", "minute").union(
        ordered.select("sensor_id", F.date_trunc("minute", "event_time")))


def windows_to_repair(readings: DataFrame, lateness_seconds: int = 120) -> DataFrame:
    """Window statistics, over all readings, of the windows that hold a late reading of their sensor.

    The feed is parsed once.  Only minutes of a sensor that share a window with a late reading are
    copied into windows.
    """
    checkpoint_root(readings.sparkSession)
    known = readings.select("offset", "sensor_id", "metric", "value", "event_time").checkpoint()
    minutes = _late_minutes(known, lateness_seconds).distinct().checkpoint()
    around = minutes.select("sensor_id", F.explode(F.expr(
        "sequence(minute - interval 9 minutes, minute + interval 9 minutes, interval 1 minute)")).alias("minute")).distinct()
    touched = in_windows(minutes).select(*WINDOW_KEY).distinct()
    parts = minute_parts(known).join(around, ["sensor_id", "minute"], "left_semi")
    return windows_from_parts(parts).join(touched, list(WINDOW_KEY), "left_semi")


def approx_daily_distinct_sensors(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day and metric: HyperLogLog++ estimate of distinct sensors, and the exact reading count.

    The sketch merges map-side, so the shuffle carries one sketch per task and group.
    """
    return (readings.groupBy(utc_date("event_time").alias("day"), "metric")
            .agg(F.approx_count_distinct("sensor_id", rsd).cast("double").alias("sensors_estimate"),
                 F.count(F.lit(1)).alias("readings")))


def approx_reading_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sensor and metric: exact count and approximate median and 95th percentile.

    Each value returned is one of the readings; its rank is within ``n / accuracy`` of the
    target.  Summaries merge map-side, so a hot sensor does not gather its raw values in
    one task.
    """
    q = F.percentile_approx("value", F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    return (readings.groupBy("sensor_id", "metric")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("sensor_id", "metric", "readings",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))
