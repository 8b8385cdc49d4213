"""Data-quality reports over the stored window table and the inventory."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hivewatch.functions.time import instant_lit, utc_date
from hivewatch.schemas import METRICS

MINUTES_PER_DAY = 1440


def window_stats_anomalies(stats: DataFrame) -> DataFrame:
    """Window rows with at least one problem code, codes ascending.

    Per metric m: ``nan_m`` if a measure is NaN, otherwise ``order_m`` if two present
    measures contradict min <= mean <= max; independently ``partial_m`` if one or two of
    the three measures are null.  A metric with all three null is not flagged.
    """
    codes = []
    for m in METRICS:
        lo, hi, mean = F.col(f"min_{m}"), F.col(f"max_{m}"), F.col(f"avg_{m}")
        nan = F.coalesce(lo.isNotNull() & F.isnan(lo), F.lit(False)) \
            | F.coalesce(hi.isNotNull() & F.isnan(hi), F.lit(False)) \
            | F.coalesce(mean.isNotNull() & F.isnan(mean), F.lit(False))
        disorder = (F.coalesce(lo > mean, F.lit(False)) | F.coalesce(mean > hi, F.lit(False))
                    | F.coalesce(lo > hi, F.lit(False)))
        nulls = lo.isNull().cast("int") + hi.isNull().cast("int") + mean.isNull().cast("int")
        codes += [
            F.when(nan, F.lit(f"nan_{m}")),
            F.when(~nan & disorder, F.lit(f"order_{m}")),
            F.when((nulls >= 1) & (nulls <= 2), F.lit(f"partial_{m}")),
        ]
    problems = F.array_sort(F.filter(F.array(*codes), lambda c: c.isNotNull()))
    return (stats.select("sensor_id", "reading_time", problems.alias("problems"))
            .where(F.size("problems") > 0))


def window_coverage_daily(stats: DataFrame) -> DataFrame:
    """Per sensor and UTC day of ``reading_time``: window rows and their share of one per minute."""
    return (stats.groupBy("sensor_id", utc_date("reading_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("windows"))
            .withColumn("coverage", F.col("windows") / F.lit(float(MINUTES_PER_DAY))))


def window_stats_gaps(stats: DataFrame, slide_seconds: int = 60) -> DataFrame:
    """Runs of missing windows in each sensor's stored series.

    One row per pair of consecutive stored windows of a sensor that lie more than one slide
    apart: ``last_before`` and ``first_after`` are the windows on either side and
    ``missing_windows`` the number of whole slides between them.

    No task orders a sensor's whole history: gaps inside a UTC day come from a window
    partitioned by sensor and day, and gaps across midnight from one (first, last) row per
    sensor and day, ordered per sensor.
    """
    slide = slide_seconds * 1_000_000
    rows = stats.select("sensor_id", "reading_time", utc_date("reading_time").alias("_day"))
    in_day = Window.partitionBy("sensor_id", "_day").orderBy("reading_time")
    within = (rows.withColumn("last_before", F.lag("reading_time").over(in_day))
              .select("sensor_id", "last_before", F.col("reading_time").alias("first_after")))
    days = rows.groupBy("sensor_id", "_day").agg(F.min("reading_time").alias("_first"),
                                                   F.max("reading_time").alias("_last"))
    by_day = Window.partitionBy("sensor_id").orderBy("_day")
    across = (days.withColumn("last_before", F.lag("_last").over(by_day))
              .select("sensor_id", "last_before", F.col("_first").alias("first_after")))
    step = F.unix_micros("first_after") - F.unix_micros("last_before")
    return (within.unionByName(across)
            .where(F.col("last_before").isNotNull() & (step > F.lit(slide)))
            .select("sensor_id", "last_before", "first_after",
                    F.floor((step - 1) / F.lit(slide)).cast("long").alias("missing_windows")))


def hive_daily_summary(daily: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per hive and daily label: the number of sensors with a daily row, the smallest minimum,
    the largest maximum and the unweighted mean over sensors of each metric.

    A sensor counts toward every hive the inventory places it in.  The inventory side is
    reduced to distinct (sensor, hive) pairs before the join, and the join strategy is left
    to Spark's size checks.
    """
    placed = inventory.select("sensor_id", "hive").where(F.col("hive").isNotNull()).distinct()
    # Daily keys (sensor, date) are unique and the pairs are distinct, so a plain count
    # is the number of distinct sensors.
    aggs = [F.count(F.lit(1)).alias("sensors")]
    for m in METRICS:
        aggs += [F.min(f"min_{m}").alias(f"min_{m}"), F.max(f"max_{m}").alias(f"max_{m}"),
                 F.avg(f"avg_{m}").alias(f"avg_{m}")]
    return daily.join(placed, "sensor_id").groupBy("hive", "date").agg(*aggs)


def sensor_hive_deviation(daily: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per hive, daily label, sensor and metric: the daily mean and its distance from the hive's median.

    A sensor counts toward every hive the inventory places it in.  Means that are null, NaN or
    infinite take no part.  The median is exact: approximate quantiles give a narrow range around
    it, and only the values in that range are ordered, after a count of those below.
    """
    placed = inventory.select("sensor_id", "hive").where(F.col("hive").isNotNull()).distinct()
    means = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"avg_{m}").alias("value")) for m in METRICS])
    values = (daily.select("sensor_id", "date", F.inline(means))
              .where(~F.isnan("value") & (F.abs("value") < F.lit(float("inf")))).join(placed, "sensor_id"))
    group = ["hive", "date", "metric"]
    # The quantiles' error is at most a ten-thousandth of the ranks, far less than the range.
    ranges = values.groupBy(*group).agg(F.count(F.lit(1)).alias("sensors"),
                                        F.percentile_approx("value", [0.495, 0.505], 10_000).alias("_range"))
    # All values below the range count as one null, which comes first.
    counts = (values.join(ranges, group).where(F.col("value") <= F.col("_range")[1])
              .groupBy(*group, "sensors", F.when(F.col("value") >= F.col("_range")[0], F.col("value")).alias("_value"))
              .agg(F.count(F.lit(1)).alias("_n")))
    reached = F.sum("_n").over(Window.partitionBy(*group).orderBy(F.col("_value").asc_nulls_first()))
    low, high = (F.min(F.when(2 * F.col("_reached") >= F.col("sensors") + more, F.col("_value"))) for more in (0, 1))
    medians = (counts.withColumn("_reached", reached).groupBy(*group, "sensors").agg(low.alias("_low"), high.alias("_high"))
               .select(*group, "sensors", F.when(F.col("_low") == F.col("_high"), F.col("_low"))
                       .otherwise(F.col("_low") * 0.5 + F.col("_high") * 0.5).alias("hive_median")))
    return values.join(medians, group).select(
        "hive", "date", "sensor_id", "metric", "value", "sensors", "hive_median",
        (F.col("value") - F.col("hive_median")).alias("deviation"))


def silent_sensors(inventory: DataFrame, stats: DataFrame, day: date) -> DataFrame:
    """Inventory sensors with no window row on the UTC ``day``, with their number of inventory rows.

    The window side is reduced to distinct sensor ids of that day (partially aggregated
    before its shuffle), then anti-joined.
    """
    start = datetime.combine(day, time(0), tzinfo=timezone.utc)
    end = datetime.combine(date.fromordinal(day.toordinal() + 1), time(0), tzinfo=timezone.utc)
    active = (stats.where((F.col("reading_time") >= instant_lit(start))
                          & (F.col("reading_time") < instant_lit(end)))
              .select("sensor_id").distinct())
    return (inventory.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("locations"))
            .join(active, "sensor_id", "left_anti"))
