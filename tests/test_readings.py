import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hivewatch.operators import readings as R
from hivewatch.plans import jobs
from hivewatch.sources.tables import read_stored
from tests.builders import feed, inventory_lines

# Invented feed lines around midnight: three layouts, an unknown metric, a bad value, a short line.
MIDNIGHT_LINES = [
    "s1,true,temperature,10,3,55.5,2016-09-06 23:55:10",
    "s1,false,temperature,20,9,12.25,2016-09-06 23:55:40",
    "s1,true,temperature,60,1,70,2016-09-06 23:58:00",
    "s1,true,humidity,40.5,2016-09-06 23:55:10",
    "s2,true,movement,7,88.1,2016-09-06 23:55:10",
    "s2,true,Temperature,99,2016-09-06 23:55:10",
    "s2,true,humidity,oops,2016-09-06 23:55:10",
    "s3,true",
]


def test_parse_and_reject_every_line_once(spark):
    lines = feed(spark, MIDNIGHT_LINES)
    parsed = R.parse_readings(lines).orderBy("offset").collect()
    rejects = {r.offset: r.reason for r in R.reading_line_rejects(lines).collect()}
    assert [r.offset for r in parsed] == [1, 2, 3, 4, 5, 6]
    assert rejects == {7: "bad_value", 8: "too_few_fields"}
    assert parsed[1].is_active is False and parsed[0].value == 10.0
    assert parsed[5].metric == "Temperature"
    assert R.filter_metric(R.parse_readings(lines)).count() == 5


def test_reject_reasons_in_order(spark):
    # Invented malformed lines, one per check, plus edge cases of the value and time fields.
    cases = {
        "": "too_few_fields",
        "a,b,c,d": "too_few_fields",
        ",true,humidity,5,2026-03-02 10:00:00": "empty_id",
        "s,true,humidity,NaN,2026-03-02 10:00:00": "bad_value",
        "s,true,humidity,Infinity,2026-03-02 10:00:00": "bad_value",
        "s,true,humidity,1e400,2026-03-02 10:00:00": "bad_value",
        "s,true,humidity,,2026-03-02 10:00:00": "bad_value",
        "s,true,humidity,-,2026-03-02 10:00:00": "bad_value",
        "s,true,humidity,12,5,2026-03-02 10:00:00": None,
        "s,true,humidity,5,2026-03-02 10:00:00\r": "bad_time",
        "s,true,humidity,5,2026-03-02T10:00:00Z": "bad_time",
        "s,true,humidity,5,2026-02-30 10:00:00": "bad_time",
        "s,true,humidity,5,2026-03-02 24:00:00": "bad_time",
        "s,TRUE,humidity,-3e2,2026-03-02 10:00:00": None,
        "s,1,humidity,.5,1970-01-01 00:00:05": None,
    }
    lines = feed(spark, list(cases))
    got = {r.line: r.reason for r in R.reading_line_rejects(lines).collect()}
    ok = {r.offset: r for r in R.parse_readings(lines).collect()}
    for i, (line, reason) in enumerate(cases.items(), start=1):
        assert got.get(line) == reason, line
        assert (i in ok) == (reason is None), line
    by_line = {cases_line: ok[i] for i, cases_line in enumerate(cases, start=1) if i in ok}
    assert by_line["s,TRUE,humidity,-3e2,2026-03-02 10:00:00"].is_active is True
    assert by_line["s,TRUE,humidity,-3e2,2026-03-02 10:00:00"].value == -300.0
    assert by_line["s,1,humidity,.5,1970-01-01 00:00:05"].is_active is None


def _cells(row, metric):
    return (row[f"min_{metric}"], row[f"max_{metric}"], row[f"avg_{metric}"])


def _shuffles_copies(df):
    """Whether rows are shuffled after they were copied into their windows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Exchange" in plan[:plan.index("explode(sequence")]


@pytest.mark.parametrize("slices", [1, 60, R.SLICES])
def test_late_minutes_put_only_open_slices_in_order(spark, monkeypatch, slices):
    # Invented feed: a few readings are late, most lines follow each other by seconds; offsets start below zero.
    start = datetime(2026, 3, 2, 12, 0)
    lines = [(50 * i - 9_000, start, f"s{i % 4},true,{('humidity', 'battery')[i % 9 == 0]},1,"
              f"{start + timedelta(seconds=5 * i - (i % 10 == 0) * (100 + i))}") for i in range(600)]
    readings = R.parse_readings(feed(spark, lines))
    ordered, late_rows = [], R._late_rows
    monkeypatch.setattr(R, "SLICES", slices)
    monkeypatch.setattr(R, "_late_rows", lambda rows, lateness: ordered.append(rows.count()) or late_rows(rows, lateness))
    got = {tuple(r) for r in R._late_minutes(readings, 120).collect()}
    expected, front = set(), start
    for r in readings.sort("offset").collect():
        if r.event_time < front - timedelta(minutes=2) and r.metric == "humidity":
            expected.add((r.sensor_id, r.event_time.replace(second=0)))
        front = max(front, r.event_time)
    assert got == expected and expected
    assert ordered == [600] if slices == 1 else ordered[0] < 300


def test_reading_dedup_keeps_first_arrival(spark):
    lines = feed(spark, ["a", "b", "a", "", "a\r", ""])
    got = {r.line: (r.offset, r.copies) for r in R.reading_dedup(lines).collect()}
    assert got == {"a": (1, 2), "b": (2, 1), "": (4, 2), "a\r": (5, 1)}


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_late_readings_match_brute_force(spark, coalesce):
    rng = random.Random(7)
    base = datetime(2026, 3, 2, 12, 0, 0)
    lines, t = [], base
    for _ in range(400):
        t += timedelta(seconds=rng.randint(0, 20))
        event = t - timedelta(seconds=rng.choice([0, 0, 0, 30, 200, 3000]))
        lines.append(f"s{rng.randint(1, 5)},true,humidity,1,{event:%Y-%m-%d %H:%M:%S}")
    rng.shuffle(lines)
    # Most offsets lie far apart, the others close together.
    offsets = sorted(rng.sample(range(1000), 250) + rng.sample(range(10 ** 6, 10 ** 9), 150))
    readings = R.parse_readings(feed(spark, [(n, base, line) for n, line in zip(offsets, lines)]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = {r.offset: (r.front, r.lag_seconds) for r in R.late_readings(readings).collect()}
        sizes = [r["count"] for r in R._fronts_by_range(readings).groupBy("block").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 400 and max(sizes) < 2 * 400 / len(sizes) and (coalesce == "true" or len(sizes) > 4)
    rows = sorted(readings.select("offset", "event_time").collect())
    expected, front = {}, None
    for r in rows:
        if front is not None and r.event_time < front - timedelta(minutes=2):
            expected[r.offset] = (front, (front - r.event_time).total_seconds())
        front = r.event_time if front is None else max(front, r.event_time)
    assert got == expected and expected


def test_reject_rates_and_counts(spark):
    lines = feed(spark, MIDNIGHT_LINES + [""])
    rates = {r.sender: (r.lines, r.rejected) for r in R.reject_rates(lines).collect()}
    assert rates == {"s1": (4, 0), "s2": (3, 1), "s3": (1, 1), "": (1, 1)}
    counts = R.reading_counts_per_sensor(R.parse_readings(lines)).collect()
    assert math.isclose(sum(r.share for r in counts), 1.0)
    assert {(r.sensor_id, r.metric): r.readings for r in counts}[("s1", "temperature")] == 3


def test_approx_quantiles_within_rank_bound(spark, data_root):
    from hivewatch.sources.tables import TableSet
    readings = R.filter_metric(R.parse_readings(TableSet(spark, f"{data_root}/sf0.01").reading_lines()))
    approx = {(r.sensor_id, r.metric): r for r in R.approx_reading_quantiles(readings).collect()}
    values = {}
    for r in readings.select("sensor_id", "metric", "value").collect():
        values.setdefault((r.sensor_id, r.metric), []).append(r.value)
    assert set(values) == set(approx)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert approx[key].readings == n
        for q, got in ((0.5, approx[key].p50), (0.95, approx[key].p95)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, (key, got)
            slack = math.ceil(0.01 * n)
            assert min(abs(rk - q * n) for rk in ranks) <= slack + 1e-9, (key, q)


def test_approx_distinct_sensors_within_five_percent(spark, data_root):
    from hivewatch.sources.tables import TableSet
    readings = R.filter_metric(R.parse_readings(TableSet(spark, f"{data_root}/sf0.1").reading_lines()))
    approx = R.approx_daily_distinct_sensors(readings)
    exact = (readings.groupBy(F.to_date("event_time").alias("day"), "metric")
             .agg(F.countDistinct("sensor_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    rows = approx.join(exact, ["day", "metric"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r.readings == r.n
        assert abs(r.sensors_estimate - r.exact) <= 0.05 * r.exact


def test_feed_text_files_parse(spark, tmp_path):
    from hivewatch.sources.files import read_feed_files
    # Invented feed text file: two valid readings, one malformed line.
    (tmp_path / "feed.txt").write_text("s1,true,humidity,40.5,2026-03-02 10:00:00\n"
                                       "s1,true,humidity,oops,2026-03-02 10:00:01\n"
                                       "s2,false,movement,7,2026-03-02 10:00:02\n")
    lines = read_feed_files(spark, str(tmp_path))
    offsets = [r.offset for r in lines.orderBy("offset").collect()]
    assert len(set(offsets)) == 3
    parsed = R.parse_readings(lines).collect()
    assert sorted(r.sensor_id for r in parsed) == ["s1", "s2"]
    assert [r.reason for r in R.reading_line_rejects(lines).collect()] == ["bad_value"]


def test_twelve_hour_clock_takes_the_time_nearer_to_arrival(spark):
    day = datetime(2026, 3, 2)
    # Written hour, hour of arrival, hour meant.  Invented; 18 o'clock is equally far from noon and midnight.
    cases = [(12, 1, 0), (12, 11, 12), (1, 2, 1), (1, 12, 13), (11, 23, 23), (12, 6, 0), (11, 0, 11), (0, 14, 0), (15, 1, 15)]
    rows = [(i, day + timedelta(hours=came), f"a,true,humidity,1,2026-03-02 {hour:02}:00:00") for i, (hour, came, _) in enumerate(cases)]
    found = R.twelve_hour_readings(feed(spark, [*rows, (99, day, "too,short")])).orderBy("offset").collect()
    assert [r.event_time.hour for r in found] == [hour for *_, hour in cases]
    assert all(r.event_time.date() == day.date() for r in found)


def test_readings_count_where_the_sensor_stood(spark):
    # The second load was made after the third, which replaces it from the start.
    stays = spark.createDataFrame([("a", 1, datetime(2026, 3, 1), "h1"), ("a", 2, datetime(2026, 3, 5), "h2"), ("a", 3, datetime(2026, 3, 4), "h3"),
                                   ("b", 1, datetime(2026, 3, 1), "")], "sensor_id string, from_load int, valid_from timestamp, hive string")
    stays = stays.withColumns({"wing": F.lit("w"), "floor": F.lit("1")})
    lines = [f"{s},true,humidity,1,2026-03-0{d} 00:00:00" for s, d in (("a", 1), ("a", 3), ("a", 4), ("a", 6), ("b", 2), ("c", 2))]
    lines.append("a,true,humidity,1,2026-02-28 23:59:59")
    placed = R.place_readings(R.parse_readings(feed(spark, lines)), stays).orderBy("offset").collect()
    assert [r.hive for r in placed] == ["h1", "h1", "h3", "h3", "", None, None]


def test_floors_weigh_every_reading_the_same(spark, scratch):
    lines = feed(spark, [f"{s},true,temperature,{v},2026-03-02 10:00:00" for s, v in (("a", 1), ("a", 3), ("b", 8), ("unknown", 99))])
    inventory = inventory_lines(spark, [(i, 1, f"v,{s},,,,,temperature,2,{wing},7,1,1") for i, (s, wing) in enumerate([("a", "N"), ("b", "S")])])
    assert jobs.floor_windows_job(spark, lines, inventory, f"{scratch}/floors") == 1
    rows = read_stored(spark, f"{scratch}/floors").collect()
    assert len(rows) == 10 and {(r.hive, r.floor, r.sensors, r.min_temperature, r.max_temperature, r.avg_temperature, r.avg_humidity)
                                for r in rows} == {("7", "2", 2, 1.0, 8.0, 4.0, None)}
