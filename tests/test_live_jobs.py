"""The jobs that follow the feed give the same tables for any micro-batches, restarts and repeated batches."""

import os
import random
from datetime import datetime, timedelta

import pytest
from hivewatch.plans import jobs
from hivewatch.sources.tables import scan_daily_rollup, write_daily_rollup, write_window_stats
from tests.builders import daily_rows, feed, measures, window_rows


def _two_nights(seed=5):
    """Invented feed around two midnights, with a silent day between, bad lines and late event times."""
    draw, rows = random.Random(seed), []
    for start, lines in ((datetime(2026, 3, 2, 23, 40), 300), (datetime(2026, 3, 4, 23, 50), 200)):
        t = start
        for _ in range(lines):
            t += timedelta(seconds=draw.randrange(1, 12))
            event = t - timedelta(seconds=draw.choice([0, 0, 7, 900]))
            value = draw.choice(["oops", *range(-5, 30)])
            metric = draw.choice(["temperature", "humidity", "movement", "pressure"])
            rows.append((100 + len(rows), t, f"s{draw.randrange(4)},{draw.choice(['true', 'x'])},{metric},{value},{event:%Y-%m-%d %H:%M:%S}"))
    return rows


def _forget_last_commit(checkpoint):
    """Makes the next start repeat the last micro-batch, as after a failure just before its commit."""
    commits = f"{checkpoint}/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def test_repair_rolls_up_only_the_days_of_late_readings(spark, scratch):
    lines = [f"a,true,humidity,{i},2026-03-0{d} 10:00:0{i}" for d, i in ((2, 1), (3, 2), (2, 3))]
    windows = window_rows(spark, [("b", None, datetime(2026, 3, day, 12), *measures(min_movement=float(day))) for day in (2, 3)])
    daily = daily_rows(spark, [("b", datetime(2026, 3, day), None, *measures(min_movement=0.0)) for day in (3, 4)])
    write_window_stats(windows, f"{scratch}/windows", "overwrite")
    write_daily_rollup(daily, f"{scratch}/daily", "overwrite")
    repair = lambda given: jobs.daily_rollup_repair(spark, feed(spark, given), f"{scratch}/windows", f"{scratch}/daily")
    assert repair(lines[:2]) == []
    for _ in range(2):
        assert repair(lines) == [datetime(2026, 3, 2).date()]
        found = {(r.sensor_id, r.date.day): (r.min_movement, r.min_humidity) for r in scan_daily_rollup(spark, f"{scratch}/daily").collect()}
        assert found == {("b", 3): (2.0, None), ("b", 4): (0.0, None), ("a", 3): (None, 1.0)}
