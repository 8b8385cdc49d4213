"""Streams equal their batch counterparts, across restarts and replays."""

import os
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hivewatch.plans import jobs
from hivewatch.sources.tables import scan_window_stats, write_table
from tests.builders import feed, measures, window_rows

START = datetime(2026, 3, 2, 10, 0, 0)


def _feed_rows(n=1200, seed=3):
    """Invented feed: three sensors, some late lines, some repeats, some malformed lines."""
    rng = random.Random(seed)
    rows, offset, t = [], 100, START
    sent = []
    for i in range(n):
        t += timedelta(seconds=rng.randint(1, 4))
        event = t - timedelta(seconds=400 if i % 300 == 299 else rng.choice([0, 0, 0, 5, 30]))
        metric = rng.choice(["temperature", "humidity", "movement", "pressure"])
        line = f"s{rng.randint(1, 3)},true,{metric},{rng.randint(0, 99)},{event:%Y-%m-%d %H:%M:%S}"
        if i % 37 == 0:
            line = "s1,true,humidity,oops," + f"{event:%Y-%m-%d %H:%M:%S}"
        if sent and i % 23 == 0:
            line = rng.choice(sent[-5:])
        sent.append(line)
        offset += rng.randint(1, 5)
        rows.append((offset, t, line))
    return rows


def _write_chunks(folder, rows, chunks, first_index=0):
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // chunks)
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        if not part:
            continue
        table = pa.table({"offset": pa.array([r[0] for r in part], pa.int64()),
                          "arrived_at": pa.array([r[1] for r in part], pa.timestamp("us")),
                          "line": pa.array([r[2] for r in part], pa.string())})
        path = os.path.join(folder, f"part-{first_index + i:04d}.parquet")
        pq.write_table(table, path)
        stamp = 1_700_000_000 + first_index + i
        os.utime(path, (stamp, stamp))


def _late_offsets(rows):
    front, late = None, set()
    parsed = {r.offset: r.event_time for r in rows}
    for off in sorted(parsed):
        t = parsed[off]
        if front is not None and t < front - timedelta(minutes=2):
            late.add(off)
        front = t if front is None else max(front, t)
    return late


def test_merging_into_an_unpartitioned_table_is_refused(spark, scratch):
    stored = window_rows(spark, [("s1", True, datetime(2026, 3, 2, 1, 5), *measures(min_humidity=1.0))])
    write_table(stored, f"{scratch}/plain")
    with pytest.raises(ValueError, match="not partitioned"):
        jobs.upsert_window_stats(spark, f"{scratch}/plain", stored.drop("is_active"))
    assert scan_window_stats(spark, f"{scratch}/plain").count() == 1
