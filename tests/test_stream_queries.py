"""Streaming queries over a tables folder, checked by their laws against batch results."""

import os
from datetime import timedelta

from hivewatch.operators import readings as R
from hivewatch.plans import catalog
from hivewatch.sources.tables import TableSet
from tests.rows import assert_same_rows


def test_stream_dedup_laws(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    out = catalog.stream_dedup_readings(spark, folder).collect()
    lines = TableSet(spark, folder).reading_lines().collect()
    first = {}
    for r in sorted(lines, key=lambda r: r.offset):
        first.setdefault(r.line, r)
    kept = {r.offset for r in out}
    assert len(kept) == len(out)
    assert {r.offset for r in first.values()} <= kept
    by_offset = {r.offset: r for r in lines}
    for off in kept:
        row = by_offset[off]
        f = first[row.line]
        assert off == f.offset or row.arrived_at - f.arrived_at > timedelta(minutes=30)


def _open_windows(readings_rows, lateness=timedelta(minutes=2)):
    front, open_keys = None, set()
    for r in sorted(readings_rows, key=lambda r: r.offset):
        if front is not None and r.event_time < front - lateness:
            minute = r.event_time.replace(second=0, microsecond=0)
            open_keys |= {(r.sensor_id, minute + timedelta(minutes=k)) for k in range(1, 11)}
        front = r.event_time if front is None else max(front, r.event_time)
    return open_keys, front


def _by_key(df):
    return {(r.sensor_id, r.reading_time): r for r in df.collect()}


def test_window_stats_stream_equals_batch_merge_outside_open_windows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    streamed = _by_key(catalog.window_stats_stream(spark, folder))
    batch = _by_key(catalog.window_stats_backfill(spark, folder))
    readings = R.parse_readings(TableSet(spark, folder).reading_lines())
    open_keys, front = _open_windows(readings.collect())
    checked = [k for k in batch if k not in open_keys and k[1] <= front - timedelta(minutes=2)]
    assert len(checked) > len(batch) // 2
    assert_same_rows([tuple(streamed[k]) for k in checked], [tuple(batch[k]) for k in checked])
