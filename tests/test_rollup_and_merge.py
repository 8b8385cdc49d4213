import contextlib
import io
import os
from datetime import datetime
from hivewatch.plans import jobs
from hivewatch.sources.tables import (
    scan_window_stats, write_daily_rollup, write_window_stats,
)
from tests.builders import daily_rows, measures, window_rows, write_rows
from tests.rows import assert_same_rows


def test_latest_non_null_write_wins(spark, scratch):
    key_time = datetime(2026, 3, 2, 10, 5)
    table = f"{scratch}/window_stats"
    writes = write_rows(spark, [
        (1, datetime(2026, 3, 2, 11), "s", key_time, *measures(min_temperature=1.0)),
        (2, datetime(2026, 3, 2, 12), "s", key_time, *measures(max_temperature=9.0)),
        (3, datetime(2026, 3, 2, 13), "s", key_time, *measures(min_temperature=2.0)),
        # Same write time and batch with different values: the greatest wins.
        (3, datetime(2026, 3, 2, 13), "s", key_time, *measures(avg_temperature=4.0)),
        (3, datetime(2026, 3, 2, 13), "s", key_time, *measures(avg_temperature=5.0)),
    ])
    assert jobs.upsert_window_stats(spark, table, writes, ordered=True) == 1
    row = scan_window_stats(spark, table).collect()
    assert len(row) == 1
    assert (row[0].min_temperature, row[0].max_temperature, row[0].avg_temperature) == (2.0, 9.0, 5.0)
    # The same writes again change nothing; an empty set writes nothing.
    jobs.upsert_window_stats(spark, table, writes, ordered=True)
    assert_same_rows([tuple(r) for r in scan_window_stats(spark, table).collect()], [tuple(row[0])])
    assert jobs.upsert_window_stats(spark, table, writes.limit(0), ordered=True) == 0


def test_upsert_keeps_stored_values_and_untouched_partitions(spark, scratch):
    table = f"{scratch}/window_stats"
    stored = window_rows(spark, [
        ("s", True, datetime(2026, 3, 2, 10, 5), *measures(min_humidity=1.0, max_humidity=2.0)),
        ("s", False, datetime(2026, 3, 2, 14, 5), *measures(min_humidity=7.0)),
    ])
    write_window_stats(stored, table, "overwrite")
    untouched = sorted(os.listdir(f"{table}/day=2026-03-02/hour=14"))
    writes = write_rows(spark, [(1, datetime(2026, 3, 3), "s", datetime(2026, 3, 2, 10, 5),
                                 *measures(max_humidity=3.0, avg_humidity=2.5)),
                                (1, datetime(2026, 3, 3), "n", datetime(2026, 3, 2, 10, 6),
                                 *measures(avg_movement=1.0))])
    jobs.upsert_window_stats(spark, table, writes, ordered=True)
    assert sorted(os.listdir(f"{table}/day=2026-03-02/hour=14")) == untouched
    got = {(r.sensor_id, r.reading_time.hour): r for r in scan_window_stats(spark, table).collect()}
    assert len(got) == 3
    s = got[("s", 10)]
    assert (s.is_active, s.min_humidity, s.max_humidity, s.avg_humidity) == (True, 1.0, 3.0, 2.5)
    assert got[("s", 14)].is_active is False and got[("n", 10)].is_active is None


def test_window_gaps(spark):
    from hivewatch.operators.quality import window_stats_gaps
    minutes = [0, 1, 2, 5, 6, 30]
    rows = [("s", None, datetime(2026, 3, 2, 10, m), *measures()) for m in minutes]
    rows += [("s", None, datetime(2026, 3, 2, 10, 30, 20), *measures()), ("t", None, datetime(2026, 3, 2), *measures())]
    got = sorted((r.last_before.minute, r.first_after.minute, r.missing_windows)
                 for r in window_stats_gaps(window_rows(spark, rows)).collect())
    assert got == [(2, 5, 2), (6, 30, 23)]


def test_scan_bounds_prune_to_the_hours_needed(spark, scratch):
    table = f"{scratch}/window_stats"
    times = [datetime(2026, 3, 2, h, m) for h in (0, 9, 10, 11, 23) for m in (0, 59)]
    times += [datetime(2026, 3, 3, 0, 0)]
    write_window_stats(window_rows(spark, [("s", None, t, *measures()) for t in times]), table, "overwrite")
    for lo, hi in [(datetime(2026, 3, 2, 9, 30), datetime(2026, 3, 2, 11, 0)),
                   (datetime(2026, 3, 2), datetime(2026, 3, 3)),
                   (datetime(2026, 3, 2, 10), datetime(2026, 3, 2, 11, 0, 1)),
                   (datetime(2026, 3, 2, 23, 59), None), (None, datetime(2026, 3, 2, 0, 1))]:
        got = sorted(r.reading_time for r in scan_window_stats(spark, table, lo, hi).collect())
        want = [t for t in sorted(times) if (lo is None or t >= lo) and (hi is None or t < hi)]
        assert got == want, (lo, hi)
    scan = scan_window_stats(spark, table, datetime(2026, 3, 2, 9, 30), datetime(2026, 3, 2, 11))
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        scan.explain()
    plan = buffer.getvalue()
    pruning = plan[plan.index("PartitionFilters"):].split("]")[0]
    assert "hour" in pruning and "day" in pruning


def test_hive_daily_summary_counts_moved_sensors_in_each_hive(spark):
    from hivewatch.operators.quality import hive_daily_summary
    from tests.builders import inventory
    day = datetime(2026, 3, 2)
    daily = daily_rows(spark, [("a", day, None, *measures(min_temperature=1.0, avg_temperature=2.0)),
                               ("b", day, None, *measures(min_temperature=3.0, avg_temperature=4.0)),
                               ("c", day, None, *measures(min_temperature=0.0))])
    meta = [(None, "a", None, None, None, None, "t", "1", "North", "1", "x"),
            (None, "a", None, None, None, None, "t", "2", "North", "2", "y"),
            (None, "b", None, None, None, None, "t", "1", "North", "1", "x"),
            (None, "b", None, None, None, None, "t", "5", "South", "1", "x")]
    got = {r.hive: r for r in hive_daily_summary(daily, inventory(spark, meta)).collect()}
    assert set(got) == {"1", "2"}
    assert (got["1"].sensors, got["1"].min_temperature, got["1"].avg_temperature) == (2, 1.0, 3.0)
    assert (got["2"].sensors, got["2"].avg_temperature) == (1, 2.0)


def test_window_gaps_across_midnight(spark):
    from hivewatch.operators.quality import window_stats_gaps
    times = [datetime(2026, 3, 1, 23, 58), datetime(2026, 3, 2, 0, 0), datetime(2026, 3, 2, 0, 1),
             datetime(2026, 3, 4, 0, 0), datetime(2026, 3, 4, 0, 1)]
    rows = [("s", None, t, *measures()) for t in times]
    got = sorted((r.last_before, r.first_after, r.missing_windows)
                 for r in window_stats_gaps(window_rows(spark, rows)).collect())
    assert got == [(times[0], times[1], 1), (times[2], times[3], 2878)]


def test_upsert_reads_only_exact_touched_partitions(spark, scratch):
    table = f"{scratch}/window_stats"
    stored = window_rows(spark, [
        ("s", None, datetime(2026, 3, 2, 10, 5), *measures(min_humidity=1.0)),
        ("s", None, datetime(2026, 3, 2, 11, 5), *measures(min_humidity=2.0)),
        ("s", None, datetime(2026, 3, 3, 10, 5), *measures(min_humidity=3.0)),
    ])
    write_window_stats(stored, table, "overwrite")
    # Touches (2 March, 10h) which exists and (3 March, 11h) which does not; the glob over
    # days x hours also matches (2 March, 11h) and (3 March, 10h), which must stay as they are.
    kept = {h: sorted(os.listdir(f"{table}/day={d}/hour={h}"))
            for d, h in (("2026-03-02", 11), ("2026-03-03", 10))}
    writes = write_rows(spark, [
        (1, datetime(2026, 3, 4), "s", datetime(2026, 3, 2, 10, 5), *measures(max_humidity=9.0)),
        (1, datetime(2026, 3, 4), "s", datetime(2026, 3, 3, 11, 5), *measures(max_humidity=8.0)),
    ])
    assert jobs.upsert_window_stats(spark, table, writes, ordered=True) == 2
    assert sorted(os.listdir(f"{table}/day=2026-03-02/hour=11")) == kept[11]
    assert sorted(os.listdir(f"{table}/day=2026-03-03/hour=10")) == kept[10]
    got = sorted((r.reading_time, r.min_humidity, r.max_humidity) for r in scan_window_stats(spark, table).collect())
    assert got == [(datetime(2026, 3, 2, 10, 5), 1.0, 9.0), (datetime(2026, 3, 2, 11, 5), 2.0, None),
                   (datetime(2026, 3, 3, 10, 5), 3.0, None), (datetime(2026, 3, 3, 11, 5), None, 8.0)]


def test_old_windows_go_only_if_the_daily_table_has_them(spark, scratch):
    nan = float("nan")
    day = lambda d, hour=0: datetime(2026, 3, d, hour)
    windows = window_rows(spark, [
        ("done", None, day(1), *measures(min_humidity=1.0)), ("done", None, day(1, 23), *measures(max_movement=nan)),
        ("partly", None, day(1), *measures(min_humidity=1.0)), ("partly", None, day(1, 5), *measures(max_movement=2.0)),
        ("bare", None, day(1, 3), *measures()), ("missing", None, day(1), *measures(min_humidity=1.0)),
        ("done", None, day(2), *measures(min_humidity=1.0))])
    daily = daily_rows(spark, [("done", day(2), None, *measures(min_humidity=nan, max_movement=0.0)), ("bare", day(2), None, *measures()),
                               ("done", day(3), None, *measures(min_humidity=1.0)), ("partly", day(2), None, *measures(min_humidity=1.0))])
    write_window_stats(windows, f"{scratch}/windows", "overwrite")
    write_daily_rollup(daily, f"{scratch}/daily", "overwrite")
    kept = [("partly", day(1)), ("partly", day(1, 5)), ("missing", day(1)), ("done", day(2))]
    source = f"{scratch}/windows"
    for keep_days, target, left in ((4, "all", 7), (3, "some", 4), (3, "again", 4), (2, "more", 3)):
        jobs.expire_window_stats(spark, source, f"{scratch}/daily", f"{scratch}/{target}", day(5, 10), keep_days)
        source = f"{scratch}/{target}"
        found = {(r.sensor_id, r.reading_time) for r in scan_window_stats(spark, source).collect()}
        assert len(found) == left and (left == 7 or found <= set(kept))
