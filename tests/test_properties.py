"""Laws that hold for any input: ordering of measures, independence from partitioning, monotone search."""

import os
import random
from datetime import datetime, timedelta
from hivewatch.operators import search as S
from hivewatch.sources.tables import TableSet


def _random_feed(seed, n=800):
    rng = random.Random(seed)
    t = datetime(2026, 3, 2, 23, 40)
    lines = []
    for _ in range(n):
        t += timedelta(seconds=rng.randint(0, 9))
        metric = rng.choice(["temperature", "humidity", "movement"])
        value = rng.choice([rng.uniform(-50, 150), rng.randint(0, 100), 0.0])
        lines.append(f"s{rng.randint(1, 6)},true,{metric},{value},{t:%Y-%m-%d %H:%M:%S}")
    return lines


def test_larger_radius_never_loses_a_row(spark, data_root):
    inventory = TableSet(spark, os.path.join(data_root, "sf0.01")).sensor_inventory()
    previous = set()
    for km in (0.5, 100, 500, 2000, 10000, 25000):
        hits = {(r.sensor_id, r.sensor_type, r.hive, r.wing, r.floor, r.geolocation)
                for r in S.search_geo_radius(inventory, 37.238754, -76.509674, km).collect()}
        assert previous <= hits
        previous = hits
    located = S.search_table(inventory).where("lat IS NOT NULL").count()
    assert len(previous) == located
