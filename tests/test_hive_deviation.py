import random
from statistics import median

from hivewatch.operators.quality import sensor_hive_deviation
from hivewatch.schemas import METRICS


def test_hive_medians_are_exact_without_holding_a_hive_in_memory(spark):
    draw = random.Random(3)
    sizes = {"a": 1, "b": 2, "c": 7, "d": 1500, "e": 2001}
    rows = [(f"{hive}{i}", hive, draw.choice([draw.gauss(20, 5), 20.0, 21.0])) for hive, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "sensor_id string, hive string, value double")
    daily = table.selectExpr("sensor_id", "'2024-01-01' AS date", *[f"value AS avg_{m}" for m in METRICS])
    found = sensor_hive_deviation(daily, table)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "median(" not in plan and "percentile(" not in plan
    expected = {hive: (n, median(v for _, h, v in rows if h == hive)) for hive, n in sizes.items()}
    medians = {(r.hive, r.sensors, r.hive_median) for r in found.select("hive", "sensors", "hive_median").distinct().collect()}
    assert {(h, n) for h, n, _ in medians} == {(h, n) for h, (n, _) in expected.items()} and len(medians) == len(sizes)
    assert all(abs(m - expected[h][1]) < 1e-12 for h, _, m in medians)
    assert found.count() == len(rows) * len(METRICS)
