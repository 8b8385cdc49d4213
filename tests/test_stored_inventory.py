"""Replacing the stored inventory, and searches answered from the written search table."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hivewatch.operators.inventory import inventory_to_metadata
from hivewatch.plans import catalog, jobs
from hivewatch.sources.tables import read_sensor_inventory, write_sensor_inventory, write_table
from tests.builders import inventory_lines
from tests.rows import assert_same_rows

LINE = "v1,{},2020-01-01,2020-02-01,ok,2030-01-01,humidity,1,North,4,10.0,20.0"


def _rows(spark, *ids):
    return inventory_to_metadata(inventory_lines(spark, [(n, 1, LINE.format(i)) for n, i in enumerate(ids, 1)]))


def test_failed_write_leaves_the_old_inventory(spark, scratch):
    jobs.metadata_upsert(spark, scratch, _rows(spark, "a", "b"))
    broken = read_sensor_inventory(spark, scratch).withColumn(
        "vendor_id", F.when(F.col("sensor_id") == "b", F.raise_error(F.lit("lost"))).otherwise(F.col("vendor_id")))
    with pytest.raises(PySparkException):
        write_sensor_inventory(broken, scratch)
    assert {r.sensor_id for r in read_sensor_inventory(spark, scratch).collect()} == {"a", "b"}
    merged = jobs.metadata_upsert(spark, scratch, _rows(spark, "c"))
    assert {r.sensor_id for r in merged.collect()} == {"a", "b", "c"}


def test_inventory_of_another_layout_is_refused(spark, scratch):
    write_table(_rows(spark, "a"), scratch)
    with pytest.raises(ValueError):
        jobs.metadata_upsert(spark, scratch, _rows(spark, "b"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_saved_searches_equal_single_searches(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    hits = [tuple(r) for r in catalog.saved_searches(spark, folder).collect()]
    keys = ("sensor_id", "sensor_type", "hive", "wing", "floor", "geolocation")
    text = catalog.search_text(spark, folder).select(*keys, F.lit(None).cast("double"))
    near = catalog.search_geo_radius(spark, folder).select(*keys, "distance_km")
    retiring = catalog.search_date_range(spark, folder).where("hive = '4'").select(*keys, F.lit(None).cast("double"))
    for name, single in (("service", text), ("near_hive_4", near), ("hive_4_retiring", retiring)):
        assert_same_rows([h[1:] for h in hits if h[0] == name], [tuple(r) for r in single.collect()])
