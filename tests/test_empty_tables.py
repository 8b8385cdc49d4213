"""Every query runs over empty tables and returns nothing (or a zero count)."""

import inspect

import pytest

from hivewatch.plans import catalog
from hivewatch.schemas import TABLE_SCHEMAS

QUERIES = sorted(name for name, fn in vars(catalog).items()
                 if inspect.isfunction(fn) and not name.startswith("_")
                 and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"])


@pytest.fixture(scope="module")
def empty_folder(spark):
    from hivewatch.session import work_dir
    folder = work_dir(spark, "empty-tables")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_catalog_is_complete():
    assert len(QUERIES) >= 60


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_folder, name):
    rows = getattr(catalog, name)(spark, empty_folder).collect()
    if name == "rollup_input_count":
        assert [tuple(r) for r in rows] == [(0,)]
    else:
        assert rows == []
