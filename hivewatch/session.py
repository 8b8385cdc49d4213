"""Session settings and the shared scratch folder used for lineage cuts and job output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: UTC session time, AQE with skew handling, Arrow, and a
# RocksDB state store so streaming state (one aggregate per sensor and open window) spills
# to local disk instead of living on the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Checkpoint copies go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "hivewatch",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    ``checkpoint_dir`` is applied only when the cluster does not already name
    one in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_root(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    checkpoint_root(spark)
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    return root or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; activates it for ``checkpoint()``.

    Raises when no folder is configured: on a cluster this must be a shared
    file system, never a machine-local temporary folder.
    """
    root = _configured_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for lineage cuts")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/hivewatch/{name}-{uuid.uuid4().hex[:12]}"


def by_column(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt over ``spark.sql.shuffle.partitions`` by one column.

    The number is given so that adaptive execution doesn't join partitions that are small now, but
    grow in the next step.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)
