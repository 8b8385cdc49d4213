import gc
import os
import time

from hivewatch.session import checkpoint_root


def _checkpoint_files(spark):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(len(files) for folder, _, files in os.walk(root) if "rdd-" in folder)


def test_checkpoint_copies_go_with_their_frames(spark):
    checkpoint_root(spark)
    before = _checkpoint_files(spark)
    frames = [spark.range(100).checkpoint() for _ in range(5)]
    assert _checkpoint_files(spark) > before and frames[0].count() == 100
    held = _checkpoint_files(spark)
    frames.clear()
    for _ in range(60):
        gc.collect()
        spark._jvm.System.gc()
        if _checkpoint_files(spark) < held:
            return
        time.sleep(0.5)
    raise AssertionError("the copies are still there")
