"""Shuffle files are deleted once nothing needs them."""

from __future__ import annotations

import gc
import time

from conftest import shuffle_files

from quarry.session import unused_shuffles_deleted


def test_unused_shuffles_are_deleted_while_a_job_runs(spark):
    before = shuffle_files(spark)
    spark.range(1_000).repartition(3, "id").write.format("noop").mode("overwrite").save()
    left = shuffle_files(spark) - before
    assert left
    gc.collect()
    with unused_shuffles_deleted(spark, seconds=0.5):
        end = time.time() + 30
        while left & shuffle_files(spark) and time.time() < end:
            time.sleep(0.5)
    assert not left & shuffle_files(spark)
