"""Written steps of a job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hookline.session import SHUFFLE_CLEANUP, Steps, staged


def shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {name for top in folders for _, _, names in os.walk(top) for name in names if name.startswith("shuffle_")}


def test_a_written_step_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    kept = spark.conf.get(SHUFFLE_CLEANUP, "false")
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count()
    assert {r["rest"]: r["count"] for r in staged(rows, "counts").collect()} == {i: len(range(i, 1000, 7)) for i in range(7)}
    assert not shuffle_files(spark) - before
    assert rows.count() == 7  # the step itself can run again
    with pytest.raises(Exception):
        staged(spark.range(3).select(F.raise_error(F.lit("broken for the test"))), "broken")
    assert spark.conf.get(SHUFFLE_CLEANUP, "false") == kept


def test_only_steps_of_the_same_job_are_removed(spark):
    steps, other = Steps(), staged(spark.range(3), "other")
    first, second = steps.staged(spark.range(5), "first"), steps.staged(spark.range(7), "second")
    folders = [table.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0] for table in (first, second, other)]
    steps.remove(spark, "first", "other")
    assert [os.path.exists(f) for f in folders] == [False, True, True]
    assert second.count() == 7
    steps.remove(spark)
    assert [os.path.exists(f) for f in folders] == [False, False, True]
