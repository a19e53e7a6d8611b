"""Grid-search shortcuts are exact: a boosted prefix equals a shorter fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from hookline.operators.models import ROWS_PER_PARTITION, sized_partitions


def test_large_training_sets_are_spread_over_tasks(spark):
    n = 3 * ROWS_PER_PARTITION
    rows = spark.range(0, n, 1, 1).selectExpr("id as row_id", "id % 7 as x", "id % 2 as label")
    spread = sized_partitions(rows, n)
    sizes = spread.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(sizes) == 3 and sum(sizes) == n and max(sizes) < 1.1 * ROWS_PER_PARTITION
    assert spread.collect() == sized_partitions(rows.orderBy("x"), n).collect()
    assert sized_partitions(rows.repartition(4).limit(100), 100).rdd.getNumPartitions() == 1
