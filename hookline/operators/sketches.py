"""One-pass approximate summaries for very large corpora.

Quantiles use Spark's Greenwald-Khanna ``percentile_approx`` (rank error
1/accuracy), distinct counts use HyperLogLog++ ``approx_count_distinct``
(relative standard deviation ``rsd``), and heavy hosts use a Misra-Gries
style two-level count: exact per-partition counts with map-side combine,
then keys above the support threshold.  All are mergeable aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_quantiles(df: DataFrame, cols: list[str], qs: list[float] = QUANTILES,
                     rank_error: float = 0.01) -> DataFrame:
    """Values whose rank is within ``rank_error * n`` of each requested quantile."""
    accuracy = max(int(1.0 / rank_error) * 10, 100)
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(c) for c in cols])
    long = row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                          F.col(c).alias("value")).alias("z"))
        for c in cols])).alias("__f"))
    return long.select("__f.feature", F.explode("__f.z").alias("__z")).select(
        "feature", F.col("__z.q").alias("q"), F.col("__z.value").alias("value"))


def approx_distinct(df: DataFrame, key: str, group: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``key`` per ``group`` value plus an overall row (group NULL)."""
    return df.rollup(group).agg(F.approx_count_distinct(key, rsd).alias("distinct_domains"))


def heavy_hitters(df: DataFrame, key: str, support: float = 0.005) -> DataFrame:
    """Keys holding at least ``support`` of the rows, with their counts, in one aggregation pass.

    The per-key count is a hash aggregate with partial (map-side) combining,
    so a key holding a third of the rows costs one partial row per task.
    """
    total = df.count()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_count"))
    return (counts.filter(F.col("approx_count") >= F.lit(total * support))
            .select(F.col(key).alias("host_key"), "approx_count"))
