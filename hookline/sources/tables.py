"""Reading the snapshot tables the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROJECT_TABLES = (
    "url_feed", "holdout_feed", "ranked_domains", "suffix_rules", "whois_records",
    "dns_records", "fetch_results", "scan_requests", "model_scores",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose rows carry per-row regex, entropy or HTML work.
ROW_HEAVY = ("url_feed", "fetch_results", "scan_requests", "holdout_feed")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table from a folder of snapshots.

    A row-heavy table that arrives in fewer splits than the cluster has
    cores (a small snapshot written as one row group) is spread round-robin
    so the per-row work uses every core; a large multi-file table is read as is.
    """
    df = spark.read.parquet(table_path(root, name))
    if name in ROW_HEAVY:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
