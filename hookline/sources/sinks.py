"""Durable outputs: CSV corpora, feature tables, split stores, reports.

Writers take an explicit folder and never delete anything; callers get fresh
folders from ``hookline.session.fresh_dir``.  Readers validate what they load.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLITS = ("train", "val", "test")
NULL_MARKER = "\\N"


def write_url_corpus(corpus: DataFrame, folder: str) -> dict[str, str]:
    """Write the labelled corpus as CSV with a header, whole and one folder per label.

    Quoting escapes commas, quotes and newlines inside URLs, and NULL is
    written as ``\\N`` so an empty URL and a missing one stay distinct; the
    round trip reads back the same values.
    """
    opts = {"header": "true", "quoteAll": "true", "escape": '"', "lineSep": "\n", "nullValue": NULL_MARKER}
    whole, by_label = f"{folder}/whole", f"{folder}/by_label"
    corpus.write.mode("errorifexists").options(**opts).csv(whole)
    corpus.write.mode("errorifexists").partitionBy("label").options(**opts).csv(by_label)
    return {"whole": whole, "by_label": by_label}


def read_url_corpus(spark: SparkSession, path: str, schema: str = "row_id bigint, url string, label int") -> DataFrame:
    return (spark.read.schema(schema)
            .options(header="true", escape='"', multiLine="true", nullValue=NULL_MARKER).csv(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_split_store(df: DataFrame, path: str, split_col: str = "split") -> str:
    """Write rows partitioned by split, so loading one split reads one folder."""
    return write_table(df, path, [split_col])


def load_split_store(spark: SparkSession, path: str, splits: tuple = SPLITS, split_col: str = "split") -> DataFrame:
    """Load a split store; fails when any expected split is missing."""
    df = spark.read.parquet(path)
    present = {r[0] for r in df.select(split_col).distinct().collect()}
    missing = [s for s in splits if s not in present]
    if missing:
        raise FileNotFoundError(f"split store at {path} lacks split(s): {', '.join(missing)}")
    return df


def write_json_rows(df: DataFrame, path: str) -> str:
    """A small report as JSON lines (one record per row)."""
    df.coalesce(1).write.mode("errorifexists").json(path)
    return path


def write_keyed_json(spark: SparkSession, rows: list[dict], key: str, path: str) -> str:
    """A small report as one JSON object keyed by ``key`` (e.g. per feature)."""
    doc = {r[key]: {k: v for k, v in r.items() if k != key} for r in rows}
    spark.createDataFrame([(json.dumps(doc, sort_keys=True),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(path)
    return path


def write_text_reports(df: DataFrame, path: str, key: str, body: str) -> str:
    """One text report per key value (``partitionBy``), body from a string column."""
    df.select(key, F.col(body).alias("value")).write.mode("errorifexists").partitionBy(key).text(path)
    return path
