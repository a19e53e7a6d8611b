"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch holds signed changes: new documents, deleted ones, and revised counts as a
deletion with an insertion. Its sums are appended as rows that name the batch, and totals add
the rows of all batches. If a batch is committed again, after a crash or by a
second attempt, only one attempt counts, so repeating a commit changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.llm.columns import small_side
from hookline.llm.token_store import shared_encoder
from hookline.llm.wordhash import text_slices

GROUPS = ["source", "lang", "tokenizer"]
SUMS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens`` of every whole text; null is empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in text_slices(batches):
            ids = encoder.encode(batch.column("text").fill_null("").to_pylist())
            sizes = pa.array([len(x) // encoder.kind.itemsize for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sizes], ["doc_id", "source", "lang", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "source", "lang", "text")
            .mapInArrow(count, f"doc_id {kind}, source string, lang string, tokens long")
            .select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens"))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes for new documents."""
    return counts.withColumn("sign", F.lit(1))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes for deleted documents, given with the counts that they had."""
    return counts.withColumn("sign", F.lit(-1))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents whose counts, groups or tokenizer version changed."""
    return deleted(before).unionByName(inserted(after))


def commit_batch(changes: DataFrame, rollup: str, batch: str) -> None:
    """Add a batch of signed changes to the rollup in folder ``rollup``, once however often it runs."""
    sums = changes.groupBy(*GROUPS).agg(F.sum("sign").cast("long").alias("documents"),
                                        F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    (sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)})
     .coalesce(1).write.mode("append").parquet(rollup))


def token_totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Documents and tokens of each group; null sources and languages are groups of their own.

    Groups whose documents are all gone are left out.
    """
    rows = spark.read.schema(f"{SUMS}, batch string, attempt string").parquet(rollup)
    counted = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (rows.join(small_side(counted), ["batch", "attempt"]).groupBy(*GROUPS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter("documents != 0 or tokens != 0"))
