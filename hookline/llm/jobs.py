"""Runnable corpus jobs: each takes a session and a snapshot folder and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hookline.llm import (chat_trees, decontamination, line_labels, mixing, ngram_join, personal_data, quality,
                          ranked_search, suffix_model, token_rollup, token_store, warc, word_runs)
from hookline.session import fresh_dir
from hookline.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
# Columns of the documents that the quality model may use besides the text.
QUALITY_METADATA = ("n_chars",)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out part, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(False))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = decontamination.find_benchmark_passages(
        _read(spark, root, "documents").select("doc_id", "text"), _read(spark, root, "benchmark"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        "found.contaminated")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, with a digest of the fixed-format finds."""
    found = personal_data.find_personal_data(_read(spark, root, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.FORMATS), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into a token store, and read each back through its index."""
    return token_store.encode_documents(_read(spark, root, "documents"), tokenizer_path())


def mixture_shares(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mixture of all sources takes."""
    shares = mixing.document_shares(_read(spark, root, "documents"))
    return shares.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("drawn")).alias("taken"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all crawled pages to web archives and read their records back."""
    return warc.archive_pages(_read(spark, root, "pages"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 percent or more."""
    groups = ngram_join.similar_documents(_read(spark, root, "documents"), width=4, similarity=85)
    return groups.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Commit all documents to a new token rollup and return its totals."""
    rollup = fresh_dir(spark, "token_rollup")
    version = TOKENIZER_FILE.removesuffix(".json")
    counts = token_rollup.count_tokens(_read(spark, root, "documents"), tokenizer_path(), version)
    token_rollup.commit_batch(token_rollup.inserted(counts), rollup, "documents")
    return token_rollup.token_totals(spark, rollup)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality with a model that saw two thirds of the labels."""
    docs = _read(spark, root, "documents").select("doc_id", "text", *QUALITY_METADATA)
    labelled = quality.labels_of(docs.filter(~held_out(3, 1)), _read(spark, root, "labels"), metadata=QUALITY_METADATA)
    scored = quality.score_quality(docs, quality.fit_quality_model(labelled, QUALITY_METADATA), QUALITY_METADATA)
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def line_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document's text and keep those that consist of content lines."""
    docs = _read(spark, root, "documents")
    labelled = quality.labels_of(docs, _read(spark, root, "labels"), line_labels.MAX_LABELLED_ROWS)
    field = line_labels.fit_line_field(labelled)
    return line_labels.judge_documents(docs, field)


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score every document under a language model that saw six sevenths of them."""
    docs = _read(spark, root, "documents")
    tree = suffix_model.fit_suffix_tree(docs.filter(~held_out(7, 2)))
    scored = suffix_model.score_texts(docs, tree)
    return scored.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
                         F.lit(tree.total).cast("long").alias("train_tokens"), "base_score", "score")


def passages_found(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark passage best."""
    return ranked_search.search_documents(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations that have one turn after the other, and report what reading them back gives.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Every row is a turn; rows with the same turn number follow
    each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    threads = turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("message"), "role", "text").select(
        "tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")
    checked = chat_trees.check_conversations(chat_trees.format_conversations(threads))
    return checked.select(F.col("tree").alias("conv_id"), "n_turns", "turns_sha256", F.col("learned_chars").alias("loss_chars"),
                          F.col("learned_sha256").alias("loss_sha256"), "formatted_chars")


def repeated_words(docs: DataFrame) -> DataFrame:
    """How much each document repeats itself: its runs of repeated words, the longest one, and a digest without them."""
    found = word_runs.collapse_runs(docs)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    return found.withColumn("longest", F.when(F.size("runs") > 0, longest)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.shortness")).alias("length"),
        "longest.period", F.expr("(-1000 * longest.shortness) div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
