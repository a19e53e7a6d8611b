"""Scoring and streaming jobs over scan requests, using the saved champion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.plans import pipeline
from hookline.session import fresh_dir
from hookline.sources.tables import read_table, table_path
from hookline.streaming import scans


def _scorer(spark: SparkSession, root: str):
    store = pipeline.serving_store(spark, root)
    name = pipeline.champion_name(spark, store)

    def score_batch(batch: DataFrame) -> DataFrame:
        rows = batch.select("request_id", "ts", "url")
        scored = pipeline.score_requests(spark, root, rows, store, name)
        return scored.withColumnRenamed("request_id", "id")
    return score_batch


def score_url_table(spark: SparkSession, root: str) -> DataFrame:
    """Verdict, probability, confidence and risk for every distinct accepted request."""
    requests = read_table(spark, root, "scan_requests").select("request_id", "url").dropDuplicates(["request_id"])
    out = pipeline.score_requests(spark, root, requests)
    return out.select("request_id", "url", "is_phishing", "probability_score", "confidence", "risk_percent",
                      "model_used")


def stream_request_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Requests ingested from a stream exactly once into a durable table."""
    d = fresh_dir(spark, "request_dedup")
    scans.ingest_requests(spark, table_path(root, "scan_requests"), f"{d}/table", f"{d}/checkpoint")
    return spark.read.schema(scans.REQUEST_SCHEMA).parquet(f"{d}/table")


def scan_log(spark: SparkSession, root: str) -> str:
    """Score all scan requests as a stream and return the folder of the log."""
    d = fresh_dir(spark, "scan_log")
    scans.run_scan_log(spark, table_path(root, "scan_requests"), f"{d}/log", f"{d}/checkpoint",
                       _scorer(spark, root))
    return f"{d}/log"


def stream_scan_log(spark: SparkSession, root: str) -> DataFrame:
    """Accepted scans scored as they stream in, appended to a checkpointed log."""
    return scans.read_scan_log(spark, scan_log(spark, root))


def stream_scan_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running totals over the scan log, kept as streaming state."""
    log = scan_log(spark, root)
    d = fresh_dir(spark, "scan_totals")
    scans.run_aggregate(spark, log, scans.scan_totals, f"{d}/snapshot", f"{d}/checkpoint")
    snap = spark.read.parquet(f"{d}/snapshot")
    return scans.finish_totals(snap)


def stream_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Phishing and legitimate scans per UTC day, as a running aggregate."""
    log = scan_log(spark, root)
    d = fresh_dir(spark, "daily_trend")
    scans.run_aggregate(spark, log, scans.daily_trend, f"{d}/snapshot", f"{d}/checkpoint")
    return spark.read.parquet(f"{d}/snapshot").orderBy("day")


def scan_channel_risk(spark: SparkSession, root: str) -> DataFrame:
    """Phishing share and mean risk per scan channel and day, to spot a channel that attracts attacks."""
    return scans.channel_risk(scans.read_scan_log(spark, scan_log(spark, root)), read_table(spark, root, "scan_requests"))


def stream_daily_requests_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC day and channel with a 24-hour lateness allowance."""
    d = fresh_dir(spark, "daily_requests")
    scans.run_daily_requests(spark, table_path(root, "scan_requests"), f"{d}/counts", f"{d}/checkpoint")
    return scans.read_daily_requests(spark, f"{d}/counts")


def recent_history(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """The newest scans of the log, newest first."""
    return scans.recent_history(scans.read_scan_log(spark, scan_log(spark, root)), limit)


def risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Every logged scan's risk band."""
    return scans.risk_bands(scans.read_scan_log(spark, scan_log(spark, root)))
