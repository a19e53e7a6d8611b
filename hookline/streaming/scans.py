"""Structured Streaming jobs over scan requests and the scan log.

* Request ingestion drops re-deliveries with checkpointed dedup state, one
  entry for each request id.  There is no arrival cutoff, as files may arrive
  in any order and no request may be lost; use the RocksDB state store when
  the ids outgrow the executors' memory.
* Scoring runs inside ``foreachBatch``: each micro-batch is an ordinary
  DataFrame scored by the saved champion (any model, including the
  join-based kNN), written to a folder named by its batch id.  A replayed
  batch finds its finished folder and leaves it alone, so a stop and restart
  never duplicates or loses a row, nor do streams that read the log.
* Running totals and daily counts are streaming aggregates whose state lives
  in the checkpoint; each trigger rewrites the current snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hookline.session import path_exists

REQUEST_SCHEMA = "request_id string, ts timestamp, url string, channel string, received_at timestamp"
LOG_SCHEMA = ("id string, ts timestamp, url string, is_phishing boolean, probability_score double, "
              "risk_percent double, model_used string")
MAX_HISTORY = 500


def utc_day(ts):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def stream_files(spark: SparkSession, schema: str, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder or a glob.

    A single-file snapshot is turned into a one-file glob, since a file
    stream treats a plain path as the folder to watch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = path.rstrip("/")
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def read_requests(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return stream_files(spark, REQUEST_SCHEMA, path, files_per_trigger)


def dedup_requests(stream: DataFrame) -> DataFrame:
    """Drop re-deliveries (same request_id), however late they or their originals arrive."""
    return stream.dropDuplicates(["request_id"])


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_requests(spark: SparkSession, source: str, table: str, checkpoint: str,
                    files_per_trigger: int | None = None):
    """Append each distinct request once to a Parquet table; returns the finished query."""
    stream = dedup_requests(read_requests(spark, source, files_per_trigger))
    builder = stream.writeStream.format("parquet").option("path", table).outputMode("append")
    return _run(builder, checkpoint)


def scan_log_writer(score_batch, table: str):
    """foreachBatch body: score the micro-batch and write it under its batch id, once.

    A table belongs to one checkpoint, since batch ids start anew with another.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if path_exists(batch.sparkSession, f"{table}/batch_id={batch_id}/_SUCCESS"):
            return
        scored = score_batch(batch)
        (scored.select("id", "ts", "url", "is_phishing", "probability_score", "risk_percent", "model_used")
         .write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}"))
    return write


def run_scan_log(spark: SparkSession, source: str, table: str, checkpoint: str, score_batch,
                 files_per_trigger: int | None = None):
    """Score arriving requests and append accepted scans to the scan log."""
    stream = dedup_requests(read_requests(spark, source, files_per_trigger))
    builder = stream.writeStream.foreachBatch(scan_log_writer(score_batch, table))
    return _run(builder, checkpoint)


def read_scan_log(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA + ", batch_id long").parquet(table).drop("batch_id")


def snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def scan_totals(log_stream: DataFrame) -> DataFrame:
    """Running totals over all scans; the mean is of the already-rounded scores."""
    return log_stream.agg(F.count(F.lit(1)).alias("total_scans"),
                          F.count_if(F.col("is_phishing")).alias("phishing_count"),
                          F.count_if(~F.col("is_phishing")).alias("legitimate_count"),
                          F.avg("probability_score").alias("__avg"))


def finish_totals(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("total_scans", "phishing_count", "legitimate_count",
                           F.round(F.coalesce(F.col("__avg"), F.lit(0.0)), 4).alias("avg_risk_score"))


def daily_trend(log_stream: DataFrame) -> DataFrame:
    """Phishing and legitimate scans per UTC day of the scan time; no lateness limit."""
    return (log_stream.groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("scans"), F.count_if(F.col("is_phishing")).alias("phishing"),
                 F.count_if(~F.col("is_phishing")).alias("legitimate")))


def channel_risk(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Phishing share and mean risk of the logged scans per UTC day and channel.

    The channel comes from the request with the scan's id; repeated deliveries count once.
    """
    channels = requests.select(F.col("request_id").alias("id"), "channel").dropDuplicates(["id"])
    scans, phishing = F.count(F.lit(1)), F.count_if(F.col("is_phishing"))
    return (log.join(channels, "id", "left").groupBy(utc_day(F.col("ts")).alias("day"), "channel")
            .agg(scans.alias("scans"), phishing.alias("phishing"), (phishing / scans).alias("phishing_share"),
                 F.avg("risk_percent").alias("mean_risk")))


def run_aggregate(spark: SparkSession, log_table: str, build, snapshot: str, checkpoint: str):
    """Run a complete-mode aggregate over the scan log; each trigger rewrites the snapshot."""
    stream = spark.readStream.schema(LOG_SCHEMA).parquet(log_table)
    builder = build(stream).writeStream.outputMode("complete").foreachBatch(snapshot_writer(snapshot))
    return _run(builder, checkpoint)


def daily_requests_watermarked(stream: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """Distinct requests per (UTC day of ts, channel) within a 24-hour lateness allowance.

    Re-deliveries and rows later than the allowance are dropped by the
    watermarked dedup; its state only spans the allowance.
    """
    deduped = stream.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["request_id"])
    return deduped.select(utc_day(F.col("ts")).alias("day"), "channel")


def run_daily_requests(spark: SparkSession, source: str, table: str, checkpoint: str,
                       files_per_trigger: int | None = None):
    """Per-batch partial counts per (day, channel), written under the batch id; summed on read."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("day", "channel").agg(F.count(F.lit(1)).alias("requests"))
         .write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}"))
    stream = daily_requests_watermarked(read_requests(spark, source, files_per_trigger))
    return _run(stream.writeStream.foreachBatch(write), checkpoint)


def read_daily_requests(spark: SparkSession, table: str) -> DataFrame:
    parts = spark.read.schema("day date, channel string, requests long, batch_id long").parquet(table)
    return parts.groupBy("day", "channel").agg(F.sum("requests").alias("requests"))


def recent_history(log: DataFrame, limit: int = 50) -> DataFrame:
    """The newest ``limit`` scans (by ts, then id), newest first, with the capped total."""
    if not 1 <= limit <= MAX_HISTORY:
        raise ValueError(f"limit must lie between 1 and {MAX_HISTORY}")
    total = min(log.count(), MAX_HISTORY)
    top = log.orderBy(F.desc("ts"), F.desc("id")).limit(limit)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(F.desc("ts"), F.desc("id"))).cast("int"))
    return ranked.select("position", "id", "ts", "url", "is_phishing", "probability_score", "risk_percent",
                         "model_used", F.lit(total).cast("long").alias("total"))


def risk_bands(log: DataFrame) -> DataFrame:
    """Risk clamped to 0-100 and banded: high from 65, medium from 35, else low."""
    risk = F.least(F.greatest(F.col("risk_percent"), F.lit(0.0)), F.lit(100.0))
    risk = F.when(F.col("risk_percent").isNull(), F.lit(None).cast("double")).otherwise(risk)
    band = F.when(risk.isNull(), None).when(risk >= 65, "high").when(risk >= 35, "medium").otherwise("low")
    return log.select("id", risk.alias("risk"), band.alias("band"))


# ---- The stream results stated in SQL over a view named scan_requests ----

REQUEST_DEDUP_SQL = """
SELECT DISTINCT request_id, ts, url, channel, received_at FROM scan_requests
"""

# With the snapshot read as one micro-batch no row falls behind the watermark,
# so the counts equal the distinct requests per UTC day and channel.
DAILY_REQUESTS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, channel, count(DISTINCT request_id)::BIGINT AS requests
FROM scan_requests GROUP BY ALL
"""
