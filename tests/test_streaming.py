"""Streams survive a stop and restart without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from hookline.streaming import scans


def _requests(spark, rows):
    return spark.createDataFrame(rows, scans.REQUEST_SCHEMA)


def test_request_ingest_restart(spark):
    t0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    h = dt.timedelta(hours=1)
    # Scan requests invented for the test: a re-delivery, a late event and a NULL url.
    first = [("r1", t0, "a.test", "web", t0), ("r2", t0 + h, "b.test", "api", t0 + h),
             ("r1", t0, "a.test", "web", t0)]
    second = [("r3", t0 - 50 * h, None, "web", t0 + 2 * h), ("r2", t0 + h, "b.test", "api", t0 + h),
              ("r4", t0 + 3 * h, "c.test", "batch", t0 + 3 * h)]
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{work}/source"
    _requests(spark, first).coalesce(1).write.parquet(f"{src}/part=1")
    scans.ingest_requests(spark, f"{src}/*", f"{work}/table", f"{work}/cp")
    assert spark.read.parquet(f"{work}/table").count() == 2
    _requests(spark, second).coalesce(1).write.parquet(f"{src}/part=2")
    scans.ingest_requests(spark, f"{src}/*", f"{work}/table", f"{work}/cp")
    scans.ingest_requests(spark, f"{src}/*", f"{work}/table", f"{work}/cp")
    ids = sorted(r[0] for r in spark.read.parquet(f"{work}/table").select("request_id").collect())
    assert ids == ["r1", "r2", "r3", "r4"]

    scans.run_daily_requests(spark, f"{src}/*", f"{work}/daily", f"{work}/cp2")
    daily = {(str(r["day"]), r["channel"]): r["requests"] for r in scans.read_daily_requests(spark, f"{work}/daily").collect()}
    assert sum(daily.values()) <= 4 and daily[("2026-12-01", "api")] == 1


def test_no_request_is_lost_out_of_order_or_logged_twice(spark):
    t0, day = dt.datetime(2026, 12, 20, tzinfo=dt.timezone.utc), dt.timedelta(days=1)
    work = tempfile.mkdtemp(prefix="stream-test-")
    # Scan requests invented for the test: later files hold earlier arrivals.
    for part, age in enumerate((0, 9, 4)):
        rows = [(f"r{part}{i}", t0 - age * day, "a.test", "web", t0 - age * day) for i in range(5)]
        _requests(spark, rows + rows[:2]).coalesce(1).write.parquet(f"{work}/source/part={part}")
    scans.ingest_requests(spark, f"{work}/source/*", f"{work}/table", f"{work}/cp", files_per_trigger=1)
    assert spark.read.parquet(f"{work}/table").count() == 15
    log = spark.createDataFrame([("a", t0, "u", True, 0.9, 90.0, "m")], scans.LOG_SCHEMA)
    write = scans.scan_log_writer(lambda batch: batch, f"{work}/log")
    write(log, 0)
    before = spark.read.parquet(f"{work}/log").inputFiles()
    write(log, 0)
    assert spark.read.parquet(f"{work}/log").inputFiles() == before


def test_bands_and_history(spark):
    t0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    rows = [(f"id{i:03d}", t0 + dt.timedelta(minutes=i % 7), "u", i % 2 == 0, 0.5, float(i % 120) - 10, "m")
            for i in range(501)] + [("idnull", t0, "u", False, 0.0, None, "m")]
    log = spark.createDataFrame(rows, scans.LOG_SCHEMA)
    bands = {r["id"]: (r["risk"], r["band"]) for r in scans.risk_bands(log).collect()}
    assert bands["id000"] == (0.0, "low") and bands["idnull"] == (None, None)
    assert bands["id075"] == (65.0, "high") and bands["id045"] == (35.0, "medium")
    hist = scans.recent_history(log, 50).collect()
    assert len(hist) == 50 and hist[0]["position"] == 1 and all(r["total"] == 500 for r in hist)
    keys = [(r["ts"], r["id"]) for r in hist]
    assert keys == sorted(keys, reverse=True)
