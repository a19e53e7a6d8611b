"""Reports on domain overlap, domain age and scan channels, and the table built from URLs alone."""

from __future__ import annotations

import datetime as dt

import pytest

from hookline.functions.domains import SuffixRules
from hookline.operators import reports
from hookline.plans import jobs, pipeline
from hookline.schema import FEATURE_NAMES, LEXICAL, WHOIS_DAYS
from hookline.streaming import scans

from .conftest import data_dir


def test_overlap_counts_domains_per_feed(spark):
    rules = SuffixRules.from_lines(["com", "org"])
    holdout = spark.createDataFrame([("http://www.A.com/x",), ("http://a.com",), ("http://b.org",), (None,)], "url string")
    feed = spark.createDataFrame([("one", "http://a.com/1"), ("one", "http://A.com/2"), ("two", "http://a.com"),
                                  ("two", "http://b.org"), ("three", "http://c.com"), ("three", None)],
                                 "feed string, url string")
    rows = {r.feed: tuple(r)[1:] for r in reports.holdout_domain_overlap(holdout, feed, rules).collect()}
    assert rows == {"one": (2, 1, 0.5), "two": (2, 2, 1.0), "three": (2, 0, 0.0), None: (2, 2, 1.0)}
    nothing = reports.holdout_domain_overlap(holdout.limit(0), feed, rules).collect()
    assert len(nothing) == 4 and all(r.seen_share is None for r in nothing)


def test_holdout_draw_works_out_each_domain_once(spark):
    plan = pipeline.build_external_holdout_rows(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_extract" in line]


def test_age_bands_begin_at_their_start(spark):
    rows = spark.createDataFrame([(-1, 1), (0, 0), (29, 1), (30, 1), (4000, 0)], "domain_age_days int, label int")
    curve = sorted(tuple(r) for r in reports.domain_age_risk_curve(rows).collect())
    assert curve == [(-1, 1, 1, 1.0), (0, 2, 1, 0.5), (30, 1, 1, 1.0), (3650, 1, 0, 0.0)]


def test_channel_risk_counts_repeated_deliveries_once(spark):
    day = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([("a", day, True, 90.0), ("b", day, False, 10.0), ("c", day, False, 20.0)],
                                "id string, ts timestamp, is_phishing boolean, risk_percent double")
    requests = spark.createDataFrame([("a", "web"), ("a", "web"), ("b", "web"), ("c", None), ("d", "api")],
                                     "request_id string, channel string")
    got = {r.channel: tuple(r)[2:] for r in scans.channel_risk(log, requests).collect()}
    assert got == {"web": (2, 1, 0.5, 50.0), None: (1, 0, 0.0, 20.0)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_url_only_table_and_age_curve_cover_the_corpus(spark, scale):
    root = data_dir(scale)
    corpus = jobs.dedup_urls(spark, root)
    table = pipeline.build_url_only_dataset(spark, root)
    assert table.columns == ["row_id", "url", *FEATURE_NAMES, "label"]
    lexical = jobs.lexical_features(spark, root).select("row_id", *LEXICAL).join(corpus.select("row_id"), "row_id")
    assert sorted(table.select("row_id", *LEXICAL).collect()) == sorted(lexical.collect())
    looked_up = [c for c in FEATURE_NAMES if c not in LEXICAL]
    assert [tuple(r) for r in table.select(*looked_up).distinct().collect()] == [
        tuple(-1 if c in WHOIS_DAYS else 0 for c in looked_up)]
    assert sum(r.urls for r in jobs.domain_age_risk_curve(spark, root).collect()) == corpus.count()
