"""Each query's Spark result equals its SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from hookline.operators import corpus, metrics, reports, sampling, urls
from hookline.plans import jobs, pipeline, serving
from hookline.sources import feeds
from hookline.streaming import scans

from .conftest import assert_same_rows, data_dir, duck

CASES = {
    "site_risk_summary": reports.site_risk_summary_sql,
    "feed_quality_report": reports.feed_quality_report_sql,
    "lexical_features": urls.lexical_features_sql,
    "extraction_fallback": urls.extraction_fallback_sql,
    "normalize_urls": urls.normalize_urls_sql,
    "filter_valid_urls": lambda: corpus.FILTER_VALID_URLS_SQL,
    "clean_labels": corpus.clean_labels_sql,
    "merge_feeds": corpus.merge_feeds_sql,
    "resolve_label_conflicts": corpus.resolve_label_conflicts_sql,
    "read_labelled_urls": corpus.read_labelled_urls_sql,
    "dedup_urls": corpus.dedup_urls_sql,
    "read_verified_feed": lambda: feeds.READ_VERIFIED_FEED_SQL,
    "read_line_feed": feeds.read_line_feed_sql,
    "read_ranked_domains": feeds.read_ranked_domains_sql,
    "read_url_list": lambda: feeds.READ_URL_LIST_SQL,
    "confusion_matrix": lambda: metrics.CONFUSION_MATRIX_SQL,
    "classification_metrics": lambda: metrics.CLASSIFICATION_METRICS_SQL,
    "roc_curve_auc": lambda: metrics.ROC_CURVE_AUC_SQL,
    "precision_recall_curve": lambda: metrics.PRECISION_RECALL_CURVE_SQL,
    "cross_validate": lambda: metrics.CROSS_VALIDATE_SQL,
    "cv_summary": lambda: metrics.CV_SUMMARY_SQL,
    "select_champion": lambda: metrics.SELECT_CHAMPION_SQL,
    "model_comparison": lambda: metrics.MODEL_COMPARISON_SQL,
    "metric_matrix": lambda: metrics.METRIC_MATRIX_SQL,
    "stream_request_dedup": lambda: scans.REQUEST_DEDUP_SQL,
    "sample_per_class": sampling.sample_per_class_sql,
    "write_results": lambda: metrics.WRITE_RESULTS_SQL,
    "write_url_corpus": corpus.read_labelled_urls_sql,
    "shuffle_rows": sampling.shuffle_rows_sql,
    "balance_classes": sampling.balance_classes_sql,
    "stream_daily_requests_watermarked": lambda: scans.DAILY_REQUESTS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    root = data_dir(scale)
    job = getattr(jobs, name, None) or getattr(serving, name, None) or getattr(pipeline, name)
    assert_same_rows(job(spark, root), duck(root), CASES[name]())
