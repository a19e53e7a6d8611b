"""Runnable jobs over a folder of snapshot tables.

Each job takes a session and the folder holding the Parquet snapshots and
returns a DataFrame; nothing is collected.  These are the entry points a
scheduler or notebook calls; the operators they compose live in
``hookline.operators``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.functions.domains import SuffixRules
from hookline.operators import content, corpus, enrich, metrics, reports, sampling, urls
from hookline.operators.domains import attach_domain as _attach_domain
from hookline.operators.features import extract_features as _extract_features
from hookline.session import staged
from hookline.sources import feeds
from hookline.sources.tables import read_table

log = logging.getLogger(__name__)

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def rules_of(spark: SparkSession, root: str) -> SuffixRules:
    return SuffixRules.from_table(read_table(spark, root, "suffix_rules"))


# ---- URLs and labels ------------------------------------------------------

def site_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hosts ranked by mean URL entropy, with digit ratio and plain-HTTP share."""
    return reports.site_risk_summary(read_table(spark, root, "url_feed"))


def lexical_features(spark: SparkSession, root: str) -> DataFrame:
    """The eight lexical features of every feed row."""
    return urls.lexical_features(read_table(spark, root, "url_feed"))


def normalize_urls(spark: SparkSession, root: str) -> DataFrame:
    """Normalized scan URLs with their rejection reason."""
    return urls.normalize_urls(read_table(spark, root, "scan_requests"))


def extraction_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Parse failures flagged with sentinel values; the failure count is logged."""
    out = staged(urls.extraction_fallback(read_table(spark, root, "url_feed")), "extraction_fallback")
    log.info("rows that could not be parsed: %d", urls.count_failures(out))
    return out


def url_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Browser-side quick indicators for every scan request."""
    return urls.url_indicators(read_table(spark, root, "scan_requests"))


def filter_valid_urls(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows whose URL is usable as stored."""
    return corpus.filter_valid_urls(read_table(spark, root, "url_feed")).select("row_id", "url")


def clean_labels(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows with a label that cleans to 0 or 1."""
    return corpus.clean_labels(read_table(spark, root, "url_feed").select("row_id", "label"))


def attach_domain(spark: SparkSession, root: str) -> DataFrame:
    """Registered domain, site domain and subdomain of every feed row."""
    df = read_table(spark, root, "url_feed").select("row_id", "url")
    return _attach_domain(df, rules_of(spark, root)).drop("url")


def merge_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (url, class) pairs across feeds, with first row and copy count."""
    return corpus.merge_feeds(corpus.tagged_feed_urls(read_table(spark, root, "url_feed")))


def resolve_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """One class per URL, phishing winning conflicts."""
    merged = corpus.merge_feeds(corpus.tagged_feed_urls(read_table(spark, root, "url_feed")))
    resolved = staged(corpus.resolve_label_conflicts(merged), "resolved_labels")
    log.info("urls in both classes (kept as phishing): %d", corpus.count_conflicts(resolved))
    return resolved


def read_labelled_urls(spark: SparkSession, root: str) -> DataFrame:
    """Labelled feed rows with stripped URLs and clean labels."""
    return corpus.read_labelled_urls(read_table(spark, root, "url_feed").select("row_id", "url", "label"))


def dedup_urls(spark: SparkSession, root: str, mode: str = "load") -> DataFrame:
    """The first labelled row per URL."""
    return corpus.dedup_urls(read_labelled_urls(spark, root), mode)


def read_verified_feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.read_verified_feed(read_table(spark, root, "holdout_feed"))


def read_line_feed(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "url_feed").filter(F.col("feed") == "line")
    return feeds.read_line_feed(lines)


def read_ranked_domains(spark: SparkSession, root: str) -> DataFrame:
    return feeds.read_ranked_domains(read_table(spark, root, "ranked_domains"))


def read_url_list(spark: SparkSession, root: str, label: int = 1) -> DataFrame:
    rows = read_table(spark, root, "url_feed").filter(F.col("feed") == "list")
    return feeds.read_url_list(rows, label)


# ---- Enrichment -----------------------------------------------------------

def _with_site(rows: DataFrame, rules: SuffixRules) -> DataFrame:
    lex = urls.extraction_fallback(rows, keep=tuple(rows.columns)).select(*rows.columns, "extract_error")
    return rules.add_url_parts(lex, "url", parts=("site_domain",), host_col="host")


def _feed_with_site(spark: SparkSession, root: str, rules: SuffixRules) -> DataFrame:
    return _with_site(read_table(spark, root, "url_feed").select("row_id", "url"), rules)


def whois_features(spark: SparkSession, root: str) -> DataFrame:
    """WHOIS day features and availability for every feed row."""
    rules = rules_of(spark, root)
    df = enrich.whois_features(_feed_with_site(spark, root, rules), read_table(spark, root, "whois_records"), AS_OF)
    return df.select("row_id", "domain_age_days", "registration_length_days",
                     "domain_expiry_proximity_days", "whois_data_available")


def domain_age_risk_curve(spark: SparkSession, root: str) -> DataFrame:
    """Phishing share of the labelled corpus by the age of the domain."""
    rows = _with_site(dedup_urls(spark, root).select("url", "label"), rules_of(spark, root))
    return reports.domain_age_risk_curve(enrich.whois_features(rows, read_table(spark, root, "whois_records"), AS_OF))


def holdout_domain_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Share of the holdout's registered domains that each feed already holds."""
    return reports.holdout_domain_overlap(read_table(spark, root, "holdout_feed"), read_table(spark, root, "url_feed"),
                                          rules_of(spark, root))


def dns_features(spark: SparkSession, root: str) -> DataFrame:
    """DNS presence flags and name-server count for every feed row."""
    rules = rules_of(spark, root)
    df = enrich.dns_features(_feed_with_site(spark, root, rules), read_table(spark, root, "dns_records"))
    return df.select("row_id", "has_a_or_aaaa_record", "has_ns_record", "has_mx_record", "num_name_servers")


def flag_fetchable(spark: SparkSession, root: str) -> DataFrame:
    """Whether each feed row's host is safe to fetch."""
    rules = rules_of(spark, root)
    df = enrich.flag_fetchable(_feed_with_site(spark, root, rules), read_table(spark, root, "dns_records"))
    return df.select("row_id", "fetchable")


def _attached(spark: SparkSession, root: str, with_html: bool) -> DataFrame:
    rules = rules_of(spark, root)
    df = enrich.flag_fetchable(_feed_with_site(spark, root, rules), read_table(spark, root, "dns_records"))
    return enrich.attach_pages(df, read_table(spark, root, "fetch_results"), with_html=with_html)


def attach_pages(spark: SparkSession, root: str) -> DataFrame:
    """The crawl result of every fetchable feed row, HTML cut to the byte budget."""
    return _attached(spark, root, True).select("row_id", "success", "status_code", "redirect_count",
                                               "final_url", "html")


def retrieval_features(spark: SparkSession, root: str) -> DataFrame:
    """Fetch success, status category, capped redirects and final-domain change per feed row."""
    pages = _attached(spark, root, False)
    return enrich.retrieval_features(pages, rules_of(spark, root))


# ---- Page content ---------------------------------------------------------

def page_elements(spark: SparkSession, root: str) -> DataFrame:
    """Parsed title, text, forms and iframes of every crawled page."""
    return content.page_elements(read_table(spark, root, "fetch_results"))


def _page_features(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    pf = content.page_features(read_table(spark, root, "fetch_results"), rules_of(spark, root))
    return pf.select("url", *cols)


def form_input_features(spark: SparkSession, root: str) -> DataFrame:
    return _page_features(spark, root, ["num_forms", "has_password_field", "has_identity_field",
                                        "has_sensitive_input"])


def form_action_features(spark: SparkSession, root: str) -> DataFrame:
    return _page_features(spark, root, ["has_external_form_action", "has_insecure_form_action"])


def credential_language(spark: SparkSession, root: str) -> DataFrame:
    return _page_features(spark, root, ["credential_language_present"])


def brand_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return _page_features(spark, root, ["brand_domain_mismatch"])


def iframe_features(spark: SparkSession, root: str) -> DataFrame:
    return _page_features(spark, root, ["num_iframes", "hidden_or_suspicious_iframe"])


def extract_features(spark: SparkSession, root: str) -> DataFrame:
    """All 30 features for every feed row."""
    feed = read_table(spark, root, "url_feed").select("row_id", "url")
    return _extract_features(feed, rules_of(spark, root), read_table(spark, root, "whois_records"),
                             read_table(spark, root, "dns_records"), read_table(spark, root, "fetch_results"),
                             AS_OF)


# ---- Sampling and splitting -------------------------------------------------

def sample_per_class(spark: SparkSession, root: str, num_urls: int = 5000) -> DataFrame:
    return sampling.sample_per_class(dedup_urls(spark, root, "load"), num_urls)


def balance_classes(spark: SparkSession, root: str) -> DataFrame:
    return sampling.balance_classes(dedup_urls(spark, root, "load")).select("row_id", "label")


def shuffle_rows(spark: SparkSession, root: str) -> DataFrame:
    return sampling.shuffle_rows(read_table(spark, root, "url_feed").select("row_id"))


def split_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """Domain-disjoint train/val/test assignment of the preprocessed corpus."""
    rows = dedup_urls(spark, root, "preprocess")
    rows = rules_of(spark, root).add_url_parts(rows, "url", parts=("registered_domain",))
    return sampling.split_by_domain(rows).select("row_id", "registered_domain", "split")


def stratified_folds(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    rows = dedup_urls(spark, root, "preprocess")
    rows = rules_of(spark, root).add_url_parts(rows, "url", parts=("registered_domain",))
    splits = sampling.split_by_domain(rows).select("row_id", "label", "split").checkpoint(eager=True)
    return sampling.stratified_folds(splits.filter(F.col("split") == "train").select("row_id", "label"), k)


# ---- Evaluation over recorded scores -----------------------------------------

def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(_scores(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_metrics(_scores(spark, root))


def roc_curve_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_curve_auc(_scores(spark, root))


def precision_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.precision_recall_curve(_scores(spark, root))


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.cross_validate(_scores(spark, root))


def cv_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.cv_summary(metrics.cross_validate(_scores(spark, root)))


def select_champion(spark: SparkSession, root: str, criterion: str = "test_f1") -> DataFrame:
    return metrics.select_champion(_scores(spark, root), criterion)


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return metrics.model_comparison(_scores(spark, root))


def metric_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metric_matrix(_scores(spark, root))


# ---- Monitoring reports and sketches ------------------------------------------

def sentinel_to_null(spark: SparkSession, root: str) -> DataFrame:
    """WHOIS day features with the -1 sentinel turned into NULL."""
    from hookline.operators.preprocess import sentinel_to_null as to_null
    return to_null(whois_features(spark, root))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-feed counts of missing, unparseable, invalid, badly labelled and repeated rows."""
    return reports.feed_quality_report(read_table(spark, root, "url_feed"))


def domain_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per registered domain: volume, phishing rows, WHOIS age and DNS presence."""
    return reports.domain_profile(read_table(spark, root, "url_feed"), rules_of(spark, root),
                                  read_table(spark, root, "whois_records"), read_table(spark, root, "dns_records"),
                                  AS_OF)


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of URL length and digit ratio over the whole corpus (1% rank error)."""
    from hookline.operators.sketches import approx_quantiles
    lex = urls.lexical_features(read_table(spark, root, "url_feed")).filter(~F.col("extract_error"))
    return approx_quantiles(lex, ["url_length", "digit_ratio"])


def approx_distinct_domains(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct registered domains per feed and overall."""
    from hookline.operators.sketches import approx_distinct
    feed = read_table(spark, root, "url_feed").select("feed", "url").filter(F.col("url").isNotNull())
    rows = rules_of(spark, root).add_url_parts(feed, "url", parts=("registered_domain",))
    return approx_distinct(rows, "registered_domain", "feed")


def top_hosts_approx(spark: SparkSession, root: str, support: float = 0.005) -> DataFrame:
    """Hosts (last two labels) carrying at least ``support`` of all corpus URLs."""
    from hookline.functions.urls import normalize_url, simple_host
    from hookline.operators.sketches import heavy_hitters
    feed = read_table(spark, root, "url_feed").filter(F.col("url").isNotNull())
    host = simple_host(normalize_url(F.col("url")))
    labels = F.split(host, "\\.")
    key = F.when(F.size(labels) >= 2, F.array_join(F.slice(labels, -2, 2), ".")).otherwise(host)
    return heavy_hitters(feed.select(key.alias("host_key")), "host_key", support)


def write_results(spark: SparkSession, root: str) -> DataFrame:
    """Comparison CSV, one text report per model and a JSON results file; the CSV read back."""
    from hookline.session import fresh_dir
    from hookline.sources import sinks
    test = _scores(spark, root).filter(F.col("split") == "test")
    cm = metrics.confusion_matrix(test, ["model"])
    cols = metrics.metric_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    table = cm.select("model", "tn", "fp", "fn", "tp",
                      *[F.round(cols[c], 4).alias(c) for c in ["accuracy", "precision", "recall", "f1"]])
    folder = fresh_dir(spark, "results")
    table.coalesce(1).write.option("header", "true").csv(f"{folder}/comparison")
    report = F.format_string(
        "model: %s\ntn: %d fp: %d fn: %d tp: %d\naccuracy: %.4f precision: %.4f recall: %.4f f1: %.4f\n",
        "model", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1")
    sinks.write_text_reports(table.withColumn("__report", report), f"{folder}/reports", "model", "__report")
    sinks.write_json_rows(table, f"{folder}/results")
    schema = ("model string, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, precision double, "
              "recall double, f1 double")
    return spark.read.schema(schema).option("header", "true").csv(f"{folder}/comparison")
