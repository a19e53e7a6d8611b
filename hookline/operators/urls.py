"""URL-level operators: normalization, lexical features, fallback, indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.functions.urls import (
    MAX_SCORABLE_LENGTH, indicator_columns, normalize_url, reject_reason, with_lexical,
)
from hookline.schema import LEXICAL


def normalize_urls(df: DataFrame, url_col: str = "url", keep: tuple = ("request_id",)) -> DataFrame:
    """Stripped URL with a scheme, and why it cannot be scored (missing, too long)."""
    url = F.col(url_col)
    return df.select(*keep, normalize_url(url).alias("url"), reject_reason(url).alias("reject_reason"))


def lexical_features(df: DataFrame, url_col: str = "url", keep: tuple = ("row_id",)) -> DataFrame:
    """The eight lexical features and the ``extract_error`` flag per row."""
    return with_lexical(df.select(*dict.fromkeys((*keep, url_col))), url_col).select(*keep, *LEXICAL, "extract_error")


def extraction_fallback(df: DataFrame, url_col: str = "url", keep: tuple = ("row_id",)) -> DataFrame:
    """Unparseable rows keep their place with sentinel values.

    ``domain_age_days`` is -1 on failures and NULL otherwise (WHOIS fills it).
    """
    rows = with_lexical(df.select(*dict.fromkeys((*keep, url_col))), url_col)
    return rows.select(*keep, "extract_error", "url_length",
                     F.when(F.col("extract_error"), F.lit(-1)).otherwise(F.lit(None).cast("int")).alias("domain_age_days"))


def count_failures(fallback: DataFrame) -> int:
    """Rows whose URL failed to parse, as the extraction step reports."""
    return fallback.filter("extract_error").count()


def url_indicators(df: DataFrame, url_col: str = "url", keep: tuple = ("request_id",)) -> DataFrame:
    """Browser-side quick indicators for every non-NULL URL."""
    rows = df.filter(F.col(url_col).isNotNull())
    cols = indicator_columns(F.col(url_col))
    return rows.select(*keep, *[v.alias(k) for k, v in cols.items()])


# ---- The same queries stated in SQL (DuckDB, views named like the tables) ----

def lexical_features_sql() -> str:
    from hookline.operators.sqltext import lexical_ctes
    return f"""WITH {lexical_ctes('url_feed', 'row_id', 'url')}
SELECT k AS row_id, url_length, digit_ratio, special_char_ratio, url_entropy, has_ip_address,
       has_at_symbol, has_non_standard_port, uses_http, err AS extract_error FROM lex"""


def extraction_fallback_sql() -> str:
    from hookline.operators.sqltext import lexical_ctes
    return f"""WITH {lexical_ctes('url_feed', 'row_id', 'url')}
SELECT k AS row_id, err AS extract_error, url_length,
       CASE WHEN err THEN -1 END::INTEGER AS domain_age_days FROM lex"""


def normalize_urls_sql() -> str:
    from hookline.operators.sqltext import normalized
    return f"""SELECT request_id, {normalized('url')} AS url,
  CASE WHEN url IS NULL THEN 'missing' WHEN length({normalized('url')}) > {MAX_SCORABLE_LENGTH} THEN 'too_long' END AS reject_reason
FROM scan_requests"""
