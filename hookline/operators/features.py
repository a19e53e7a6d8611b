"""The 30-feature extraction job: lexical, WHOIS, DNS, crawl and content parts.

Crawl rows are reduced to their 14 page and retrieval features first (one
row per crawled URL), so the URL table joins small feature rows, never HTML.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.functions.domains import SuffixRules
from hookline.functions.urls import normalize_url, with_lexical
from hookline.operators.content import page_features
from hookline.operators.enrich import (
    DEFAULT_AS_OF, dns_features, flag_fetchable, retrieval_columns, whois_features,
)
from hookline.schema import CONTENT, FEATURE_NAMES, FEATURES, LEXICAL, RETRIEVAL


def fetch_features(fetches: DataFrame, rules: SuffixRules) -> DataFrame:
    """One row per crawled URL with its ten content and four retrieval features (one pass)."""
    pages = page_features(fetches, rules, extra=("success", "status_code", "redirect_count"))
    ret = retrieval_columns(F.col("success"), F.col("status_code"), F.col("redirect_count"),
                            F.col("__own_site_domain"), F.col("__fin_site_domain"))
    return pages.select("url", *CONTENT, *[ret[c].cast("int").alias(c) for c in RETRIEVAL])


def extract_features(urls: DataFrame, rules: SuffixRules | None = None, whois: DataFrame | None = None,
                     dns: DataFrame | None = None, fetches: DataFrame | None = None, as_of: dt.datetime = DEFAULT_AS_OF,
                     fetch_content: bool = True, url_col: str = "url",
                     crawl_features: DataFrame | None = None) -> DataFrame:
    """One 30-feature row per input row; other input columns pass through.

    Rows whose URL cannot be parsed keep their place: WHOIS day features are
    -1 and everything else 0, with ``extract_error`` true.  With
    ``fetch_content=False`` only the lexical part is computed, and no lookup table is needed.
    """
    passthrough = [c for c in urls.columns]
    df = with_lexical(urls, url_col)
    if not fetch_content:
        rest = [F.lit(-1).alias(c) if c in ("domain_age_days", "registration_length_days",
                                            "domain_expiry_proximity_days") else F.lit(0).alias(c)
                for c in FEATURE_NAMES[8:]]
        return df.select(*passthrough, *LEXICAL, *rest, "extract_error")
    df = rules.add_url_parts(df, url_col, parts=("site_domain",), host_col="__host")
    df = whois_features(df, whois, as_of)
    df = dns_features(df, dns)
    df = flag_fetchable(df, dns, host_col="__host", url_col=url_col)
    ff = crawl_features if crawl_features is not None else fetch_features(fetches, rules)
    ff = ff.select(F.col("url").alias("__ff_url"), *[F.col(c).alias(f"__ff_{c}") for c in CONTENT + RETRIEVAL])
    key = F.when(F.col("fetchable"), normalize_url(F.col(url_col)))
    df = df.withColumn("__ff_key", key).join(ff, F.col("__ff_key") == F.col("__ff_url"), "left")
    page_cols = [F.coalesce(F.col(f"__ff_{c}"), F.lit(0)).cast("int").alias(c) for c in CONTENT + RETRIEVAL]
    df = df.select(*passthrough, *LEXICAL, "domain_age_days", "registration_length_days",
                   "domain_expiry_proximity_days", "whois_data_available", "has_a_or_aaaa_record",
                   "has_ns_record", "has_mx_record", "num_name_servers", *page_cols, "extract_error")
    typed = [F.col(n).cast(t).alias(n) for n, t in FEATURES]
    return df.select(*passthrough, *typed, "extract_error")
