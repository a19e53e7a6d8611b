"""Attaching registered domain, site domain and subdomain to URL rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.functions.domains import SuffixRules
from hookline.functions.urls import hostname, normalize_url


def attach_domain(df: DataFrame, rules: SuffixRules, url_col: str = "url",
                  keep_host: bool = False) -> DataFrame:
    """Add registered_domain, site_domain and subdomain (and optionally host).

    ``registered_domain`` is empty for IP hosts and unknown suffixes;
    ``site_domain`` falls back to the address or the last label.  A narrow
    projection: the rules are hash-set literals, so there is no join.
    """
    return rules.add_url_parts(df, url_col, host_col="host" if keep_host else None)
