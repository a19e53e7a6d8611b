"""Snapshot joins that replace per-URL network lookups: WHOIS, DNS and crawl.

Each lookup table is reduced to one row per key *before* the join (DNS is
aggregated per name, pages are reduced to features), so enrichment never
changes the row count and never shuffles raw HTML.  Joins are plain
equi-joins: the planner broadcasts a side only when its measured size is
under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.functions.domains import SuffixRules
from hookline.functions.urls import IPV4_STRICT, normalize_url

DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
MICROS_PER_DAY = 86_400_000_000
MAX_REDIRECTS = 10
MAX_HTML_BYTES = 500_000

# Networks that must never be fetched (IPv4 as first address and prefix length).
PRIVATE_V4_NETWORKS = [
    ("10.0.0.0", 8),
    ("172.16.0.0", 12),
    ("192.168.0.0", 16),
    ("127.0.0.0", 8),
    ("169.254.0.0", 16),
]


def _as_of_micros(as_of: dt.datetime) -> int:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return int(as_of.timestamp() * 1_000_000)


def _floor_days(later_us: Column, earlier_us: Column) -> Column:
    return F.floor((later_us - earlier_us) / F.lit(MICROS_PER_DAY)).cast("long")


def whois_columns(whois: DataFrame) -> DataFrame:
    return whois.select(F.col("domain").alias("__w_domain"), F.col("ok").alias("__w_ok"),
                        F.col("created").alias("__w_created"), F.col("expires").alias("__w_expires"))


def whois_features(df: DataFrame, whois: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   domain_col: str = "site_domain", error_col: str | None = "extract_error") -> DataFrame:
    """Domain age, registration length, expiry proximity (days) and availability.

    -1 means unknown (and is the floor of every difference); availability is 1
    only for a successful lookup with non-empty date lists.
    """
    now = F.lit(_as_of_micros(as_of))
    j = df.join(whois_columns(whois), F.col(domain_col) == F.col("__w_domain"), "left")
    err = F.col(error_col) if error_col else F.lit(False)
    created, expires = F.col("__w_created"), F.col("__w_expires")
    usable = (
        ~F.coalesce(err, F.lit(False))
        & F.col("__w_domain").isNotNull()
        & (F.col(domain_col) != "")
        & F.coalesce(F.col("__w_ok"), F.lit(False))
        & ~F.coalesce(F.size(created) == 0, F.lit(False))
        & ~F.coalesce(F.size(expires) == 0, F.lit(False))
    )
    c = F.unix_micros(F.try_element_at(created, F.lit(1)))
    e = F.unix_micros(F.try_element_at(expires, F.lit(1)))

    def days(later, earlier):
        v = F.greatest(_floor_days(later, earlier), F.lit(-1))
        return F.coalesce(v, F.lit(-1)).cast("int")

    return j.select(
        *[F.col(x) for x in df.columns],
        F.when(usable, days(now, c)).otherwise(F.lit(-1)).alias("domain_age_days"),
        F.when(usable, days(e, c)).otherwise(F.lit(-1)).alias("registration_length_days"),
        F.when(usable, days(e, now)).otherwise(F.lit(-1)).alias("domain_expiry_proximity_days"),
        usable.cast("int").alias("whois_data_available"),
    )


def dns_summary(dns: DataFrame) -> DataFrame:
    """One row per DNS name: record presence flags and distinct name-server count."""
    rtype = F.col("rtype")
    return dns.groupBy(F.col("name").alias("__d_name")).agg(
        F.max(rtype.isin("A", "AAAA").cast("int")).alias("__d_a"),
        F.max((rtype == "NS").cast("int")).alias("__d_ns"),
        F.max((rtype == "MX").cast("int")).alias("__d_mx"),
        F.count_distinct(F.when(rtype == "NS", F.col("value"))).cast("int").alias("__d_nns"),
    )


def dns_features(df: DataFrame, dns: DataFrame, domain_col: str = "site_domain",
                 error_col: str | None = "extract_error") -> DataFrame:
    """A/AAAA, NS and MX presence and distinct NS count for each row's site domain."""
    j = df.join(dns_summary(dns), F.col(domain_col) == F.col("__d_name"), "left")
    err = F.coalesce(F.col(error_col), F.lit(False)) if error_col else F.lit(False)
    ok = ~err & F.col("__d_name").isNotNull() & (F.col(domain_col) != "")

    def flag(c):
        return F.when(ok, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("int")

    return j.select(*[F.col(x) for x in df.columns],
                    flag("__d_a").alias("has_a_or_aaaa_record"), flag("__d_ns").alias("has_ns_record"),
                    flag("__d_mx").alias("has_mx_record"), flag("__d_nns").alias("num_name_servers"))


def ipv4_to_long(addr: Column) -> Column:
    parts = F.split(addr, "\\.")

    def octet(i):
        return F.try_element_at(parts, F.lit(i)).try_cast("long")

    return octet(1) * 16777216 + octet(2) * 65536 + octet(3) * 256 + octet(4)


def _v4_value(text: str) -> int:
    a, b, c, d = (int(x) for x in text.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def is_private_ipv4(addr: Column) -> Column:
    """Strict dotted-quad literal inside one of the private IPv4 networks."""
    value = ipv4_to_long(addr)
    hit = F.lit(False)
    for base, bits in PRIVATE_V4_NETWORKS:
        lo = _v4_value(base)
        hi = lo + (1 << (32 - bits)) - 1
        hit = hit | value.between(lo, hi)
    return F.coalesce(addr.rlike(IPV4_STRICT) & hit, F.lit(False))


def is_private_ipv6(host: Column) -> Column:
    """Loopback ::1 or a unique-local fc00::/7 literal."""
    loopback = host.rlike("^[0:]*1$") & (host.contains("::") | (F.length(F.regexp_replace(host, "[^:]", "")) == 7))
    unique_local = host.rlike("^f[cd][0-9a-f]{2}:")
    return F.coalesce(host.contains(":") & (loopback | unique_local), F.lit(False))


def private_a_records(dns: DataFrame) -> DataFrame:
    """Names with at least one A answer in a private range."""
    a = dns.filter(F.col("rtype") == "A")
    return (a.groupBy(F.col("name").alias("__p_name"))
            .agg(F.max(is_private_ipv4(F.col("value"))).alias("__p_private")))


def flag_fetchable(df: DataFrame, dns: DataFrame, host_col: str = "host",
                   url_col: str = "url", error_col: str = "extract_error") -> DataFrame:
    """``fetchable`` is false for empty, private or loopback hosts, literal or resolved."""
    j = df.join(private_a_records(dns), F.col(host_col) == F.col("__p_name"), "left")
    host = F.col(host_col)
    unsafe = (
        F.col(url_col).isNull()
        | F.coalesce(F.col(error_col), F.lit(False))
        | F.coalesce(host == "", F.lit(True))
        | is_private_ipv4(host)
        | is_private_ipv6(host)
        | F.coalesce(F.col("__p_private"), F.lit(False))
    )
    return j.select(*[F.col(x) for x in df.columns], (~unsafe).alias("fetchable"))


def cut_html(html: Column, max_bytes: int = MAX_HTML_BYTES) -> Column:
    """The first ``max_bytes`` UTF-8 bytes; a split character becomes U+FFFD."""
    cut = F.make_valid_utf8(F.substring(F.encode(html, "UTF-8"), 1, max_bytes).cast("string"))
    return F.when(F.octet_length(html) > max_bytes, cut).otherwise(html)


def attach_pages(df: DataFrame, fetches: DataFrame, url_col: str = "url",
                 fetchable_col: str = "fetchable", with_html: bool = True) -> DataFrame:
    """Attach the crawl row whose url equals the normalized URL, for fetchable rows.

    Without a usable crawl row ``success`` is false and the rest NULL.
    """
    cols = ["success", "status_code", "redirect_count", "final_url"] + (["html"] if with_html else [])
    f = fetches.select(F.col("url").alias("__f_url"), *[F.col(c).alias(f"__f_{c}") for c in cols])
    key = F.when(F.col(fetchable_col), normalize_url(F.col(url_col)))
    j = df.withColumn("__f_key", key).join(f, F.col("__f_key") == F.col("__f_url"), "left")
    hit = F.col("__f_url").isNotNull()
    out = [F.when(hit, F.col("__f_success")).otherwise(F.lit(False)).alias("success")]
    for c in cols[1:]:
        v = F.col(f"__f_{c}")
        if c == "html":
            v = cut_html(v)
        out.append(F.when(hit, v).alias(c))
    return j.select(*[F.col(x) for x in df.columns], *out)


def status_category(code: Column) -> Column:
    return (F.when(code.between(200, 299), 1).when(code.between(300, 399), 2)
            .when(code.between(400, 499), 3).when(code.between(500, 599), 4).otherwise(0))


def retrieval_columns(success: Column, status: Column, redirects: Column,
                      submitted_site: Column, final_site: Column) -> dict[str, Column]:
    """Fetch success, status category, capped redirects and final-domain change."""
    ok = F.coalesce(success, F.lit(False))
    changed = F.coalesce((submitted_site != "") & (final_site != "") & (submitted_site != final_site),
                         F.lit(False))
    return {
        "page_fetch_success": F.when(ok, 1).otherwise(0),
        "http_status_category": F.when(ok, status_category(status)).otherwise(0),
        "redirect_count": F.when(ok, F.coalesce(F.least(redirects, F.lit(MAX_REDIRECTS)), F.lit(0))).otherwise(0),
        "final_domain_changed": F.when(ok, changed.cast("int")).otherwise(0),
    }


def retrieval_features(pages: DataFrame, rules: SuffixRules, url_col: str = "url",
                       keep: tuple = ("row_id",)) -> DataFrame:
    """The four retrieval features from attached crawl results (``attach_pages`` output)."""
    df = rules.add_url_parts(pages, url_col, prefix="__sub_", parts=("site_domain",))
    df = rules.add_url_parts(df, "final_url", prefix="__fin_", parts=("site_domain",))
    cols = retrieval_columns(F.col("success"), F.col("status_code"), F.col("redirect_count"),
                             F.col("__sub_site_domain"), F.col("__fin_site_domain"))
    return df.select(*keep, *[v.cast("int").alias(k) for k, v in cols.items()])
