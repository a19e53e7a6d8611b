"""Monitoring reports over the feeds: site risk, feed quality, domain profile, holdout overlap, domain age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.functions.domains import same_domain
from hookline.functions.text import count_matches, digit_class, digit_pattern, shannon_entropy, strip_ws
from hookline.functions.urls import normalize_url, simple_host
from hookline.session import staged

# First day of each band of domain age; -1 stands for an unknown age.
AGE_BANDS = (-1, 0, 30, 90, 180, 365, 1825, 3650)


def site_risk_summary(url_feed: DataFrame) -> DataFrame:
    """Hosts ranked by how suspicious their URLs look.

    Per host: URL count, mean character entropy, mean digit ratio and the
    share of plain-HTTP URLs, ordered by mean entropy.  A single hash
    aggregate; partial aggregation keeps hot hosts cheap.
    """
    u = normalize_url(F.col("url"))
    rows = url_feed.filter(F.col("url").isNotNull()).select(u.alias("u"))
    n = F.greatest(F.length("u"), F.lit(1)).cast("double")
    per_row = rows.select(
        simple_host(F.col("u")).alias("host"),
        shannon_entropy(F.col("u")).alias("entropy"),
        (count_matches(F.col("u"), digit_pattern()) / n).alias("digit_ratio"),
        F.col("u").startswith("http://").cast("double").alias("is_http"),
    )
    return (per_row.groupBy("host")
            .agg(F.count(F.lit(1)).alias("url_count"),
                 F.avg("entropy").alias("mean_entropy"),
                 F.avg("digit_ratio").alias("mean_digit_ratio"),
                 F.avg("is_http").alias("http_share"))
            .orderBy(F.desc("mean_entropy"), F.asc("host")))


def site_risk_summary_sql() -> str:
    """The site risk summary stated in SQL over a view named url_feed."""
    from hookline.operators.sqltext import entropy_ctes, normalized
    u = normalized("url")
    return f"""
WITH r AS (SELECT row_number() OVER () AS id, {u} AS u FROM url_feed WHERE url IS NOT NULL),
{entropy_ctes('r', 'id', 'u')},
h AS (
  SELECT lower(split_part(regexp_replace(regexp_extract(u, '(?s)^.*?://([^/?#]*)', 1), '(?s)^.*@', ''), ':', 1)) AS host,
         coalesce(ent.entropy, 0.0) AS entropy,
         len(regexp_extract_all(u, '{digit_class()}')) / greatest(length(u), 1)::DOUBLE AS digit_ratio,
         CASE WHEN starts_with(u, 'http://') THEN 1.0 ELSE 0.0 END AS is_http
  FROM r LEFT JOIN ent ON ent.k = r.id)
SELECT host, count(*)::BIGINT AS url_count, avg(entropy) AS mean_entropy,
       avg(digit_ratio) AS mean_digit_ratio, avg(is_http) AS http_share
FROM h GROUP BY host ORDER BY mean_entropy DESC, host ASC
"""


def feed_quality_report(url_feed: DataFrame) -> DataFrame:
    """Per feed: rows, missing, unparseable, invalid, badly labelled and repeated URLs, seen range.

    One hash aggregate per feed plus one per (feed, url) for the repeats;
    both combine map-side.
    """
    from hookline.functions.urls import parse_error
    from hookline.operators.corpus import clean_label, is_valid_url
    url = F.col("url")
    trimmed = strip_ws(url)
    per_row = url_feed.select(
        "feed", "seen_at", url.isNull().alias("__null"),
        (url.isNotNull() & parse_error(url, normalize_url(url))).alias("__bad"),
        (url.isNotNull() & ~is_valid_url(trimmed)).alias("__invalid"),
        clean_label(F.col("label")).isNull().alias("__badlabel"), trimmed.alias("__t"))
    base = per_row.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("__null").alias("null_urls"),
        F.count_if("__bad").alias("unparseable_urls"), F.count_if("__invalid").alias("invalid_urls"),
        F.count_if("__badlabel").alias("bad_labels"), F.count_if(~F.col("__null")).alias("__nonnull"),
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))
    distinct = (per_row.filter(~F.col("__null")).groupBy("feed", "__t").agg(F.lit(1).alias("__one"))
                .groupBy("feed").agg(F.count(F.lit(1)).alias("__distinct")))
    out = base.join(distinct, "feed", "left")
    return out.select("feed", "rows", "null_urls", "unparseable_urls", "invalid_urls", "bad_labels",
                      (F.col("__nonnull") - F.coalesce(F.col("__distinct"), F.lit(0))).alias("repeat_rows"),
                      "first_seen", "last_seen").orderBy("feed")


def domain_profile(url_feed: DataFrame, rules, whois: DataFrame, dns: DataFrame, as_of) -> DataFrame:
    """Per registered domain: URL rows, distinct URLs, phishing rows, WHOIS age and DNS presence.

    URL rows are aggregated per domain first (map-side combine absorbs hot
    domains), then the much smaller domain table is joined to WHOIS and DNS.
    """
    from hookline.operators.corpus import clean_label
    from hookline.operators.enrich import dns_features, whois_features
    rows = url_feed.select("url", clean_label(F.col("label")).alias("__label")).filter(
        F.col("url").isNotNull() & F.col("__label").isNotNull())
    rows = rules.add_url_parts(rows, "url", parts=("registered_domain",))
    per_url = rows.groupBy("registered_domain", strip_ws(F.col("url")).alias("__t")).agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(F.col("__label") == 1).alias("__p"))
    per_domain = per_url.groupBy("registered_domain").agg(
        F.sum("__n").alias("url_rows"), F.count(F.lit(1)).alias("distinct_urls"), F.sum("__p").alias("phishing_rows"))
    enriched = whois_features(per_domain, whois, as_of, domain_col="registered_domain", error_col=None)
    enriched = dns_features(enriched, dns, domain_col="registered_domain", error_col=None)
    return enriched.select("registered_domain", F.col("url_rows").cast("long"), "distinct_urls",
                           F.col("phishing_rows").cast("long"), "domain_age_days", "whois_data_available",
                           "has_ns_record", "num_name_servers").orderBy(F.desc("phishing_rows"), "registered_domain")


def holdout_domain_overlap(holdout_feed: DataFrame, url_feed: DataFrame, rules) -> DataFrame:
    """Per feed, how many of the holdout's registered domains the corpus already holds.

    The row with a NULL feed covers all feeds together. Rows without a URL have no
    domain; hosts without a registered domain share the empty one. With an empty
    holdout the share is NULL.
    """
    def domains(rows: DataFrame, *keep: str) -> DataFrame:
        rows = rows.filter(F.col("url").isNotNull()).select("url", *keep)
        return rules.add_url_parts(rows, "url", parts=("registered_domain",)).select("registered_domain", *keep).distinct()

    held = staged(domains(holdout_feed), "holdout_domains")
    shared = same_domain(F.col("registered_domain"), F.col("__held"))
    seen = staged(domains(url_feed, "feed").join(held.withColumnRenamed("registered_domain", "__held"), shared, "left_semi"),
                  "seen_domains")
    per_feed = (url_feed.filter(F.col("feed").isNotNull()).select("feed").distinct()
                .join(seen.groupBy("feed").agg(F.count(F.lit(1)).alias("n")), "feed", "left"))
    overall = seen.agg(F.lit(None).cast("string").alias("feed"), F.count_distinct("registered_domain").alias("n"))
    size = F.lit(held.count()).cast("long")
    n = F.coalesce("n", F.lit(0)).cast("long")
    return per_feed.unionByName(overall).select("feed", size.alias("holdout_domains"), n.alias("seen_domains"),
                                                F.when(size > 0, n / size).alias("seen_share"))


def domain_age_risk_curve(rows: DataFrame, starts: tuple[int, ...] = AGE_BANDS) -> DataFrame:
    """Phishing share per band of ``domain_age_days``; a band begins at its start, in days."""
    age = F.col("domain_age_days")
    band = F.greatest(*[F.when(age >= s, F.lit(s)) for s in starts])
    phishing = F.count_if(F.col("label") == 1)
    return rows.groupBy(band.alias("min_age_days")).agg(
        F.count(F.lit(1)).alias("urls"), phishing.alias("phishing"), (phishing / F.count(F.lit(1))).alias("phishing_share"))


def feed_quality_report_sql() -> str:
    """The feed quality report stated in SQL over a view named url_feed."""
    from hookline.operators.sqltext import clean_label, lexical_ctes, stripped
    t = stripped("url")
    return f"""WITH {lexical_ctes('url_feed', 'row_id', 'url')},
r AS (
  SELECT f.feed, f.seen_at, f.url IS NULL AS is_null, f.url IS NOT NULL AND lex.err AS bad,
         f.url IS NOT NULL AND NOT coalesce((starts_with({t}, 'http://') OR starts_with({t}, 'https://'))
                                             AND length({t}) > 10, false) AS invalid,
         {clean_label('f.label')} IS NULL AS bad_label, {t} AS trimmed
  FROM url_feed f JOIN lex ON lex.k = f.row_id)
SELECT feed, count(*)::BIGINT AS rows, count(*) FILTER (WHERE is_null)::BIGINT AS null_urls,
       count(*) FILTER (WHERE bad)::BIGINT AS unparseable_urls, count(*) FILTER (WHERE invalid)::BIGINT AS invalid_urls,
       count(*) FILTER (WHERE bad_label)::BIGINT AS bad_labels,
       (count(*) FILTER (WHERE NOT is_null) - count(DISTINCT trimmed))::BIGINT AS repeat_rows,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM r GROUP BY feed ORDER BY feed"""
