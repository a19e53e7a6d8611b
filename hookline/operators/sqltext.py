"""Shared fragments for the DuckDB statements that restate queries in SQL.

The statements are tests of the Spark jobs: they compute the same result a
second, independent way over views named like the snapshot tables.
"""

from __future__ import annotations

from hookline.functions.text import decimal_class, digit_class, space_class


def stripped(col: str) -> str:
    ws = space_class()
    return f"regexp_replace({col}, '\\A{ws}+|{ws}+\\z', '', 'g')"


def normalized(col: str) -> str:
    s = stripped(col)
    return f"(CASE WHEN starts_with({s}, 'http://') OR starts_with({s}, 'https://') THEN {s} ELSE 'http://' || {s} END)"


def clean_label(col: str) -> str:
    v = f"TRY_CAST({stripped(col)} AS DOUBLE)"
    return (f"(CASE WHEN isfinite({v}) AND trunc({v}) IN (0, 1) "
            f"THEN CAST(trunc({v}) AS INTEGER) END)")


def entropy_ctes(source: str, key: str, expr: str, name: str = "ent") -> str:
    return f"""{name}_c AS (
  SELECT {key} AS k, ch, count(*)::DOUBLE AS cnt
  FROM (SELECT {key}, unnest(regexp_extract_all({expr}, '(?s).')) AS ch FROM {source})
  GROUP BY ALL),
{name} AS (
  SELECT k, coalesce(-sum((cnt / tot) * log2(cnt / tot)), 0.0) AS entropy
  FROM (SELECT *, sum(cnt) OVER (PARTITION BY k) AS tot FROM {name}_c) GROUP BY k)"""


def lexical_ctes(source: str, key: str, url: str) -> str:
    """CTEs ending in ``lex``: key, u, err and the eight lexical features."""
    d = decimal_class()
    return f"""
lx_b AS (SELECT {key} AS k, {url} AS url, {normalized(url)} AS u FROM {source}),
lx_c AS (SELECT *, regexp_extract(u, '(?s)^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1) AS auth FROM lx_b),
lx_d AS (SELECT *, regexp_replace(regexp_replace(auth, '(?s)^.*@', ''), '\\[[^\\]]*\\]', '', 'g') AS hp FROM lx_c),
lx_e AS (SELECT *, CASE WHEN contains(hp, ':') THEN regexp_extract(hp, '(?s)^[^:]*:(.*)$', 1) END AS port FROM lx_d),
lx_f AS (SELECT *,
  (url IS NULL OR regexp_matches(auth, '\\[[^\\]]*\\z') OR regexp_matches(auth, '\\A[^\\[]*\\]')
   OR coalesce(length(port) > 0 AND (NOT regexp_matches(port, '^[0-9]+$')
        OR length(ltrim(port, '0')) > 5 OR TRY_CAST(port AS BIGINT) > 65535), false)) AS err,
  CASE WHEN regexp_matches(port, '^[0-9]+$') AND length(ltrim(port, '0')) <= 5 THEN TRY_CAST(port AS BIGINT) END AS portnum
  FROM lx_e),
{entropy_ctes('lx_f', 'k', 'u', 'lx_ent')},
lex AS (
  SELECT lx_f.k, u, err,
    CASE WHEN err THEN 0 ELSE length(u) END::INTEGER AS url_length,
    CASE WHEN err THEN 0.0 ELSE len(regexp_extract_all(u, '{digit_class()}')) / greatest(length(u), 1)::DOUBLE END AS digit_ratio,
    CASE WHEN err THEN 0.0 ELSE len(regexp_extract_all(u, '[^A-Za-z0-9:/._\\-]')) / greatest(length(u), 1)::DOUBLE END AS special_char_ratio,
    CASE WHEN err THEN 0.0 ELSE coalesce(lx_ent.entropy, 0.0) END AS url_entropy,
    CASE WHEN NOT err AND regexp_matches(u, '^https?://{d}{{1,3}}\\.{d}{{1,3}}\\.{d}{{1,3}}\\.{d}{{1,3}}') THEN 1 ELSE 0 END AS has_ip_address,
    CASE WHEN NOT err AND contains(u, '@') THEN 1 ELSE 0 END AS has_at_symbol,
    CASE WHEN NOT err AND portnum IS NOT NULL AND length(port) > 0 AND portnum NOT IN (0, 80, 443) THEN 1 ELSE 0 END AS has_non_standard_port,
    CASE WHEN NOT err AND starts_with(u, 'http://') THEN 1 ELSE 0 END AS uses_http
  FROM lx_f LEFT JOIN lx_ent ON lx_ent.k = lx_f.k)"""
