"""Building the labelled URL corpus: validity, labels, feed merge and dedup.

"First" always means the smallest ``row_id``; keep-first dedups are hash
aggregates with ``min_by`` so duplicates collapse map-side before the
shuffle, which also defuses hot keys (one URL repeated a million times
becomes one partial row per task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.functions.text import strip_ws

PHISHING_FEEDS = ("verified", "line")
LEGITIMATE_FEEDS = ("zip_rank", "csv_rank")
MIXED_FEEDS = ("list",)


# A cast alone would also take Java's forms, such as "1d" and "0F".
DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def is_valid_url(url: Column) -> Column:
    """Starts with http:// or https:// (case-sensitive) and has more than 10 characters."""
    ok = (url.startswith("http://") | url.startswith("https://")) & (F.length(url) > 10)
    return F.coalesce(ok, F.lit(False))


def filter_valid_urls(df: DataFrame, url_col: str = "url") -> DataFrame:
    return df.filter(is_valid_url(F.col(url_col)))


def clean_label(raw: Column) -> Column:
    """Raw label text to 0/1: parse as a number, truncate toward zero, else NULL.

    One chain with each step used once (what is no decimal number becomes NULL, the
    cast to int truncates, the map keeps only 0 and 1), so it stays small inside filters.
    """
    number = F.regexp_extract(strip_ws(raw.cast("string")), DECIMAL, 0).try_cast("double")
    return F.try_element_at(F.create_map(F.lit(0), F.lit(0), F.lit(1), F.lit(1)), number.try_cast("int"))


def clean_labels(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Replace the raw label with its 0/1 value; drop rows that do not clean."""
    out = df.withColumn(label_col, clean_label(F.col(label_col)))
    return out.filter(F.col(label_col).isNotNull())


def feed_class(feed: Column, raw_label: Column) -> Column:
    """Class implied by the feed; the mixed list feed uses its cleaned label."""
    return (F.when(feed.isin(*PHISHING_FEEDS), F.lit(1))
            .when(feed.isin(*LEGITIMATE_FEEDS), F.lit(0))
            .when(feed.isin(*MIXED_FEEDS), clean_label(raw_label)))


def tagged_feed_urls(url_feed: DataFrame) -> DataFrame:
    """(row_id, url, label) for every feed row with a class; url trimmed, NULL skipped."""
    return (url_feed
            .select("row_id", strip_ws(F.col("url")).alias("url"),
                    feed_class(F.col("feed"), F.col("label")).alias("label"))
            .filter(F.col("url").isNotNull() & F.col("label").isNotNull()))


def merge_feeds(tagged: DataFrame) -> DataFrame:
    """One row per distinct (url, label) with its first row_id and copy count."""
    return (tagged.groupBy("url", "label")
            .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies")))


def resolve_label_conflicts(merged: DataFrame) -> DataFrame:
    """One row per url: phishing wins; ``conflict`` marks urls seen in both classes."""
    return (merged.groupBy("url")
            .agg(F.max("label").alias("label"),
                 (F.min("label") != F.max("label")).alias("conflict")))


def count_conflicts(resolved: DataFrame) -> int:
    """The overlap between classes, as the collector reports it."""
    return resolved.filter("conflict").count()


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Rename columns to their trimmed lower-case names and insist on ``required``."""
    renamed = df.toDF(*[c.strip().lower() for c in df.columns])
    missing = [c for c in required if c not in renamed.columns]
    if missing:
        raise ValueError(f"input lacks required column(s): {', '.join(missing)}")
    return renamed


def read_labelled_urls(df: DataFrame) -> DataFrame:
    """Labelled URLs with stripped url and 0/1 label; NULL urls and bad labels dropped."""
    df = require_columns(df, ["url", "label"])
    cols = ["row_id"] if "row_id" in df.columns else []
    out = df.select(*cols, strip_ws(F.col("url")).alias("url"),
                    clean_label(F.col("label")).alias("label"))
    return out.filter(F.col("url").isNotNull() & F.col("label").isNotNull())


def dedup_key(url: Column, mode: str = "load") -> Column:
    if mode == "load":
        return url
    if mode == "preprocess":
        return F.lower(strip_ws(url))
    raise ValueError("mode must be 'load' or 'preprocess'")


def dedup_urls(df: DataFrame, mode: str = "load") -> DataFrame:
    """Keep the first row (smallest row_id) per url key, whatever its label."""
    keep = [c for c in df.columns]
    first = F.min_by(F.struct(*[F.col(c) for c in keep]), F.col("row_id"))
    return (df.withColumn("__key", dedup_key(F.col("url"), mode))
            .groupBy("__key").agg(first.alias("__first"))
            .select("__first.*"))


# ---- The same queries stated in SQL (DuckDB, views named like the tables) ----

FILTER_VALID_URLS_SQL = """
SELECT row_id, url FROM url_feed
WHERE (starts_with(url, 'http://') OR starts_with(url, 'https://')) AND length(url) > 10
"""


def clean_labels_sql() -> str:
    from hookline.operators.sqltext import clean_label
    return f"SELECT row_id, {clean_label('label')} AS label FROM url_feed WHERE {clean_label('label')} IS NOT NULL"


def _tagged_sql() -> str:
    from hookline.operators.sqltext import clean_label, stripped
    return f"""tagged AS (
  SELECT row_id, {stripped('url')} AS url,
         CASE WHEN feed IN ('verified', 'line') THEN 1 WHEN feed IN ('zip_rank', 'csv_rank') THEN 0
              WHEN feed = 'list' THEN {clean_label('label')} END AS label
  FROM url_feed),
merged AS (
  SELECT url, label, min(row_id) AS first_row_id, count(*) AS copies
  FROM tagged WHERE url IS NOT NULL AND label IS NOT NULL GROUP BY url, label)"""


def merge_feeds_sql() -> str:
    return f"WITH {_tagged_sql()} SELECT * FROM merged"


def resolve_label_conflicts_sql() -> str:
    return f"""WITH {_tagged_sql()}
SELECT url, max(label) AS label, min(label) <> max(label) AS conflict FROM merged GROUP BY url"""


def read_labelled_urls_sql() -> str:
    from hookline.operators.sqltext import clean_label, stripped
    return f"""SELECT row_id, {stripped('url')} AS url, {clean_label('label')} AS label FROM url_feed
WHERE url IS NOT NULL AND {clean_label('label')} IS NOT NULL"""


def dedup_urls_sql(mode: str = "load") -> str:
    from hookline.operators.sqltext import stripped
    key = "url" if mode == "load" else f"lower({stripped('url')})"
    return f"""WITH r AS ({read_labelled_urls_sql()})
SELECT row_id, url, label FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY row_id) AS rn FROM r) WHERE rn = 1"""
