"""Feed readers: the verified feed, the line feed, ranked domain lists and URL lists.

Each reader takes a DataFrame (so any Spark source works) and applies the
feed's own rules; file-format entry points read the raw snapshot formats.
"Take the first N" is a bounded top-N by the feed's ordinal, never a sort of
the whole feed.
"""

from __future__ import annotations

import io
import itertools
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.functions.text import strip_ws

DEFAULT_LIMIT = 5000
LINES_AT_ONCE = 10_000
VERIFIED_FLAGS = ("yes", "true")


def read_verified_feed(entries: DataFrame, limit: int = DEFAULT_LIMIT, order_col: str = "entry_id") -> DataFrame:
    """First ``limit`` entries by ordinal, then only those flagged verified; label 1."""
    first = entries.orderBy(order_col).limit(limit)
    kept = first.filter(F.col("verified").isin(*VERIFIED_FLAGS) & F.col("url").isNotNull())
    return kept.select(order_col, "url", F.lit(1).alias("label"))


def read_line_feed(lines: DataFrame, limit: int = DEFAULT_LIMIT, order_col: str = "row_id") -> DataFrame:
    """Stripped lines starting with 'http', then the first ``limit`` of them; label 1."""
    stripped = lines.select(order_col, strip_ws(F.col("url")).alias("url"))
    kept = stripped.filter(F.col("url").isNotNull() & F.col("url").startswith("http"))
    return kept.orderBy(order_col).limit(limit).select(order_col, "url", F.lit(1).alias("label"))


def read_ranked_domains(ranked: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The top ``limit`` ranks; non-blank domains become https URLs with label 0."""
    top = ranked.orderBy("rank").limit(limit)
    domain = strip_ws(F.col("domain"))
    return (top.filter(domain.isNotNull() & (domain != ""))
            .select("rank", F.concat(F.lit("https://"), domain).alias("url"), F.lit(0).alias("label")))


def read_url_list(rows: DataFrame, label: int = 1, keep: tuple = ("row_id",)) -> DataFrame:
    """Every non-NULL url as stored, with the class the caller supplies."""
    return rows.filter(F.col("url").isNotNull()).select(*keep, "url", F.lit(label).alias("label"))


def read_verified_json(spark: SparkSession, path: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """A JSON array of {url, verified} objects, in file order."""
    raw = spark.read.text(path, wholetext=True)
    items = raw.select(F.posexplode(F.from_json("value", "array<struct<url:string,verified:string>>")))
    entries = items.select(F.col("pos").alias("entry_id"), "col.url", "col.verified")
    return read_verified_feed(entries, limit)


def _file_ordinal(df: DataFrame) -> DataFrame:
    """An ordinal that increases in file order (not consecutive), for "first N" reads.

    Splits of a file are numbered in order, so the ordinal needs no sort or
    single-task window.
    """
    return df.withColumn("row_id", F.monotonically_increasing_id())


def read_line_text(spark: SparkSession, path: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """A text file with one URL per line."""
    lines = _file_ordinal(spark.read.text(path).select(F.col("value").alias("url")))
    return read_line_feed(lines, limit)


def read_ranked_csv(spark: SparkSession, path: str, limit: int = DEFAULT_LIMIT,
                    header: bool = False, domain_col: str | None = None) -> DataFrame:
    """A ranked domain CSV: headerless ``rank,domain`` or a header naming the domain column."""
    raw = spark.read.csv(path, header=header)
    if header:
        domain = F.col(domain_col or "Domain")
        rows = _file_ordinal(raw.select(domain.alias("domain"))).withColumnRenamed("row_id", "rank")
        return read_ranked_domains(rows, limit)
    rows = raw.select(F.col("_c0").cast("long").alias("rank"), F.col("_c1").alias("domain"))
    return read_ranked_domains(rows.filter(F.col("rank").isNotNull()), limit)


def read_url_list_csv(spark: SparkSession, path: str, label: int = 1) -> DataFrame:
    """A CSV with a url column (``url``, else ``URL``, else the first column)."""
    raw = spark.read.csv(path, header=True)
    col = "url" if "url" in raw.columns else ("URL" if "URL" in raw.columns else raw.columns[0])
    return read_url_list(raw.select(F.col(col).alias("url")), label, keep=())


# ---- The same readers stated in SQL (DuckDB, views named like the tables) ----

READ_VERIFIED_FEED_SQL = f"""
SELECT entry_id, url, 1 AS label FROM (SELECT * FROM holdout_feed ORDER BY entry_id LIMIT {DEFAULT_LIMIT})
WHERE verified IN ('yes', 'true') AND url IS NOT NULL
"""


def read_line_feed_sql() -> str:
    from hookline.operators.sqltext import stripped
    return f"""SELECT row_id, url, 1 AS label FROM (
  SELECT row_id, {stripped('url')} AS url FROM url_feed WHERE feed = 'line' AND url IS NOT NULL)
WHERE starts_with(url, 'http') ORDER BY row_id LIMIT {DEFAULT_LIMIT}"""


def read_ranked_domains_sql() -> str:
    from hookline.operators.sqltext import stripped
    d = stripped("domain")
    return f"""SELECT rank, 'https://' || {d} AS url, 0 AS label
FROM (SELECT * FROM ranked_domains ORDER BY rank LIMIT {DEFAULT_LIMIT})
WHERE domain IS NOT NULL AND {d} <> ''"""


READ_URL_LIST_SQL = "SELECT row_id, url, 1 AS label FROM url_feed WHERE feed = 'list' AND url IS NOT NULL"


def _unzip_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the lines of each archive's first member, and hand them on while it is still being read."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                names = archive.namelist()
                if not names:
                    continue
                with archive.open(names[0]) as member:
                    lines = enumerate(member, start=1)
                    while part := list(itertools.islice(lines, LINES_AT_ONCE)):
                        yield pd.DataFrame({"path": path, "line_no": [n for n, _ in part], "line": [
                            line.decode("utf-8", errors="replace").rstrip("\r\n") for _, line in part]})


def read_ranked_zip(spark: SparkSession, path: str, limit: int | None = None) -> DataFrame:
    """Domain lists in zip archives as https URLs with label 0, one per ``rank,domain`` line.

    Only the first member of an archive is read, as a stream. ``limit`` keeps the first lines of each
    archive. A blank domain gives a bare ``https://``; a line without a comma is left out.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    lines = files.mapInPandas(_unzip_lines, "path string, line_no long, line string")
    if limit is not None:
        lines = lines.filter(F.col("line_no") <= limit)
    parts = F.split(F.col("line"), ",")
    return lines.filter(F.size(parts) >= 2).select(
        strip_ws(parts[0]).try_cast("long").alias("rank"), F.concat(F.lit("https://"), strip_ws(parts[1])).alias("url"), F.lit(0).alias("label"))


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """A labelled URL CSV whose header names may be padded or upper case; needs url and label."""
    from hookline.operators.corpus import read_labelled_urls
    raw = spark.read.options(header="true", escape='"', multiLine="true").csv(path)
    return read_labelled_urls(raw)
