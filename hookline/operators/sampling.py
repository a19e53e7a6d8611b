"""Reproducible sampling, shuffling, splitting and folds without a global sort.

Every random draw is replaced by a seeded hash ``md5(seed:salt:key)``; each
operator has its own salt so successive draws are independent.  Exact ranks
are computed in two levels: rows are bucketed by a hash prefix, bucket sizes
(a small table, bounded by 16^k per group) give each bucket's offset, and
rows are ranked only inside their bucket.  No window ever holds a whole
class, so a class holding most rows still spreads over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42
BUCKET_HEX_CHARS = 4


def seeded_hash(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string")))


def hash_rank(df: DataFrame, part_cols: list[str], key: Column, salt: str, seed: int = DEFAULT_SEED,
              rank_col: str = "rank", bucket_chars: int = BUCKET_HEX_CHARS) -> DataFrame:
    """Add a 1-based rank within ``part_cols`` in seeded-hash order of ``key``.

    Ties in the hash (equal keys) are broken by the key itself.
    """
    h = seeded_hash(key, salt, seed)
    rows = df.withColumn("__h", h).withColumn("__k", key).withColumn("__b", F.substring("__h", 1, bucket_chars))
    counts = rows.groupBy(*part_cols, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*part_cols).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part_cols, "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local = Window.partitionBy(*part_cols, "__b").orderBy("__h", "__k")
    ranked = rows.join(F.broadcast(offsets), [*part_cols, "__b"])
    ranked = ranked.withColumn(rank_col, (F.col("__off") + F.row_number().over(local)).cast("long"))
    return ranked.select(*df.columns, rank_col)


def sample_per_class(df: DataFrame, num_urls: int = 5000, label_col: str = "label",
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """At most ``num_urls`` rows per class, without replacement, reproducibly."""
    ranked = hash_rank(df, [label_col], F.col("row_id"), "sample_per_class", seed, "__r")
    return ranked.filter(F.col("__r") <= num_urls).drop("__r")


def balance_classes(df: DataFrame, label_col: str = "label", seed: int = DEFAULT_SEED) -> DataFrame:
    """Undersample the larger class to the smaller class's size; equal sizes pass through."""
    sizes = {r[label_col]: r["n"] for r in df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2 or len(set(sizes.values())) == 1:
        return df if len(sizes) != 1 else df.limit(0)
    m = min(sizes.values())
    ranked = hash_rank(df, [label_col], F.col("row_id"), "balance_classes", seed, "__r")
    return ranked.filter(F.col("__r") <= m).drop("__r")


def shuffle_rows(df: DataFrame, key_col: str = "row_id", seed: int = DEFAULT_SEED) -> DataFrame:
    """Positions 1..n in a seeded, partitioning-independent order."""
    return hash_rank(df, [], F.col(key_col), "shuffle_rows", seed, "position")


def split_sizes(domains: int, test_size: float = 0.15, val_size: float = 0.10) -> tuple[int, int, int]:
    """Domains per split: ceil(test * D) to test, ceil(val/(1-test) * rest) to val."""
    n_test = math.ceil(test_size * domains)
    rest = domains - n_test
    n_val = math.ceil(val_size / (1 - test_size) * rest)
    return domains - n_test - n_val, n_val, n_test


def split_by_domain(df: DataFrame, domain_col: str = "registered_domain", test_size: float = 0.15,
                    val_size: float = 0.10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign whole domains to train, val or test.

    Distinct domains (checkpointed: a small table reused by two jobs) are
    ranked by seeded hash to find the two cut hashes; every row is then
    assigned by comparing its own domain hash with them, a narrow filter that
    needs no join back and is immune to hot domains.
    """
    from hookline.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    domains = (df.select(F.col(domain_col).alias("__d")).distinct().checkpoint(eager=True)
               .filter(F.col("__d").isNotNull()))
    total = domains.count()
    ranked = hash_rank(domains, [], F.col("__d"), "split_by_domain", seed, "__r")
    _, n_val, n_test = split_sizes(total, test_size, val_size)
    cuts = {r["__r"]: r["__h"] for r in ranked.filter(F.col("__r").isin(n_test, n_test + n_val))
            .select("__r", seeded_hash(F.col("__d"), "split_by_domain", seed).alias("__h")).collect()}
    h = seeded_hash(F.col(domain_col), "split_by_domain", seed)
    test_cut = cuts.get(n_test)
    val_cut = cuts.get(n_test + n_val)
    split = F.lit("train")
    if val_cut is not None:
        split = F.when(h <= F.lit(val_cut), F.lit("val")).otherwise(split)
    if test_cut is not None:
        split = F.when(h <= F.lit(test_cut), F.lit("test")).otherwise(split)
    return df.withColumn("split", F.when(F.col(domain_col).isNotNull(), split))


def stratified_folds(df: DataFrame, k: int = 10, label_col: str = "label",
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Fold 1..k per row so each class spreads evenly (sizes differ by at most one)."""
    ranked = hash_rank(df, [label_col], F.col("row_id"), "stratified_folds", seed, "__r")
    return ranked.withColumn("fold", (F.pmod(F.col("__r") - 1, F.lit(k)) + 1).cast("int")).drop("__r")


SPLIT_PAIRS = [("train-val", "train", "val"), ("train-test", "train", "test"), ("val-test", "val", "test")]


def audit_split_overlap(df: DataFrame, domain_col: str = "registered_domain", split_col: str = "split",
                        examples: int = 5) -> DataFrame:
    """Domains shared by each pair of splits, with a few train/test examples.

    One aggregate per domain (which splits it occurs in; a NULL domain never
    counts), one global count, and a bounded top-N for the examples.
    """
    known = F.col(domain_col).isNotNull()
    per_domain = df.groupBy(domain_col).agg(
        *[F.max(F.when(known, F.col(split_col) == s)).alias(f"__in_{s}") for s in ("train", "val", "test")])
    counts = per_domain.agg(*[F.count_if(F.col(f"__in_{a}") & F.col(f"__in_{b}")).alias(f"__{a}_{b}")
                              for _, a, b in SPLIT_PAIRS])
    sample = [r[0] for r in per_domain.filter(F.col("__in_train") & F.col("__in_test"))
              .select(domain_col).orderBy(domain_col).limit(examples).collect()]
    pairs = ", ".join(f"'{name}', __{a}_{b}" for name, a, b in SPLIT_PAIRS)
    stacked = counts.select(F.expr(f"stack({len(SPLIT_PAIRS)}, {pairs}) AS (pair, shared_domains)"))
    ex = F.array(*[F.lit(x) for x in sample]).cast("array<string>")
    return stacked.select("pair", F.col("shared_domains").cast("long").alias("shared_domains"),
                          F.when(F.col("pair") == "train-test", ex)
                          .otherwise(F.array().cast("array<string>")).alias("examples"))


def dataset_summary(df: DataFrame, split_col: str = "split", label_col: str = "label",
                    domain_col: str = "registered_domain") -> DataFrame:
    """Rows, class counts and distinct domains per split and overall (split NULL)."""
    return (df.rollup(split_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label_col) == 1).alias("phishing"),
        F.count_if(F.col(label_col) == 0).alias("legitimate"),
        F.count_distinct(F.col(domain_col)).alias("distinct_domains")))


# ---- The same draws stated in SQL (one global ranking over the same md5 order) ----

def _hash_sql(salt: str, key: str, seed: int = DEFAULT_SEED) -> str:
    return f"md5('{seed}:{salt}:' || CAST({key} AS VARCHAR))"


def sample_per_class_sql(num_urls: int = 5000) -> str:
    from hookline.operators.corpus import dedup_urls_sql
    h = _hash_sql("sample_per_class", "row_id")
    return f"""WITH d AS ({dedup_urls_sql()})
SELECT row_id, url, label FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY {h}, row_id) AS r FROM d) WHERE r <= {num_urls}"""


def shuffle_rows_sql() -> str:
    h = _hash_sql("shuffle_rows", "row_id")
    return f"SELECT row_id, row_number() OVER (ORDER BY {h}, row_id) AS position FROM url_feed"


def balance_classes_sql() -> str:
    from hookline.operators.corpus import dedup_urls_sql
    h = _hash_sql("balance_classes", "row_id")
    return f"""WITH d AS ({dedup_urls_sql()}),
sizes AS (SELECT label, count(*) AS n FROM d GROUP BY label),
m AS (SELECT min(n) AS m, count(DISTINCT n) AS k FROM sizes)
SELECT row_id, label FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY {h}, row_id) AS r FROM d)
WHERE r <= (SELECT CASE WHEN k = 1 THEN 9223372036854775807 ELSE m END FROM m)"""
