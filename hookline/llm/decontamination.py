"""Finding benchmark passages in training documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document contains a
window only if it contains every shingle (a few consecutive words) of it, so one
necessary shingle per window is enough to find all candidates. The job picks the
shingle that is rarest in the documents, which keeps the candidates few. Each
candidate then has to fit into the document by position and length, and the
document's words at that place are compared with the window word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.llm.columns import ascii_lower, small_side, spare_name, split_words
from hookline.session import staged

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# Words are runs of ASCII letters, digits and all characters beyond ASCII.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
# A document is contaminated if at least one word in twenty lies in a benchmark window.
CONTAMINATED_SHARE = 20


def _words(text: str) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def _shingles(words: str, size: int) -> Column:
    """Fingerprints of ``size`` consecutive words, one per start position."""
    starts = F.slice(F.col(words), 1, F.greatest(F.lit(0), F.size(words) - size + 1))
    return F.transform(starts, lambda word, i: F.xxhash64(
        F.lit(size), word, *[F.get(F.col(words), i + k) for k in range(1, size)]))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of ``benchmark(item_id, text)``: words joined by spaces, length, item ids.

    An item with fewer words than a window is one window; an item without words has none.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("words"))
    count = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), count - window_words + 1))
    windows = F.transform(starts, lambda i: F.slice("words", i, window_words))
    return (words.filter(count > 0)
            .select("item_id", F.explode(windows).alias("words"))
            .groupBy(F.array_join("words", " ").alias("window"))
            .agg(F.first(F.size("words")).alias("length"), F.collect_set("item_id").alias("items")))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                            shingle_words: int = SHINGLE_WORDS, name: str = "found") -> DataFrame:
    """Every row of ``docs`` with the benchmark passages that its text contains.

    Adds the column ``name``, a struct of ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (sorted ids of the items with occurring windows) and ``contaminated``.

    A null or empty text has no words and no hits. Repeated rows each get their own
    result. Items with a null id count for hits but have no id to list. An existing
    column of that name is replaced; all others stay.
    """
    docs = docs.drop(name)
    own = [F.col(f"`{c}`") for c in docs.columns]
    keyed, n_words = F.xxhash64("doc_id", "text"), F.size(_words("text"))
    windows = staged(benchmark_windows(benchmark, window_words), "benchmark_windows")
    size = F.least(F.lit(shingle_words), F.col("length"))
    sizes = [row[0] for row in windows.select(size.cast("int")).distinct().collect()]
    if not sizes:
        return docs.select(*own, _found(n_words, F.lit(0), _no_items()).alias(name))

    parts = None
    for n in sizes:
        part = (windows.filter(size == n).select("window", "length", F.split("window", " ").alias("words"))
                .select("window", "length", F.posexplode(_shingles("words", n)).alias("offset", "shingle")))
        parts = part if parts is None else parts.unionAll(part)
    parts = staged(parts, "benchmark_shingles")
    wanted = small_side(parts.select("shingle").distinct())

    # Outer explodes keep Spark from adding a filter that splits every text a second time.
    words = docs.select(keyed.alias("key"), _words("text").alias("words"))
    places = None
    for n in sizes:
        found = (words.select("key", F.size("words").alias("n_words"), _shingles("words", n).alias("shingles"))
                 .select("key", "n_words", F.posexplode_outer("shingles").alias("place", "shingle"))
                 .join(wanted, "shingle"))
        places = found if places is None else places.unionAll(found)
    places = staged(places, "shingle_places")

    # The rarest shingle stands for its window; a window that lacks any shingle cannot occur.
    rarity = places.groupBy("shingle").agg(F.count("*").alias("n"))
    prefix = (parts.join(rarity, "shingle", "left").groupBy("window", "length")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"))
              .filter("rarest.n > 0")
              .select("window", "length", "rarest.shingle", "rarest.offset")
              .join(windows.select("window", "items"), "window"))
    prefix = small_side(staged(prefix, "window_prefixes"))
    start = F.col("place") - F.col("offset")
    near = (places.join(prefix, "shingle")
            .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
            .groupBy("key")
            .agg(F.collect_set(F.struct(start.alias("start"), "length", "window", "items")).alias("near")))
    near = staged(near, "window_candidates")

    # Only texts with candidates are split again, before the join so that each is split once.
    suspects = (docs.select(keyed.alias("key"), "text").join(small_side(near.select("key")), "key", "left_semi")
                .select("key", _words("text").alias("words")).dropDuplicates(["key"]).join(near, "key"))
    verdicts = _verify(suspects)
    key, count = spare_name(docs, "text_key"), spare_name(docs, "text_words")
    hit_key, hit, items = (spare_name(docs, c) for c in ("hit_key", "hit_words", "hit_items"))
    verdicts = verdicts.toDF(hit_key, hit, items)
    return (docs.withColumns({key: keyed, count: n_words})
            .join(verdicts, F.col(key) == F.col(hit_key), "left")
            .select(*own, _found(F.col(count), F.coalesce(hit, F.lit(0)), F.coalesce(items, _no_items())).alias(name)))


def _verify(suspects: DataFrame) -> DataFrame:
    """Keep candidates whose words are really there, and count the words they cover."""
    real = F.filter("near", lambda c: F.array_join(
        F.slice("words", c["start"] + 1, c["length"]), " ") == c["window"])
    covered = F.flatten(F.transform("real", lambda c: F.sequence(c["start"], c["start"] + c["length"] - 1)))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("real", lambda c: c["items"]))))
    return (suspects.select("key", real.alias("real"))
            .select("key", F.size(F.array_distinct(covered)).alias("hit"), items.alias("items")))


def _no_items() -> Column:
    return F.array().cast("array<string>")


def _found(n_words: Column, n_hit: Column, items: Column) -> Column:
    return F.struct(n_words.cast("long").alias("n_words"), n_hit.cast("long").alias("n_hit"), items.alias("items"),
                    ((n_hit > 0) & (n_hit * CONTAMINATED_SHARE >= n_words)).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their own columns.

    Null and empty texts stay, and without benchmark items every row does.
    """
    name = spare_name(docs, "found")
    found = find_benchmark_passages(docs, benchmark, name=name)
    return found.filter(~F.col(name)["contaminated"]).drop(name)
