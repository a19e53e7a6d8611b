"""Linking documents whose word n-gram sets are similar, by a prefix-tree join.

All n-grams have one global order: common ones last, the others by hash. Two sets that
are similar enough share an n-gram among the first few of each, so only such sets can
meet. Pairs that meet are checked against a bound from small histograms. What is left
falls into tight groups, and the sets of a group go into a prefix tree. Each set then
walks the tree once: sets with equal beginnings share the overlap counted so far, and a
branch is left as soon as its remaining length cannot reach the required overlap, or
when all sets below it are known to be connected already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.columns import small_side, spare_name
from hookline.llm.components import connected_components
from hookline.llm.wordhash import hash_words, join_hashes, mix, text_slices
from hookline.session import staged

WORDS = 5
SIMILARITY = 80
COUNTERS = 1 << 22
COUNTER_PARTS = 64
# Up to so many sets that share an n-gram are compared in pairs; larger crowds meet in a tree.
BUCKET_SETS = 100
# N-grams in one block of a group; a tree holds at most two blocks, some 100 MB.
TREE_NGRAMS = 500_000


def ngram_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct n-grams; fewer words than ``width`` are one n-gram."""
    words = hash_words(column)
    grams = join_hashes(words.hashes, width)
    sets = []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        count = end - start
        if 0 < count < width:
            sets.append(join_hashes(words.hashes[start:end], count))
        else:
            sets.append(np.unique(grams[start:max(start, end - width + 1)]))
    return sets


def required_overlap(size: int, other: int, similarity: int) -> int:
    """Smallest overlap of two sets with at least ``similarity`` percent of their union in common."""
    return -(-similarity * (size + other) // (100 + similarity))


def histogram(grams: np.ndarray) -> bytes:
    """How many n-grams fall into each of about a quarter as many cells as there are n-grams."""
    cells = 1 << max(3, int(len(grams)).bit_length() - 2)
    return np.minimum(np.bincount((grams % np.uint64(cells)).astype(int), minlength=cells), 255).astype(np.uint8).tobytes()


def most_in_common(left: bytes, right: bytes) -> int:
    """An upper bound of the overlap of two sets, from their histograms."""
    one, two = (np.frombuffer(h, np.uint8).astype(np.int32) for h in (left, right))
    if (one == 255).any() or (two == 255).any():
        return 1 << 30
    cells = min(len(one), len(two))
    return int(np.minimum(one.reshape(-1, cells).sum(0), two.reshape(-1, cells).sum(0)).sum())


class _Branch:
    """A run of n-grams in the tree, with the sizes and the component of the sets below it."""

    __slots__ = ("run", "below", "ends", "least", "most", "owner")

    def __init__(self, run: list[int], size: int, owner: int):
        self.run, self.below, self.ends, self.least, self.most, self.owner = run, {}, [], size, size, owner


class PrefixTree:
    """Ordered sets in a compressed trie, joined one by one with those already there."""

    def __init__(self, similarity: int):
        self.similarity, self.parents, self.sizes = similarity, [], []
        self.root = _Branch([], 1 << 30, -1)

    def component(self, item: int) -> int:
        while self.parents[item] != item:
            self.parents[item] = self.parents[self.parents[item]]
            item = self.parents[item]
        return item

    def add(self, grams: list[int]) -> list[tuple[int, int]]:
        """Insert a set and return links that connect it with similar ones; no link is missed,
        except between sets that other links connect already."""
        item = len(self.parents)
        self.parents.append(item)
        self.sizes.append(len(grams))
        links = self._similar(item, grams)
        self._insert(item, grams)
        return links

    def _similar(self, item: int, grams: list[int]) -> list[tuple[int, int]]:
        own, size, links = set(grams), len(grams), []
        waiting = [(branch, 0, 0) for branch in self.root.below.values()]
        while waiting:
            branch, overlap, depth = waiting.pop()
            if branch.owner >= 0 and self.component(branch.owner) == self.component(item):
                continue
            need = required_overlap(size, branch.least, self.similarity)
            for start in range(0, len(branch.run), 64):
                part = branch.run[start:start + 64]
                overlap += sum(map(own.__contains__, part))
                depth += len(part)
                # What both sets have passed without meeting cannot be made up for.
                if overlap + min(size - overlap, branch.most - depth) < need:
                    break
            else:
                for other in branch.ends:
                    if overlap >= required_overlap(size, self.sizes[other], self.similarity):
                        one, two = self.component(item), self.component(other)
                        if one != two:
                            self.parents[one] = two
                            links.append((item, other))
                waiting += [(child, overlap, depth) for child in branch.below.values()]
        return links

    def _insert(self, item: int, grams: list[int]) -> None:
        size, at, branch = len(grams), 0, self.root
        while at < size:
            child = branch.below.get(grams[at])
            if child is None:
                child = branch.below[grams[at]] = _Branch(grams[at:], size, item)
                child.ends.append(item)
                return
            same = 0
            for same, gram in enumerate(child.run):
                if at + same >= size or grams[at + same] != gram:
                    break
            else:
                same = len(child.run)
            if same < len(child.run):
                lower = _Branch(child.run[same:], child.least, child.owner)
                lower.below, lower.ends, lower.most = child.below, child.ends, child.most
                child.run, child.below, child.ends = child.run[:same], {lower.run[0]: lower}, []
            child.least, child.most = min(child.least, size), max(child.most, size)
            if child.owner >= 0 and self.component(child.owner) != self.component(item):
                child.owner = -1
            at, branch = at + same, child
        branch.ends.append(item)


def _common_ngrams(texts: DataFrame, width: int) -> np.ndarray:
    """Bits of the counters that stand out: n-grams there are common in the corpus.

    Every n-gram is counted, in a fixed number of counters. A wrong bit costs time, never a link.
    """
    step = COUNTERS // COUNTER_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in text_slices(batches):
            grams = join_hashes(hash_words(batch.column("text")).hashes, width)
            np.add.at(total, (grams % np.uint64(COUNTERS)).astype(np.int64), 1)
        if total.any():
            parts = np.minimum(total, 255).astype(np.uint8).reshape(COUNTER_PARTS, step)
            yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS), pa.int32()), pa.array(
                [part.tobytes() for part in parts], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint8).astype(np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(
                [v.tobytes() for v in sums.values()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    summed = texts.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toArrow().to_pylist()
    counts = np.zeros((COUNTER_PARTS, step), np.int64)
    for row in summed:
        counts[row["part"]] = np.frombuffer(row["counts"], np.int64)
    usual = counts.mean()
    return np.packbits(counts.ravel() > usual + max(24, 6 * np.sqrt(usual)))


def describe_sets(docs: DataFrame, width: int, similarity: int) -> DataFrame:
    """For each row: a key, its set's size, digest and histogram, and the n-grams it can meet others by."""
    bits = docs.sparkSession.sparkContext.broadcast(_common_ngrams(docs.select("text"), width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unpackbits(bits.value).view(bool)
        for batch in text_slices(batches):
            rows = []
            for grams in ngram_sets(batch.column("text"), width):
                last = common[(grams % np.uint64(COUNTERS)).astype(np.int64)]
                meet = len(grams) - -(-similarity * len(grams) // 100) + 1 if len(grams) else 0
                first = np.concatenate([grams[~last], grams[last]])[:meet]
                digest = np.array([mix(grams).sum(), mix(grams ^ np.uint64(0xABCDEF)).sum()], np.uint64).tobytes()
                rows.append((len(grams), digest, histogram(grams), first.view(np.int64)))
            sizes, digests, shapes, prefixes = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(shapes, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["key", "doc_id", "size", "digest", "shape", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(_key().alias("key"), "doc_id", "text").mapInArrow(
        describe, f"key long, doc_id {kind}, size long, digest binary, shape binary, prefix array<long>")


def _key() -> F.Column:
    return F.xxhash64("doc_id", "text")


def _candidate_edges(sets: DataFrame, similarity: int) -> DataFrame:
    """Edges between sets that share one of their first n-grams and may be similar."""
    meets = sets.select("set", "size", F.explode_outer("prefix").alias("gram"))
    members = F.xxhash64("set")
    buckets = (meets.groupBy("gram").agg(F.count("*").alias("n"), F.min("set").alias("lead"), F.bit_xor(members).alias("who"))
               .filter("n > 1").groupBy("n", "lead", "who").agg(F.min("gram").alias("gram")))  # one bucket for equal members
    buckets = staged(buckets.select("gram", "n", "lead"), "ngram_buckets")
    met = staged(meets.join(small_side(buckets), "gram"), "ngram_meetings")
    few = met.filter(F.col("n") <= BUCKET_SETS).select("gram", "set", "size")
    one, two = few.toDF("gram", "a", "a_size"), few.toDF("gram", "b", "b_size")
    close = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * similarity
    pairs = one.join(two, "gram").filter((F.col("a") < F.col("b")) & close).groupBy("a", "b").agg(
        F.first("a_size").alias("a_size"), F.first("b_size").alias("b_size"))

    @F.pandas_udf("boolean")
    def possible(left: pd.Series, right: pd.Series, size: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([most_in_common(a, b) >= required_overlap(m, n, similarity)
                          for a, b, m, n in zip(left, right, size, other)])

    shapes = sets.select("set", "shape")
    checked = (staged(pairs, "ngram_pairs").join(shapes.toDF("a", "a_shape"), "a").join(shapes.toDF("b", "b_shape"), "b")
               .filter(possible("a_shape", "b_shape", "a_size", "b_size")).select("a", "b"))
    # Many sets that share a rare n-gram are copies of each other: they stay together unchecked.
    crowds = met.filter((F.col("n") > BUCKET_SETS) & (F.col("set") != F.col("lead"))).select(
        F.col("lead").alias("a"), F.col("set").alias("b"))
    return checked.unionAll(crowds)


def _tree_links(docs: DataFrame, groups: DataFrame, width: int, similarity: int) -> DataFrame:
    """Join the sets of each group in prefix trees; a large group is joined block by block."""
    sizes = groups.groupBy("component").agg(F.ceil(F.sum("size") / TREE_NGRAMS).cast("int").alias("blocks"))
    block = F.pmod("set", F.col("blocks")).cast("int")
    placed = (groups.join(small_side(staged(sizes, "ngram_group_sizes")), "component").withColumn("own", block)
              .select("set", "component", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "own")
              .select("set", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    placed = staged(placed, "ngram_groups")
    texts = docs.select(_key().alias("set"), "text").join(small_side(placed.select("set").distinct()), "set", "left_semi")
    rows = texts.dropDuplicates(["set"]).join(placed, "set")

    def join(part: pa.Table) -> pa.Table:
        tree, names, links = PrefixTree(similarity), part["set"].to_pylist(), []
        for chunk in part["text"].chunks:
            for grams in ngram_sets(chunk, width):
                links += tree.add(grams.tolist())
        return pa.table({"a": pa.array([names[a] for a, _ in links], pa.int64()),
                         "b": pa.array([names[b] for _, b in links], pa.int64())})

    return rows.groupBy("component", "i", "j").applyInArrow(join, "a long, b long")


def similar_documents(docs: DataFrame, width: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` by links of at least ``similarity`` percent.

    Returns ``key`` (a hash of id and text), ``doc_id``, ``n_ngrams`` and ``component_id``, the smallest
    ``doc_id`` that links reach. Texts without words, and nulls, link with nothing. Repeated
    rows are linked with each other; null ids are never the smallest if another is there.
    """
    rows = staged(describe_sets(docs, width, similarity), "ngram_sets")
    full = rows.filter("size > 0")
    classes = staged(full.groupBy("digest").agg(F.min("key").alias("set"), F.min("doc_id").alias("first_id")), "ngram_classes")
    sets = staged(full.join(classes.select("digest", "set"), "digest").filter("key = set").dropDuplicates(["set"])
                  .select("set", "size", "shape", "prefix"), "ngram_distinct_sets")
    groups = connected_components(_candidate_edges(sets, similarity)).withColumnRenamed("node", "set")
    groups = groups.join(sets.select("set", "size"), "set")
    linked = connected_components(staged(_tree_links(docs, groups, width, similarity), "ngram_links"))
    labels = classes.join(linked.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    smallest = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = staged(labels.join(smallest, "component").select("digest", "component_id"), "ngram_labels")
    return (rows.select("key", "doc_id", "size", "digest").join(small_side(named), "digest", "left")
            .select("key", "doc_id", F.col("size").alias("n_ngrams"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, width: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest ``doc_id`` of each group stays.

    Of rows that repeat both id and text, one stays. Texts without words all stay.
    """
    groups = staged(similar_documents(docs, width, similarity), "ngram_decisions")
    own = [F.col(f"`{c}`") for c in docs.columns]
    name = spare_name(docs, "row_key")
    keyed = docs.withColumn(name, _key())
    extra = groups.filter(F.col("n_ngrams") > 0)
    gone = extra.filter("doc_id != component_id or (doc_id is null and component_id is not null)").select("key").distinct()
    again = extra.groupBy("key").count().filter("count > 1").select("key")
    left = keyed.join(small_side(gone), keyed[name] == gone["key"], "left_anti")
    repeated = left.join(small_side(again), left[name] == again["key"], "left_semi").dropDuplicates([name])
    single = left.join(small_side(again), left[name] == again["key"], "left_anti")
    return single.unionAll(repeated).select(*own)
