"""Mixing document sources to target weights, spread evenly over output shards.

Each source gets a target in words. A fixed hash orders its documents at random; whole
passes over the source and the first part of one more pass meet the target. The hash
also cuts every pass into blocks that are small against a shard. A splitting tree then deals the blocks to shards:
at each node a multivariate hypergeometric draw decides how many blocks of each source
go left, so every source's quota is met exactly and each shard is a fair sample.
Shards take disjoint runs of a source's permuted blocks and are shuffled locally.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hookline.llm.columns import small_side, split_words
from hookline.session import staged

WHITE_SPACE = r"\x20\x09-\x0D"
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
SHARD_WORDS = 500_000
# A block holds at most about this part of a shard's words, so each shard draws many of them.
SHARD_BLOCKS = 128
BLOCK_BITS = 10
HASH_BITS = 60


@dataclass(frozen=True)
class Mixture:
    """A drawn mixture: ``measured`` documents without texts, ``sources`` and ``blocks``."""

    measured: DataFrame
    sources: DataFrame
    blocks: DataFrame
    seed: int

    def place(self, docs: DataFrame) -> DataFrame:
        """Add ``drawn`` to rows with ``source`` and ``_draw``: one (shard, order) for each copy taken."""
        rows = docs.join(small_side(self.sources), docs["source"].eqNullSafe(self.sources["source_name"]))
        rows = (rows.withColumn("_block", _mixing_block("_draw"))
                .join(small_side(self.blocks), ["source_id", "_block"], "left"))
        passes = F.col("passes") + (F.col("_draw") < F.col("cut")).cast("int")
        drawn = F.transform(F.slice("shards", 1, passes), lambda shard, copy: F.struct(
            shard.alias("shard"), F.xxhash64(F.lit(self.seed), shard, copy, "_draw").alias("order")))
        return rows.withColumn("drawn", F.when(passes > 0, drawn).otherwise(
            F.array().cast("array<struct<shard:int,order:bigint>>")))


def _draw(seed: int) -> Column:
    """A document's place in the random order of its source, from 0 to 2^60."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - HASH_BITS)


def _block(draw: str, level: int = 1) -> Column:
    return F.shiftright(draw, HASH_BITS - BLOCK_BITS * level)


def _mixing_block(draw: str) -> Column:
    """The block of a document, out of ``2 ** block_bits`` in its source."""
    return F.call_function("shiftright", F.col(draw), F.lit(HASH_BITS) - F.col("block_bits"))


def _block_bits(shard_words: int) -> Column:
    """Larger sources are cut into more blocks, so that blocks stay small against a shard."""
    blocks = F.col("source_size") * (SHARD_BLOCKS / shard_words)
    return F.greatest(F.lit(BLOCK_BITS), F.ceil(F.log2(F.greatest(blocks, F.lit(1.0))))).cast("int")


def _numbered(blocks: DataFrame, seed: int) -> DataFrame:
    """Add ``place``: a random order of each source's blocks, from 1.

    Blocks are ranked inside hash bins, and bin sizes give the offsets, so no task holds a whole source.
    """
    rows = blocks.withColumn("_at", F.xxhash64(F.lit(seed), "_block", "copy"))
    rows = staged(rows.withColumn("_bin", F.shiftright("_at", 64 - BLOCK_BITS)), "mixture_block_order")
    before = F.sum("size").over(Window.partitionBy("source_id").orderBy("_bin")) - F.col("size")
    bins = rows.groupBy("source_id", "_bin").agg(F.count("*").alias("size")).withColumn("before", before).drop("size")
    rank = F.row_number().over(Window.partitionBy("source_id", "_bin").orderBy("_at", "_block", "copy"))
    return (rows.withColumn("rank", rank).join(bins, ["source_id", "_bin"])
            .select("source_id", "_block", "copy", (F.col("before") + F.col("rank")).cast("int").alias("place")))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``source_id`` and ``target`` to rows of ``source_name`` and ``source_size``.

    Weights repeat over the sources by name, null last. No target exceeds ``max_passes``
    times its source; the excess goes to the others by weight. Sources in order of size for
    their weight fill up one by one, so the level that the rest reach is the highest one met.
    """
    by_name = Window.orderBy(F.col("source_name").asc_nulls_last())
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "source_id")
    before, whole = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(whole) * total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sources.withColumn("source_id", F.row_number().over(by_name) - 1)
            .withColumns({"weight": F.get(F.array(*map(F.lit, weights)), F.col("source_id") % len(weights)),
                          "cap": F.col("source_size") * float(max_passes)})
            .withColumn("level", left / weight_left)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(whole)))
            .select("source_id", "source_name", "source_size", "target"))


def _with_cuts(measured: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``passes`` and ``cut``: documents drawn below the cut are taken once more.

    Two levels of hash bins narrow the cut down, so that documents are only ordered
    inside one small bin of each source, however large the source is.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    state = (sources.withColumn("passes", passes)
             .withColumn("need", F.col("target") - F.col("passes") * F.col("source_size")))
    narrowed = state.select("source_id", "need", F.lit(0).cast("long").alias("bin"))
    for level in (1, 2):
        bins = (measured.withColumn("next", _block("draw", level))
                .join(small_side(narrowed), (measured["source_id"] == narrowed["source_id"])
                      & (_block("draw", level - 1) == narrowed["bin"]))
                .groupBy(measured["source_id"], "next").agg(F.sum("size").alias("size"), F.first("need").alias("need")))
        reached = F.sum("size").over(Window.partitionBy("source_id").orderBy("next")) - F.col("size")
        narrowed = staged(bins.withColumn("reached", reached).filter(F.col("reached") <= F.col("need"))
                          .groupBy("source_id").agg(F.max_by(F.struct((F.col("need") - F.col("reached")).alias("need"),
                                                                      F.col("next").alias("bin")), "next").alias("x"))
                          .select("source_id", "x.*"), "mixture_cut_bins")
    last = (measured.join(small_side(narrowed), (measured["source_id"] == narrowed["source_id"])
                          & (_block("draw", 2) == narrowed["bin"]))
            .groupBy(measured["source_id"], "draw").agg(F.sum("size").alias("size"), F.first("need").alias("need"),
                                                       F.first("bin").alias("bin")))
    reached = F.sum("size").over(Window.partitionBy("source_id").orderBy("draw"))
    # A document belongs to the part if most of it fits.
    taken = F.when(F.col("reached") - F.col("size") / 2 < F.col("need"), F.col("draw") + 1)
    bottom = F.shiftleft(F.first("bin"), HASH_BITS - 2 * BLOCK_BITS)
    cuts = (last.withColumn("reached", reached).groupBy("source_id")
            .agg(F.coalesce(F.max(taken), bottom).alias("cut")))
    return (state.join(cuts, "source_id", "left")
            .withColumn("cut", F.when(F.col("need") > 0, F.coalesce("cut", F.lit(0))).otherwise(0).cast("long"))
            .drop("need"))


def _split_node(seed: int) -> Column:
    """Blocks of each source that go left, drawn one by one without replacement from the node."""
    def one_source(done: Column, quota: Column) -> Column:
        after = F.aggregate(F.sequence(F.lit(1), quota["n"]), F.struct(done["room"].alias("room"), done["rest"].alias("rest")),
                            lambda a, i: F.struct(
                                (a["room"] - (F.pmod(F.xxhash64(F.lit(seed), "node", quota["source_id"], i), a["rest"])
                                              < a["room"]).cast("int")).alias("room"),
                                (a["rest"] - 1).alias("rest")))
        return F.struct(after["room"].alias("room"), after["rest"].alias("rest"), F.concat(done["left"], F.array(
            F.struct(quota["source_id"].alias("source_id"), (done["room"] - after["room"]).alias("n")))).alias("left"))

    total = F.aggregate("quotas", F.lit(0), lambda a, q: a + q["n"])
    start = F.struct(F.floor(total / 2).cast("int").alias("room"), total.alias("rest"),
                     F.array().cast("array<struct<source_id:int,n:int>>").alias("left"))
    return F.aggregate("quotas", start, one_source, lambda done: done["left"])


def deal_quotas(quotas: DataFrame, depth: int, seed: int) -> DataFrame:
    """Split rows of (``source_id``, ``n`` blocks) over ``2 ** depth`` shards of even size."""
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("source_id", "n"))).alias("quotas")).select(
        F.lit(1).alias("node"), "quotas")
    for _ in range(depth):
        right = F.zip_with("quotas", "left", lambda q, part: F.struct(
            q["source_id"].alias("source_id"), (q["n"] - part["n"]).alias("n")))
        child = F.explode_outer(F.array(F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quotas")),
                                        F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quotas"))))
        nodes = (staged(nodes.withColumn("left", _split_node(seed)), "mixture_tree").select(child.alias("child"))
                 .select("child.node", F.filter("child.quotas", lambda q: q["n"] > 0).alias("quotas")))
    return nodes.select((F.col("node") - 2 ** depth).alias("shard"), F.inline("quotas"))


def draw_mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                 max_passes: int = MAX_PASSES, shard_words: int = SHARD_WORDS, seed: int = 17) -> Mixture:
    """Draw a mixture of ``docs(doc_id, text, source)``; equal inputs give equal mixtures.

    A null text has no words. A null source counts as a source. Rows that repeat both
    ``doc_id`` and ``text`` are drawn together.
    """
    size = F.size(split_words("text", WHITE_SPACE)).cast("long")
    rows = staged(docs.select("doc_id", "source", size.alias("size"), _draw(seed).alias("draw")), "mixture_sizes")
    sizes = rows.groupBy(F.col("source").alias("source_name")).agg(F.sum("size").alias("source_size"))
    sources = staged(source_targets(sizes, weights, total_share, max_passes), "mixture_targets")
    measured = rows.join(small_side(sources), rows["source"].eqNullSafe(sources["source_name"])).select(
        "doc_id", "source", "size", "draw", "source_id")
    sources = staged(_with_cuts(measured, sources).withColumn("block_bits", _block_bits(shard_words)), "mixture_sources")

    # Each pass over a source is cut into blocks; the last pass ends at the cut.
    bins = (measured.select("source_id", "draw").join(small_side(sources), "source_id")
            .select("source_id", "passes", "cut", "block_bits", _mixing_block("draw").alias("_block")).distinct())
    start = F.call_function("shiftleft", F.col("_block"), F.lit(HASH_BITS) - F.col("block_bits"))
    passes = F.col("passes") + (start < F.col("cut")).cast("int")
    blocks = bins.filter(passes > 0).select("source_id", "_block", F.explode(F.sequence(F.lit(1), passes)).alias("copy"))
    blocks = staged(_numbered(blocks, seed), "mixture_blocks")
    words = sources.agg(F.sum("target")).first()[0] or 0
    depth = ceil(log2(max(1, words / shard_words)))
    quotas = deal_quotas(blocks.groupBy("source_id").agg(F.count("*").cast("int").alias("n")), depth, seed)
    # Shards take a source's permuted blocks in turn, as many as they drew.
    end = F.sum("n").over(Window.partitionBy("source_id").orderBy("shard")).cast("int")
    dealt = (quotas.withColumn("end", end)
             .select("source_id", "shard", F.explode(F.sequence(F.col("end") - F.col("n") + 1, F.col("end"))).alias("place")))
    shards = (blocks.join(dealt, ["source_id", "place"]).groupBy("source_id", "_block")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("copy", "shard"))), lambda x: x["shard"]).alias("shards")))
    return Mixture(measured, sources, staged(shards, "mixture_shards"), seed)


def document_shares(docs: DataFrame, **options) -> DataFrame:
    """What a mixture takes of each document: ``size``, ``source_size``, ``target`` and ``drawn`` copies."""
    mixture = draw_mixture(docs, **options)
    rows = mixture.measured.select("doc_id", "source", "size", F.col("draw").alias("_draw"))
    return mixture.place(rows).select("doc_id", "source", "size", "source_size", "target", "drawn")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, one row for each copy, shard by shard in random order.

    Rows have the columns of ``docs``; a source taken more than once repeats its documents.
    """
    mixture = draw_mixture(docs, **options)
    names = [f"`{c}`" for c in docs.columns]
    rows = docs.select(F.struct(*names).alias("document"), "source", _draw(mixture.seed).alias("_draw"))
    return (mixture.place(rows).select("document", F.inline("drawn"))
            .repartition("shard").sortWithinPartitions("shard", "order")
            .select("document.*"))
