"""Scoring texts with a probabilistic suffix tree over words.

The tree's states are contexts of different lengths. A context of one or more words
becomes a state only if it occurs often enough and the words after it are distributed clearly
differently than after its own shorter suffix. A word's probability comes from the longest state
that matches the words before it, smoothed with the distribution of the next shorter one.

Every sequence of words has one gain: what it adds to the score of a text wherever it occurs.
As the end of a context and its next word, it replaces the chance under the shorter context;
as a state, it leaves a part of the next word's chance to the shorter context. A text's score is
thus a sum over its sequences. The tree grows with the corpus, so counts and gains are written
tables. The most frequent ones, a fixed number, go to every task; all others are looked up
in a join, where no key can be hot.

A next word counts after a context from its second occurrence on. What a context saw only once
is left to its shorter suffix, together with what it never saw, so chances still sum to one.
Most sequences of a corpus occur once: they cross the network packed, and are never written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.llm.columns import small_side
from hookline.llm.wordhash import Words, hash_words, mix, text_slices
from hookline.session import Steps, staged

END = np.uint64(0x5E4D)
# The most frequent words and gains that every task gets, 16 bytes each.
SENT_WORDS = 2_000_000
SENT_GAINS = 4_000_000
# A context needs this many occurrences to become a state, whatever the size of the corpus.
MIN_CONTEXT_COUNT = 16
MIN_NEXT_COUNT = 2
MAX_CONTEXT_WORDS = 2
MIN_DIVERGENCE = 0.02
SMOOTHING = 20.0
KEPT_COUNTS = 2_000_000
# Tasks get the set of contexts, to skip needless sequences, only if it has at most so many.
SENT_KEYS = 2_000_000
# Tasks get one bit for each value of so many leading bits of a key, 8 MB in all.
MARK_BITS = 26
# Rare keys are looked up in so many portions, one after another, and only one needs room for its shuffle.
LOOKUPS = 4
# Steps from the first key with the same leading bits before a binary search takes over.
SLOT_STEPS = 6
# Counted sequences in one group that merges them, about.
GROUP_SEQUENCES = 2_000_000


@dataclass
class Table:
    """Sorted 64-bit keys with a value each."""

    keys: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(keys: np.ndarray, values: np.ndarray) -> Table:
        order = np.argsort(keys)
        return Table(keys[order], values[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is there, and its value (any value if not)."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        last, (shift, starts) = len(self.keys) - 1, self._slots
        place = starts[(keys >> shift).view(np.int64)]
        behind = np.flatnonzero(self.keys[place] < keys)
        for _ in range(SLOT_STEPS):
            place[behind] = np.minimum(place[behind] + 1, last)
            behind = behind[(self.keys[place[behind]] < keys[behind]) & (place[behind] < last)]
        place[behind] = np.minimum(np.searchsorted(self.keys, keys[behind]), last)
        return self.keys[place] == keys, self.values[place]

    @cached_property
    def _slots(self) -> tuple[np.uint64, np.ndarray]:
        """Where the keys with the same leading bits begin: hashes spread evenly, so that is close to each key."""
        bits = max(1, len(self.keys).bit_length())
        shift = np.uint64(64 - bits)
        starts = np.empty(1 << bits, np.int32)
        for begin in range(0, len(starts), 1 << 16):  # in pieces, as tasks have little memory to spare
            slots = np.arange(begin, min(begin + (1 << 16), len(starts)), dtype=np.uint64)
            starts[begin:begin + len(slots)] = np.minimum(np.searchsorted(self.keys, slots << shift), len(self.keys) - 1)
        return shift, starts


@dataclass
class SuffixTree:
    """The most frequent words with counts and sequences with gains, and the tables of all others.

    ``rare_words`` and ``rare_gains`` are None if there are no others.
    """

    common: Table
    total: int
    distinct: int
    max_context: int
    frequent: Table
    rare_words: DataFrame | None
    rare_gains: DataFrame | None


def _tokens(column: pa.Array) -> Words:
    """Words and the end of each text, which counts as a word of its own."""
    words = hash_words(column)
    return Words(np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first)))


def _longer(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The key of each sequence with one more word at its end."""
    return mix(keys * np.uint64(31) + words)


def _sequences(tokens: Words, length: int) -> np.ndarray:
    """For each token, the key of the ``length`` tokens that end with it, or 0 if its text has fewer before."""
    count = len(tokens.hashes)
    if length == 1:
        return tokens.hashes
    keys = np.zeros(count, np.uint64)
    if count >= length:
        found = tokens.hashes[:count - length + 1]
        for step in range(1, length):
            found = _longer(found, tokens.hashes[step:count - length + 1 + step])
        keys[length - 1:] = found
    place = np.arange(count) - np.repeat(tokens.first[:-1], np.diff(tokens.first))
    keys[place < length - 1] = 0
    return keys


def _before(keys: np.ndarray) -> np.ndarray:
    """The key that stands one token earlier."""
    return np.concatenate([np.zeros(1, np.uint64), keys[:-1]])


class _Counter:
    """Counts of keys in one task, merged as they arrive and handed on when they grow many."""

    def __init__(self, names: list[str]):
        self.names, self.parts, self.size = names, [], 0

    def add(self, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        first, counts = np.unique(columns[0], return_index=True, return_counts=True)[1:]
        self.parts.append([*(c[first] for c in columns), counts])
        self.size += len(first)
        if self.size > KEPT_COUNTS:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.parts:
            *columns, counts = map(list, zip(*self.parts))
            self.parts, self.size = [], 0
            _, first, place = np.unique(np.concatenate(columns[0]), return_index=True, return_inverse=True)
            merged = []
            while columns:  # one column at a time, so that few copies exist at once
                merged.append(pa.array(np.concatenate(columns.pop(0))[first].view(np.int64)))
            sums = np.bincount(place, np.concatenate(counts)).astype(np.int64)
            del first, place, counts
            yield pa.RecordBatch.from_arrays([*merged, pa.array(sums)], [*self.names, "n"])


def _collect(counts: DataFrame, names: list[str]) -> list[np.ndarray]:
    """Bring a table of bounded size to the driver as arrays."""
    table = counts.select(*names).toArrow()
    columns = [np.empty(table.num_rows, kind.to_pandas_dtype()) for kind in table.schema.types]
    batches, at = table.to_batches(), 0
    del table
    while batches:  # each batch goes as soon as it is copied, so that only one copy exists
        batch = batches.pop(0)
        for column, values in zip(columns, batch.columns):
            column[at:at + len(batch)] = values.to_numpy()
        at += len(batch)
        del batch, values
        pa.default_memory_pool().release_unused()
    return columns


def _key_set(keys: DataFrame) -> Table | None:
    """The keys of a one-column table, or None if they are too many to send to tasks."""
    if keys.count() > SENT_KEYS:
        return None
    found = _collect(keys, keys.columns)[0].view(np.uint64)
    return Table.of(found, np.zeros(len(found), bool))


def _most_frequent(counts: DataFrame, value: str, limit: int) -> tuple[Table, DataFrame | None]:
    """The ``value`` of about the ``limit`` most frequent keys as a table for tasks, and all other rows."""
    sizes = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    least, taken = 0, 0
    for row in sizes:
        taken += row["count"]
        if taken > limit:
            least = row["n"] + 1
            break
    # Sorted as unsigned numbers by the tasks, as sorting here would take more copies.
    keys, values = _collect(counts.filter(F.col("n") >= least).orderBy(F.col("key") < 0, "key"), ["key", value])
    return Table(keys.view(np.uint64), values.astype(float, copy=False)), counts.filter(F.col("n") < least) if least else None


def fit_suffix_tree(training: DataFrame, max_context: int = MAX_CONTEXT_WORDS,
                    min_divergence: float = MIN_DIVERGENCE) -> SuffixTree:
    """Count ``training(text)`` and grow the tree.

    Null and empty texts count as one end. An empty table gives a tree that knows no word.
    """
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(["key"])
        for batch in text_slices(batches):
            yield from counter.add(_tokens(batch.column("text")).hashes)
        yield from counter.flush()

    texts = training.select("text")
    words = staged(texts.mapInArrow(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "word_counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common, rare_words = _most_frequent(words, "n", SENT_WORDS)

    level = words.select("key", "n", F.log10((F.col("n") + 1) / (total + distinct + 1)).alias("chance"))
    gains = words.select("key", "n", F.lit(0.0).alias("gain")).limit(0)
    steps = Steps()
    for length in range(1, max_context + 1):
        level, states = _grow(texts, level, length, total, min_divergence, steps)
        gains = gains.unionByName(level.filter("gain != 0").select("key", "n", "gain")).unionByName(states)
    # A sequence can be both a state and the end of a shorter one; then it has two gains.
    gains = staged(gains.groupBy("key").agg(F.max("n").alias("n"), F.sum("gain").alias("gain")), "suffix_gains")
    steps.remove(training.sparkSession)  # the gains hold all that scoring needs
    frequent, rare_gains = _most_frequent(gains, "gain", SENT_GAINS)
    return SuffixTree(common, total, distinct, max_context, frequent, rare_words, rare_gains)


_PACKED = "part int, contexts array<long>, tails array<long>, sizes array<int>, words array<long>, counts array<int>"


def _pack(part: np.ndarray, context: np.ndarray, tail: np.ndarray, word: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each part: its contexts once each, with the words that follow them."""
    order = np.lexsort((context, part))
    edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        rows = order[begin:end]  # only one part's rows are copied at a time
        own = context[rows]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        columns = [own[first].view(np.int64), tail[rows[first]].view(np.int64), np.diff(first, append=end - begin).astype(np.int32),
                   word[rows].view(np.int64), count[rows].astype(np.int32)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([part[rows[0]]], pa.int32()), *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns)],
            ["part", "contexts", "tails", "sizes", "words", "counts"])


def _merge(rows: pa.Table) -> pa.Table:
    """Add the counts of one part's sequences, and leave out those that occurred too rarely."""
    contexts, tails, sizes, words, counts = (
        rows[c].combine_chunks().flatten().to_numpy() for c in ("contexts", "tails", "sizes", "words", "counts"))
    place, word = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), words.view(np.uint64)
    keys = _longer(contexts.view(np.uint64)[place], word)
    order = np.argsort(keys)
    keys = keys[order]
    begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    keys, first, sums = keys[begin], order[begin], np.add.reduceat(counts[order], begin, dtype=np.int64)
    del order
    kept = sums >= MIN_NEXT_COUNT
    keys, first, sums = keys[kept], first[kept], sums[kept]
    context, tail, word = contexts[place[first]], tails.view(np.uint64)[place[first]], word[first]
    # The same word after the context without its first word; a single word has no shorter context.
    shorter = np.where(tail == 0, word, _longer(tail, word))
    return pa.table({"key": keys.view(np.int64), "context": context, "shorter": shorter.view(np.int64), "n": sums})


def _count_next(texts: DataFrame, contexts: DataFrame, length: int, total: int) -> DataFrame:
    """How often each word follows each of ``contexts(context, size)``, which have ``length`` words."""
    parts = max(8, -(-total // GROUP_SEQUENCES))
    # A context with a large share of the corpus is dealt to several parts.
    wide, sizes = _collect(contexts.filter(F.col("size") * 4 * parts >= total), ["context", "size"])
    shared = texts.sparkSession.sparkContext.broadcast(
        (_key_set(contexts.select("context")), Table.of(wide.view(np.uint64), np.minimum(parts, 1 + sizes * 4 * parts // max(1, total)))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, spread = shared.value
        counter = _Counter(["key", "context", "tail", "word"])

        def packed(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in found:
                _, context, tail, word = (batch.column(i).to_numpy().view(np.uint64) for i in range(4))
                has, width = spread.find(context)
                step = mix(word) % np.where(has, width, 1).astype(np.uint64)
                yield from _pack(((mix(context) % np.uint64(parts) + step) % np.uint64(parts)).astype(np.int64), context, tail, word,
                                 batch.column(4).to_numpy())

        for batch in text_slices(batches):
            tokens = _tokens(batch.column("text"))
            keys, past = _sequences(tokens, length + 1), _before(_sequences(tokens, length))
            tail = _before(_sequences(tokens, length - 1)) if length > 1 else np.zeros(len(past), np.uint64)
            pick = np.flatnonzero((keys != 0) & (True if often is None else often.find(past)[0]))
            yield from packed(counter.add(keys[pick], past[pick], tail[pick], tokens.hashes[pick]))
        yield from packed(counter.flush())

    return texts.mapInArrow(count, _PACKED).groupBy("part").applyInArrow(_merge, "key long, context long, shorter long, n long")


def _grow(texts: DataFrame, level: DataFrame, length: int, total: int, min_divergence: float,
          steps: Steps) -> tuple[DataFrame, DataFrame]:
    """Count the words after the contexts of ``length`` words, and keep the contexts that diverge.

    ``level`` has the ``key``, ``n`` and log10 ``chance`` of sequences of ``length`` words.
    Returns the same, with ``gain``, for sequences one word longer, and the states with theirs;
    both read tables of ``steps``.
    """
    contexts = steps.staged(level.filter(F.col("n") >= MIN_CONTEXT_COUNT).select(
        F.col("key").alias("context"), F.col("n").alias("size")), "suffix_contexts")
    counted = steps.staged(_count_next(texts, contexts, length, total).join(small_side(contexts), "context"), "suffix_counts")
    # What a context's kept counts leave goes to the shorter suffix.
    opened = steps.staged(counted.groupBy("context", "size").agg(F.sum("n").alias("kept")).select(
        "context", ((F.col("size") - F.col("kept") + SMOOTHING) / (F.col("size") + SMOOTHING)).alias("open")), "suffix_rests")
    below = level.select(F.col("key").alias("shorter"), F.col("chance").alias("below"))
    own = F.log10(F.col("n") / (F.col("size") + SMOOTHING) + F.col("open") * F.pow(F.lit(10.0), "below"))
    rows = steps.staged(counted.join(small_side(opened), "context").join(below, "shorter").select(
        "key", "context", "n", "size", "open", "below", own.alias("own")), "suffix_chances")
    steps.remove(texts.sparkSession, "suffix_contexts", "suffix_counts", "suffix_rests")
    kept, shared = F.pow(F.lit(10.0), "own"), F.pow(F.lit(10.0), "below")
    divergence = math.log(10) * F.sum(kept * (F.col("own") - F.col("below"))) + F.col("open") * F.log("open") * (1 - F.sum(shared))
    states = steps.staged(rows.groupBy("context", "size", "open").agg(divergence.alias("divergence"))
                    .filter(F.col("divergence") >= min_divergence)
                    .select("context", F.log10("open").alias("rest"), "size"), "suffix_states")
    is_state = F.col("rest").isNotNull()
    longer = rows.join(small_side(states.select("context", "rest")), "context", "left").select(
        "key", "n", F.when(is_state, F.col("own")).otherwise(F.col("below")).alias("chance"),
        F.when(is_state, F.col("own") - F.col("below") - F.col("rest")).otherwise(0.0).alias("gain"))
    return longer, states.select(F.col("context").alias("key"), F.col("size").alias("n"), F.col("rest").alias("gain"))


def _marks(keys: DataFrame) -> np.ndarray:
    """A bit for each value of the leading bits of a key, set if any of ``keys(key)`` begins with them."""
    place = F.shiftrightunsigned("key", 64 - MARK_BITS)
    blocks = keys.select(F.shiftright(place, 6).alias("block"), place.alias("place")).groupBy("block").agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    block, bits = _collect(blocks, ["block", "bits"])
    marks = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    marks[block] = bits.view(np.uint64)
    return marks


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those that were marked; the others surely are not."""
    place = keys >> np.uint64(64 - MARK_BITS)
    return (marks[(place >> np.uint64(6)).view(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _counted_by_text(places: np.ndarray, keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of each text and how often each occurs; those of text i end at the value i + 1 of the first array.

    ``places`` has the token that each key belongs to, and text i begins at token ``first[i]``.
    """
    text = np.searchsorted(first, places, side="right") - 1
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])
    begin = np.flatnonzero(fresh)
    return np.searchsorted(text[begin], np.arange(len(first))), keys[begin], np.diff(begin, append=len(keys)).astype(np.int32)


def score_texts(docs: DataFrame, tree: SuffixTree, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every text of ``docs``: columns ``keep``, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    ``score`` is the log10 probability of the whole text and its end under the tree,
    ``base_score`` the one under single word counts. A null text is empty: only its end counts.
    """
    size, longest = tree.total + tree.distinct + 1, tree.max_context + 1
    more_words, more_gains = tree.rare_words is not None, tree.rare_gains is not None
    # A rare word's own count adds to both scores, all other gains only to the tree's.
    counted, known = F.log10(F.col("n") + 1.0), []
    if more_words:
        known.append(tree.rare_words.select("key", F.lit(1).alias("seen"), counted.alias("base"), counted.alias("gain")))
    if more_gains:
        known.append(tree.rare_gains.select("key", F.lit(0).alias("seen"), F.lit(0.0).alias("base"), "gain"))
    # Most sequences of a text have no gain at all; the marks tell without a join.
    marks = _marks(reduce(DataFrame.unionByName, known).select("key")) if known else None
    shared = docs.sparkSession.sparkContext.broadcast((tree.common, tree.frequent, marks))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, frequent, marks = shared.value
        for batch in text_slices(batches):
            tokens = _tokens(batch.column("text"))
            found, count = common.find(tokens.hashes)
            base = np.log10((np.where(found, count, 0) + 1) / size)
            full, places, sent = base.copy(), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for length in range(1, longest + 1):
                keys = _sequences(tokens, length)
                has, gain = frequent.find(keys)
                full += np.where(has, gain, 0)
                ask = more_gains & ~has & (keys != 0)
                if length == 1:
                    ask |= more_words & ~found
                place = np.flatnonzero(ask)
                if len(place):
                    place = place[_marked(marks, keys[place])]
                places.append(place)
                sent.append(keys[place])
            ends, keys, times = _counted_by_text(np.concatenate(places), np.concatenate(sent), tokens.first)
            starts = tokens.first[:-1]
            yield pa.RecordBatch.from_arrays([
                *[batch.column(c) for c in keep], pa.array(np.diff(tokens.first), pa.int64()),
                pa.array(np.add.reduceat(found, starts, dtype=np.int64)), pa.array(np.add.reduceat(base, starts)),
                pa.array(np.add.reduceat(full, starts)), *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c))
                                                           for c in (keys.view(np.int64), times))],
                [*keep, "n_tokens", "n_known", "base_score", "score", "rare", "times"])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    rows = docs.select(*keep, "text").mapInArrow(
        score, kinds + "n_tokens long, n_known long, base_score double, score double, rare array<long>, times array<int>")
    if not known:
        return rows.drop("rare", "times")
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "text_scores")
    # Each text asks for a key once, so its keys cross the network only on their way to the join.
    asked = rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("asked")).select(
        "row", F.col("asked.rare").alias("key"), F.col("asked.times").alias("times"))
    times, gains = F.col("times"), reduce(DataFrame.unionByName, known)
    found = []
    for portion in range(LOOKUPS):
        mine = F.pmod("key", F.lit(LOOKUPS)) == portion
        found.append(staged(asked.filter(mine).join(gains.filter(mine), "key").groupBy("row").agg(
            F.sum(F.col("seen") * times).alias("seen"), F.sum(F.col("base") * times).alias("base_gain"),
            F.sum(F.col("gain") * times).alias("gain")), "rare_gains"))
    rare = reduce(DataFrame.unionByName, found).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("seen", "base_gain", "gain")])

    def plus(name: str, extra: str) -> Column:
        return (F.col(name) + F.coalesce(extra, F.lit(0))).alias(name)

    return (rows.drop("rare", "times").join(rare, "row", "left")
            .select(*keep, "n_tokens", plus("n_known", "seen"), plus("base_score", "base_gain"), plus("score", "gain")))
