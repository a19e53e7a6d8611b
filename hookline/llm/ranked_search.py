"""Ranked lexical search of all documents for a set of query texts, one group of terms after another.

The index is a table of blocks: some thousand documents each, with the postings of the terms
that the queries hold. Terms have owners by how common they are. Bundles of queries pass the
owners one by one, rare terms first, and carry a sparse table of the scores so far for each
block. At every owner, a cogroup brings a bundle's scores and the owner's postings of the same
block together, and the terms' contributions, all integers, are added.

A document leaves a bundle's table only when the terms still to come cannot lift it to the last
place that counts: that many documents have a higher score already. The result is therefore exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hookline.llm.wordhash import Words, hash_words, term_breaks, text_slices
from hookline.session import staged

# Shares of all documents that a term may be in to belong to the first owners; the last one has the rest.
OWNER_SHARES = (0.02, 0.1)
# Queries that pass the owners together. A block's scores take 8 bytes for each query and document.
BUNDLE_QUERIES = 128
BLOCK_DOCUMENTS = 8192
BLOCK_POSTINGS = 1_000_000
# Queries whose terms are sent to all tasks at a time; more are answered in several rounds.
ROUND_QUERIES = 4096
TOP = 20


@dataclass
class Queries:
    """One round of queries: for each term, the queries that hold it and how often."""

    ids: list
    terms: np.ndarray
    holder: np.ndarray
    repeats: np.ndarray
    first: np.ndarray
    owner: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weight: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    highest: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @staticmethod
    def of(ids: list, words: Words) -> Queries:
        pairs, repeats = np.unique(np.stack([words.hashes, words.owners().astype(np.uint64)]), axis=1, return_counts=True)
        terms, first = np.unique(pairs[0], return_index=True)
        return Queries(ids, terms, pairs[1].astype(np.int64), repeats, np.append(first, len(repeats)))

    def held(self, term: int, bundle: int) -> tuple[np.ndarray, np.ndarray]:
        """The places in a bundle of the queries that hold a term, and how often each does."""
        begin, end = self.first[term], self.first[term + 1]
        low, high = np.searchsorted(self.holder[begin:end], [bundle * BUNDLE_QUERIES, (bundle + 1) * BUNDLE_QUERIES])
        return self.holder[begin + low:begin + high] - bundle * BUNDLE_QUERIES, self.repeats[begin + low:begin + high]

    def still_to_come(self, bundle: int, owner: int) -> np.ndarray:
        """The most that each query of a bundle can gain from the owners after ``owner``."""
        gain = np.zeros(BUNDLE_QUERIES, np.int64)
        for term in np.flatnonzero(self.owner > owner):
            places, repeats = self.held(term, bundle)
            gain[places] += repeats * self.weight[term] * self.highest[term]
        return gain


def _share(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What each unit of a term's weight adds to the score of a document that holds it ``count`` times."""
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


def _index(docs: DataFrame, queries: Queries) -> DataFrame:
    """Blocks of documents with their lengths in terms and the postings of the queries' terms."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["block", "ids", "length", "term", "doc", "count"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, serial = shared.value, 0
        parts: list[tuple] = []

        def block() -> pa.RecordBatch:
            shift = np.cumsum([0, *(len(p[1]) for p in parts)]).astype(np.int32)
            columns = [pa.concat_arrays([p[0] for p in parts]), np.concatenate([p[1] for p in parts]),
                       np.concatenate([p[2] for p in parts]), np.concatenate([p[3] + s for p, s in zip(parts, shift)]),
                       np.concatenate([p[4] for p in parts])]
            whole = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns]
            number = (TaskContext.get().partitionId() << 32) + serial
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *whole], names)

        for batch in text_slices(batches):
            words = hash_words(batch.column("text"), apart=term_breaks)
            place = np.minimum(np.searchsorted(terms, words.hashes), max(0, len(terms) - 1))
            hit = np.flatnonzero(terms[place] == words.hashes) if len(terms) else np.zeros(0, np.int64)
            posting, count = np.unique(words.owners()[hit] * len(terms) + place[hit], return_counts=True)
            parts.append((batch.column("doc_id"), np.diff(words.first).astype(np.int64),
                          (posting % max(1, len(terms))).astype(np.int32), (posting // max(1, len(terms))).astype(np.int32),
                          count.astype(np.int32)))
            if sum(len(p[1]) for p in parts) >= BLOCK_DOCUMENTS or sum(len(p[2]) for p in parts) >= BLOCK_POSTINGS:
                yield block()
                parts, serial = [], serial + 1
        if parts:
            yield block()

    return staged(docs.select("doc_id", "text").mapInArrow(
        build, f"block long, ids array<{kind}>, length array<long>, term array<int>, doc array<int>, count array<int>"),
        "search_index")


def _flat(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The values of a one-row list column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False)


def _norms(length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """How strongly a document's length damps its scores; 100 for one of average length."""
    return 75 + 25 * length * documents // max(1, total)


def _weigh(index: DataFrame, queries: Queries) -> tuple[int, int]:
    """Give every term its weight, owner and highest share; returns the numbers of documents and of their terms."""
    documents, total = index.select(F.explode("length").alias("n")).filter("n > 0").agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, highest = np.zeros(len(queries.terms), np.int64), np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                length, term, doc, count = (_flat(batch.column(c).slice(row, 1)) for c in ("length", "term", "doc", "count"))
                holding += np.bincount(term, minlength=len(holding))
                np.maximum.at(highest, term, _share(count.astype(np.int64), _norms(length, documents, total)[doc]))
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(holding[seen]), pa.array(highest[seen])],
                                         ["term", "holding", "highest"])

    found = index.select("length", "term", "doc", "count").mapInArrow(measure, "term long, holding long, highest long").groupBy(
        "term").agg(F.sum("holding").alias("holding"), F.max("highest").alias("highest")).toArrow()
    holding = np.zeros(len(queries.terms), np.int64)
    queries.highest = np.zeros(len(queries.terms), np.int64)
    holding[found["term"].to_numpy()] = found["holding"].to_numpy()
    queries.highest[found["term"].to_numpy()] = found["highest"].to_numpy()
    queries.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    queries.owner = np.searchsorted(np.array(OWNER_SHARES) * documents, holding)
    return documents, total


def _postings(index: DataFrame, shared, owner: int, bundles: int) -> DataFrame:
    """For each bundle and block, the postings of one owner's terms that the bundle needs."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        wanted = np.zeros((bundles, len(queries.terms)), bool)
        wanted[queries.holder // BUNDLE_QUERIES, np.repeat(np.arange(len(queries.terms)), np.diff(queries.first))] = True
        wanted &= queries.owner == owner
        for batch in batches:
            for row in range(batch.num_rows):
                term, doc, count = (_flat(batch.column(c).slice(row, 1)) for c in ("term", "doc", "count"))
                for bundle in range(bundles):
                    mine = np.flatnonzero(wanted[bundle][term])
                    mine = mine[np.argsort(term[mine], kind="stable")]
                    lists = [pa.ListArray.from_arrays(pa.array([0, len(mine)], pa.int32()), pa.array(c[mine])) for c in (term, doc, count)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([bundle], pa.int32()), *(batch.column(c).slice(row, 1) for c in ("block", "ids", "length")), *lists],
                        ["bundle", "block", "ids", "length", "term", "doc", "count"])

    kind = index.schema["ids"].dataType.simpleString()
    return index.mapInArrow(pick, f"bundle int, block long, ids {kind}, length array<long>, "
                                  "term array<int>, doc array<int>, count array<int>")


def _visit(shared, owner: int, documents: int, total: int, floors: np.ndarray, top: int) -> Callable[[pa.Table, pa.Table], tuple]:
    """What happens at one owner: add its terms' contributions to a bundle's scores in one block."""
    def add(scores: pa.Table, postings: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
        queries, bundle = shared.value, postings["bundle"][0].as_py()
        length, term, doc, count = (_flat(postings[c]) for c in ("length", "term", "doc", "count"))
        table = np.zeros((BUNDLE_QUERIES, len(length)), np.int64)
        if scores.num_rows:
            table[_flat(scores["query"]), _flat(scores["doc"])] = _flat(scores["score"])
        parts = _share(count.astype(np.int64), _norms(length, documents, total)[doc])
        edges = np.flatnonzero(np.diff(term, prepend=-1, append=-1)) if len(term) else np.zeros(0, np.int64)
        for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            places, repeats = queries.held(term[begin], bundle)
            table[places[:, None], doc[begin:end]] += (repeats * queries.weight[term[begin]])[:, None] * parts[begin:end]
        # The last place that counts in this block is a lower bound of the one in all blocks.
        floor = floors[bundle * BUNDLE_QUERIES:(bundle + 1) * BUNDLE_QUERIES].copy()
        if len(length) >= top:
            floor = np.maximum(floor, np.partition(table, len(length) - top, axis=1)[:, len(length) - top])
        return table, floor, bundle

    return add


def _carry(shared, owner: int, add: Callable) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Add an owner's contributions and hand on the scores that may still reach a place that counts."""
    def carry(scores: pa.Table, postings: pa.Table) -> pa.Table:
        table, floor, bundle = add(scores, postings)
        query, doc = np.nonzero((table > 0) & (table + shared.value.still_to_come(bundle, owner)[:, None] >= floor[:, None]))
        lists = [pa.array([c], pa.list_(kind)) for c, kind in ((query, pa.int32()), (doc, pa.int32()),
                                                               (table[query, doc], pa.int64()), (floor, pa.int64()))]
        return pa.table([*(postings[c].combine_chunks() for c in ("bundle", "block")), *lists],
                        ["bundle", "block", "query", "doc", "score", "floor"])

    return carry


def _choose(add: Callable, top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Add the last owner's contributions and keep the best documents of a block for each query."""
    def choose(scores: pa.Table, postings: pa.Table) -> pa.Table:
        table, floor, bundle = add(scores, postings)
        ids, found = postings["ids"].combine_chunks().flatten(), [np.zeros((3, 0), np.int64)]
        order = pc.rank(ids, tiebreaker="first").to_numpy().astype(np.int64)
        for query in np.flatnonzero((table > 0).any(axis=1)):
            good = np.flatnonzero(table[query] >= max(1, floor[query]))
            good = good[np.lexsort((order[good], -table[query][good]))][:top]
            found.append(np.stack([np.full(len(good), bundle * BUNDLE_QUERIES + query), good, table[query][good]]))
        query, doc, score = np.concatenate(found, axis=1)
        return pa.table([pa.array(query), ids.take(pa.array(doc)), pa.array(score)], ["query", "doc_id", "score"])

    return choose


def _round(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """Answer one round of queries: ``query`` (its place), ``doc_id`` and ``score`` of each one's best documents."""
    spark, bundles = docs.sparkSession, -(-len(queries.ids) // BUNDLE_QUERIES)
    kind = docs.schema["doc_id"].dataType.simpleString()
    index = _index(docs, queries)
    documents, total = _weigh(index, queries)
    shared = spark.sparkContext.broadcast(queries)
    floors = np.zeros(bundles * BUNDLE_QUERIES, np.int64)
    carried = "bundle int, block long, query array<int>, doc array<int>, score array<long>, floor array<long>"
    scores, last = spark.createDataFrame([], carried), len(OWNER_SHARES)

    for owner in range(last):
        carry = _carry(shared, owner, _visit(shared, owner, documents, total, floors, top))
        scores = staged(scores.groupBy("bundle", "block").cogroup(
            _postings(index, shared, owner, bundles).groupBy("bundle", "block")).applyInArrow(carry, carried), "search_scores")
        best = scores.select("bundle", F.posexplode("floor")).groupBy("bundle", "pos").agg(F.max("col").alias("floor")).toArrow()
        floors = np.zeros(len(floors), np.int64)
        floors[best["bundle"].to_numpy() * BUNDLE_QUERIES + best["pos"].to_numpy()] = best["floor"].to_numpy()

    choose = _choose(_visit(shared, last, documents, total, floors, top), top)
    return scores.groupBy("bundle", "block").cogroup(_postings(index, shared, last, bundles).groupBy("bundle", "block")).applyInArrow(
        choose, f"query long, doc_id {kind}, score long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of ``docs(doc_id, text)`` for every text of ``items(item_id, text)``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores are ranked by
    ``doc_id``, nulls last. Only documents that share a term with the item are ranked, so a null or empty text,
    on either side, has no row. Each row of ``docs`` is a document of its own, also if it repeats
    another. Items that repeat both id and text are answered once.
    """
    items = staged(items.select("item_id", "text").distinct(), "search_items")
    rounds = -(-items.count() // ROUND_QUERIES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, rounds)))
    result = items.join(docs.select("doc_id").limit(0), F.lit(False)).select(
        "item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    for number in range(rounds):
        asked = items.filter(part == number).toArrow().combine_chunks()
        words = hash_words(asked["text"].combine_chunks(), apart=term_breaks)
        found = staged(_round(docs, Queries.of(asked["item_id"].to_pylist(), words), top), "search_found")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        names = docs.sparkSession.createDataFrame(
            pa.table([pa.array(range(asked.num_rows), pa.int64()), asked["item_id"]], ["query", "item_id"]))
        result = result.unionByName(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return result
