"""Operators over whole corpora: near copies, mixtures, rollups and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hookline.llm import decontamination, mixing, ngram_join, quality, token_rollup
from hookline.session import fresh_dir, staged
from tests.llm.conftest import ODD_TEXTS, sentence, table


def ngrams(text, width):
    words = (text or "").lower().split()
    return {tuple(words)} if 0 < len(words) < width else {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def expected_groups(texts, width, similarity):
    sets, group = [ngrams(t, width) for t in texts], list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= similarity * len(one | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


def test_similar_documents_match_all_pairs(spark, rng):
    texts = [t for t in ODD_TEXTS if t is None or t.isascii()]
    for size in (3, 12, 60, 200):
        base = sentence(rng, size).split()
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(size)] = sentence(rng, 1)
            texts.append(" ".join(words))
    crowd = sentence(rng, 80).split()  # more copies than are compared in pairs
    for i in range(130):
        texts.append(" ".join([*crowd[:i % 80], f"new{i}", *crowd[i % 80 + 1:]]))
    for width, similarity in ((4, 85), (5, 80)):
        sets, group = expected_groups(texts, width, similarity)
        rows = ngram_join.similar_documents(table(spark, list(enumerate(texts))), width, similarity).collect()
        assert len(rows) == len(texts)
        for row in rows:
            assert (row.n_ngrams, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id]), texts[row.doc_id]


def test_one_document_of_each_group_stays(spark, rng):
    text = sentence(rng, 50)
    docs = table(spark, [(1, text, 0), (2, text, 1), (2, text, 2), (3, "", 3), (4, None, 4), (None, text, 5)], "doc_id long, text string, size int")
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_mixture_meets_targets(spark, rng):
    rows = [(i, sentence(rng, rng.randint(1, 30)), None if i % 7 == 0 else f"s{i % 3 if i % 2 else 0}") for i in range(900)]
    docs = table(spark, [*rows, (1000, None, "s1"), (1001, "", "void")], "doc_id long, text string, source string")
    shares = mixing.document_shares(docs, shard_words=1000)
    found = shares.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"),
                                         F.sum(F.col("size") * F.size("drawn")).alias("taken"), F.max(F.size("drawn")).alias("most")).collect()
    sizes = {r.source: r["size"] for r in found}
    names = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, targets = 1.5 * sum(sizes.values()), {}
    while True:  # share by weight, fix those above twice their size, share the rest again
        rest = {s: w for s, w in weights.items() if s not in targets}
        level = left / sum(rest.values())
        above = [s for s, w in rest.items() if level * w > 2 * sizes[s]]
        if not above:
            targets |= {s: level * w for s, w in rest.items()}
            break
        for s in above:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
    for row in found:
        assert abs(row.target - targets[row.source]) < 1e-6 and abs(row.taken - row.target) <= 30 and row.most <= 2
    again = mixing.document_shares(docs, shard_words=1000)
    assert shares.exceptAll(again).count() == 0
    mixed = mixing.mixed_documents(docs, shard_words=1000)
    assert mixed.columns == docs.columns and mixed.count() == shares.agg(F.sum(F.size("drawn"))).first()[0]
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_every_shard_holds_the_mix(spark):
    # 60,000 documents of one word in two sources: far more shards than a source once had blocks for.
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("w").alias("text"), F.when(
        F.col("id") < 30_000, "a").otherwise("b").alias("source"))
    drawn = mixing.document_shares(docs, weights=(1.0, 1.0), total_share=1.0, shard_words=120).select("source", F.explode("drawn.shard").alias("shard"))
    shards = drawn.groupBy("shard").agg(F.count("*").alias("n"), F.avg((F.col("source") == "a").cast("int")).alias("part")).toPandas()
    assert len(shards) == 512 and shards.n.sum() == 60_000
    assert shards.part.std() < 0.08 and shards.part.between(0.2, 0.8).all()


def test_splitting_tree_keeps_every_quota(spark):
    quotas = {0: 37, 1: 1, 2: 90}
    dealt = mixing.deal_quotas(table(spark, list(quotas.items()), "source_id int, n int"), 3, 5).toPandas()
    assert dealt.groupby("source_id").n.sum().to_dict() == quotas
    assert set(dealt.groupby("shard").n.sum()) == {16}


def test_rollup_counts_each_batch_once(spark):
    folder = fresh_dir(spark, "rollup_test")
    counts = table(spark, [(1, "s", "en", "v1", 5), (2, "s", None, "v1", 7), (3, None, "en", "v1", 1)],
                   "doc_id long, source string, lang string, tokenizer string, tokens long")
    for _ in range(2):
        token_rollup.commit_batch(token_rollup.inserted(counts), folder, "first")
    token_rollup.commit_batch(token_rollup.deleted(counts.filter("doc_id = 3")), folder, "second")
    after = counts.filter("doc_id = 1").withColumns({"tokenizer": F.lit("v2"), "tokens": F.lit(6).cast("long")})
    token_rollup.commit_batch(token_rollup.revised(counts.filter("doc_id = 1"), after), folder, "third")
    assert {tuple(r) for r in token_rollup.token_totals(spark, folder).collect()} == {("s", None, "v1", 1, 7), ("s", "en", "v2", 1, 6)}


def test_filtering_stages_keep_every_column(spark, rng):
    texts = ["", None, *(sentence(rng, 30) for _ in range(6))]
    own = {"_key": "a", "_n": "b", "found": "c", "quality": "d", "row_key": "e", "text_key": "f", "key": "g", "hit": "h"}
    docs = spark.createDataFrame([(i, t, *own.values()) for i, t in enumerate(texts)],
                                 "doc_id long, text string, " + ", ".join(f"{c} string" for c in own))
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([("x", texts[-1])], "item_id string, text string")
    expected = {r["doc_id"]: r for r in docs.collect()}
    for kept, ids in ((quality.keep_good_documents(docs, labels, threshold=0.0), set(range(8))),
                      (ngram_join.keep_one_of_each(docs), set(range(8))),
                      (decontamination.remove_contaminated(docs, benchmark), set(range(7))),
                      (decontamination.remove_contaminated(docs, benchmark.limit(0)), set(range(8)))):
        assert kept.columns == docs.columns
        assert {r["doc_id"]: r for r in kept.collect()} == {i: expected[i] for i in ids}
