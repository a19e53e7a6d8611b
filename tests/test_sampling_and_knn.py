"""Sampling laws, domain splits, folds, and exact nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hookline.operators import sampling
from hookline.operators.knn import KnnModel, _nearest


def test_split_sizes():
    assert sampling.split_sizes(58) == (43, 6, 9)


def test_split_by_domain_is_disjoint(spark):
    rows = [(i, f"d{i % 58}.test") for i in range(580)]
    df = spark.createDataFrame(rows, "row_id long, registered_domain string")
    out = sampling.split_by_domain(df).groupBy("registered_domain").agg(F.countDistinct("split").alias("n"),
                                                                         F.first("split").alias("split"))
    assert out.filter("n > 1").count() == 0
    sizes = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert sizes == {"train": 43, "val": 6, "test": 9}


def test_sample_balance_shuffle_folds(spark):
    rows = [(i, i % 3 == 0 and 1 or 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "row_id long, label int")
    s = sampling.sample_per_class(df, 100)
    assert {r["label"]: r["count"] for r in s.groupBy("label").count().collect()} == {0: 100, 1: 100}
    b = sampling.balance_classes(df)
    counts = {r["label"]: r["count"] for r in b.groupBy("label").count().collect()}
    assert counts[0] == counts[1] == 333
    p = sampling.shuffle_rows(df.repartition(7))
    assert sorted(r[0] for r in p.select("position").collect()) == list(range(1, 1001))
    again = {r["row_id"]: r["position"] for r in sampling.shuffle_rows(df.coalesce(1)).collect()}
    assert all(again[r["row_id"]] == r["position"] for r in p.collect())
    f = sampling.stratified_folds(df, 10)
    for label in (0, 1):
        sizes = [r["count"] for r in f.filter(F.col("label") == label).groupBy("fold").count().collect()]
        assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1


def test_knn_answers_queries_far_outside(spark):
    train = [(i, float(i % 10), float(i // 10), i % 2) for i in range(100)]
    query = [(1, 1e6, -1e6), (2, -5e4, 3.0), (3, 4.2, 4.1)]
    model = KnnModel.fit(spark.createDataFrame(train, "row_id long, a double, b double, label int"), ["a", "b"], 5)
    got = {r["row_id"]: r["probability"] for r in model.transform(
        spark.createDataFrame(query, "row_id long, a double, b double"), keep=("row_id",)).collect()}
    for row, a, b in query:
        near = sorted(train, key=lambda t: (((t[1] - a) ** 2 + (t[2] - b) ** 2) ** 0.5, t[0]))[:5]
        assert abs(got[row] - sum(t[3] for t in near) / 5) < 1e-9


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    train = rng.integers(0, 6, size=(300, 3)).astype(float)  # many repeated vectors and tied distances
    labels = rng.integers(0, 2, size=300)
    query = rng.normal(2.5, 2.0, size=(60, 3))
    tdf = spark.createDataFrame([(i, *map(float, train[i]), int(labels[i])) for i in range(300)],
                                "row_id long, a double, b double, c double, label int")
    qdf = spark.createDataFrame([(1000 + i, "test", *map(float, query[i])) for i in range(60)],
                                "row_id long, split string, a double, b double, c double")
    got = {r["row_id"]: r["probability"] for r in KnnModel.fit(tdf, ["a", "b", "c"], 5).transform(qdf).collect()}
    ids = np.arange(300)
    for i in range(60):
        d = np.sqrt(((train - query[i]) ** 2).sum(1))
        top = np.lexsort((ids, d))[:5]
        assert abs(got[1000 + i] - labels[top].mean()) < 1e-9


def test_knn_plan_stays_small_over_many_rounds(spark):
    train = [(i, float(2 ** (i % 20)), float(i % 7), i % 2) for i in range(200)]
    model = KnnModel.fit(spark.createDataFrame(train, "row_id long, a double, b double, label int"), ["a", "b"], 5)
    scored = model.transform(spark.createDataFrame([(1, 3e5, 2.0), (2, 1.0, 1.0)], "row_id long, a double, b double"), keep=("row_id",))
    plan = scored._jdf.queryExecution().analyzed().toString()
    assert model.span / model.side > 8 and "Window" not in plan and len(plan) < 10_000
    assert scored.count() == 2


def test_knn_sorts_only_the_nearest_candidates_of_a_batch():
    batch = pa.RecordBatch.from_pydict({"__qid": [7, 3, 7, 7, 3], "__tid": [1, 2, 3, 4, 5], "__tl": [0, 1, 0, 1, 0],
                                        "__dist": [2.0, 1.0, 1.0, 2.0, 0.5]})
    cut = pa.Table.from_batches(_nearest(2)(iter([batch]))).to_pydict()
    assert list(zip(cut["__qid"], cut["__tid"])) == [(3, 5), (3, 2), (7, 3), (7, 1)]


def test_knn_with_more_queries_than_training_rows(spark):
    train = [(i, float(i), float(i % 5), i % 2) for i in range(30)]
    query = [(i, i / 7, i % 11 / 2) for i in range(200)]
    model = KnnModel.fit(spark.createDataFrame(train, "row_id long, a double, b double, label int"), ["a", "b"], 5)
    got = {r["row_id"]: r["probability"] for r in model.transform(
        spark.createDataFrame(query, "row_id long, a double, b double"), keep=("row_id",)).collect()}
    for row, a, b in query:
        near = sorted(train, key=lambda t: (((t[1] - a) ** 2 + (t[2] - b) ** 2) ** 0.5, t[0]))[:5]
        assert abs(got[row] - sum(t[3] for t in near) / 5) < 1e-9
