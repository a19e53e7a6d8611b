"""Fitted preprocessing values and golden evaluation metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hookline.operators import metrics, preprocess

# Confusion matrices recorded for eight classifiers, with their published metrics.
GOLDEN = [
    ("random_forest", 616, 35, 46, 462, 0.930112, 0.929577, 0.909449, 0.919403, 0.053763, 0.090551),
    ("decision_tree", 598, 53, 57, 451, 0.905091, 0.894841, 0.887795, 0.891304, 0.081413, 0.112205),
    ("svm", 621, 30, 42, 466, 0.937877, 0.939516, 0.917323, 0.928287, 0.046083, 0.082677),
    ("logistic_regression", 604, 47, 44, 464, 0.921484, 0.908023, 0.913386, 0.910697, 0.072197, 0.086614),
    ("knn", 613, 38, 60, 448, 0.915444, 0.921811, 0.881890, 0.901408, 0.058372, 0.118110),
    ("naive_bayes", 624, 27, 90, 418, 0.899051, 0.939326, 0.822835, 0.877230, 0.041475, 0.177165),
    ("mlp", 632, 19, 43, 465, 0.946506, 0.960744, 0.915354, 0.937500, 0.029186, 0.084646),
    ("boosted_trees", 620, 31, 52, 456, 0.928387, 0.936345, 0.897638, 0.916583, 0.047619, 0.102362),
]


def _expand(spark):
    rows = []
    for g in GOLDEN:
        name, tn, fp, fn, tp = g[:5]
        for label, pred, n in ((0, 0, tn), (0, 1, fp), (1, 0, fn), (1, 1, tp)):
            rows += [(name, "test", label, pred)] * n
    return spark.createDataFrame(rows, "model string, split string, label int, prediction int")


def test_golden_metrics(spark):
    got = {r["model"]: r for r in metrics.classification_metrics(_expand(spark), ["model"]).collect()}
    for g in GOLDEN:
        r = got[g[0]]
        for col, want in zip(["accuracy", "precision", "recall", "f1", "fpr", "fnr"], g[5:]):
            assert r[col] == pytest.approx(want, abs=5e-7), (g[0], col)


def test_roc_auc_matches_pair_count(spark):
    rows = [("m", "test", 1, 0.9), ("m", "test", 0, 0.8), ("m", "test", 1, 0.8), ("m", "test", 0, 0.1),
            ("m", "test", 1, 0.4), ("n", "test", 1, 0.5)]
    df = spark.createDataFrame(rows, "model string, split string, label int, probability double")
    roc = {(r["model"], r["threshold"]): r for r in metrics.roc_curve_auc(df).collect()}
    pos = [0.9, 0.8, 0.4]
    neg = [0.8, 0.1]
    pairs = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    assert roc[("m", None)]["auc"] == pytest.approx(pairs)
    assert roc[("n", None)]["auc"] is None and roc[("n", 0.5)]["fpr"] is None


def test_impute_cap_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    imp = preprocess.MedianImputer(["x"]).fit(df)
    assert imp.medians()["x"] == pytest.approx(2.5)
    full = df.filter(F.col("x").isNotNull())
    cap = preprocess.OutlierCapper(["x"]).fit(full)
    assert cap.caps()["x"] == pytest.approx((-7.25, 13.75))
    sc = preprocess.PopulationScaler(["x"]).fit(full)
    assert sc.stats()["x"] == pytest.approx((4.0, 3.535534), abs=1e-6)
    flags = spark.createDataFrame([(0.0,), (0.0,), (0.0,), (0.0,), (1.0,)], "x double")
    skipped = preprocess.OutlierCapper(["x"]).fit(flags).transform(flags)
    clipped = preprocess.OutlierCapper(["x"], skipZeroIqr=False).fit(flags).transform(flags)
    assert sorted(r[0] for r in skipped.collect()) == [0, 0, 0, 0, 1]
    assert sorted(r[0] for r in clipped.collect()) == [0, 0, 0, 0, 0]


def test_fit_uses_training_rows_only(spark):
    base = [(i, "train", float(i)) for i in range(1, 21)]
    a = spark.createDataFrame(base + [(100, "test", 1e6)], "row_id long, split string, x double")
    b = spark.createDataFrame(base + [(100, "test", -5.0)], "row_id long, split string, x double")
    fa, _ = preprocess.fit_chain(a, ["x"], F.col("split") == "train")[0], None
    fb, _ = preprocess.fit_chain(b, ["x"], F.col("split") == "train")[0], None
    assert [m.getOrDefault(m.values) for m in fa] == [m.getOrDefault(m.values) for m in fb]


def test_leakage_flags(spark):
    rows = [(1, 1.0)] * 175 + [(1, 0.0)] * 825 + [(0, 1.0)] * 5736 + [(0, 0.0)] * 4264
    df = spark.createDataFrame(rows, "label int, page_fetch_success double")
    r = preprocess.leakage_audit(df, ["page_fetch_success"]).first()
    assert (r["phishing_mean"], r["legit_mean"], r["abs_diff"], r["flag"]) == (0.175, 0.5736, 0.3986,
                                                                               "POTENTIAL LEAKAGE")


def test_aligner_requires_label_in_train_mode(spark):
    df = spark.createDataFrame([(1, 10)], "row_id long, url_length int")
    with pytest.raises(ValueError):
        preprocess.FeatureAligner().transform(df)
    out = preprocess.FeatureAligner(mode="score", values=[7.0] * 30).transform(df)
    assert out.columns[1:3] == ["url_length", "digit_ratio"] and out.first()["digit_ratio"] == 7.0
