"""Validation, folds, drift, audits and explanations, on a store with the quickest models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hookline.functions.text import strip_ws
from hookline.operators.models import score
from hookline.plans import evaluation, pipeline, serving
from tests.conftest import data_dir

QUICK = ["decision_tree", "logistic_regression", "naive_bayes"]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        store = str(tmp_path_factory.mktemp("models"))
        patch.setattr(pipeline, "MODEL_ORDER", QUICK)
        patch.setattr(pipeline, "model_store_dir", lambda spark, root: store)
        yield data_dir("sf0.001")


@pytest.mark.parametrize("name", [*QUICK])
def test_explanations_add_up_for_every_request(spark, root, name, monkeypatch):
    monkeypatch.setattr(evaluation, "KERNEL_SAMPLES", 64)
    rows = evaluation.explain_scored_urls(spark, root, k=5, name=name).toPandas()
    scored = pipeline.score_requests(spark, root, spark.read.parquet(f"{root}/scan_requests.parquet").select(
        "request_id", "url").dropDuplicates(["request_id"]), name=name).toPandas().set_index("request_id")
    assert set(rows["request_id"]) == set(scored.index) and len(rows) == 5 * len(scored)
    for request, part in rows.sort_values("position").groupby("request_id"):
        first = part.iloc[0]
        assert part["position"].tolist() == [1, 2, 3, 4, 5] and (np.diff(part["shap_value"].abs()) <= 1e-9).all()
        assert first["base_value"] + first["rest_value"] + part["shap_value"].sum() == pytest.approx(first["model_output"], abs=1e-3)
        output = first["model_output"]
        chance = 1 / (1 + np.exp(-output)) if name == "logistic_regression" else output
        assert chance == pytest.approx(scored.loc[request, "probability_score"], abs=1e-3)


def test_validation_has_one_champion(spark, root):
    rows = {r["model"]: r for r in evaluation.validate_models(spark, root).collect()}
    preds = pipeline.predictions(spark, pipeline.train_all(spark, root)).filter("split = 'val'").toPandas()
    assert set(rows) == set(QUICK)
    for model, part in preds.groupby("model"):
        assert rows[model]["val_rows"] == len(part)
        assert rows[model]["val_accuracy"] == pytest.approx((part["label"] == part["prediction"]).mean())
    best = max(QUICK, key=lambda m: rows[m]["val_f1"])
    assert [m for m in rows if rows[m]["is_champion"]] == [best]


def test_each_training_row_is_held_out_once(spark, root):
    rows = evaluation.cross_validate_models(spark, root, k=3).toPandas()
    train = spark.read.parquet(f"{pipeline.train_all(spark, root)}/splits").filter("split = 'train'").count()
    assert (rows.groupby("model")["test_rows"].sum() == train).all() and len(rows) == 3 * len(QUICK)
    assert rows.groupby("fold")["test_rows"].nunique().eq(1).all()


def test_backtest_never_uses_later_months(spark, root, tmp_path):
    rows = evaluation.temporal_backtest(spark, root).toPandas().sort_values(["month", "model"])
    sizes = rows.drop_duplicates("month")
    assert (sizes["train_urls"] + sizes["test_urls"]).tolist()[:-1] == sizes["train_urls"].tolist()[1:]
    last = sizes["month"].max()
    for name in ("suffix_rules", "whois_records", "dns_records", "fetch_results", "url_feed"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "url_feed":
            later = table.groupBy(strip_ws(F.col("url")).alias("u")).agg(F.min("seen_at").alias("first")).filter(F.col("first") >= F.lit(last))
            table = table.join(later, strip_ws(F.col("url")) == F.col("u"), "left_anti")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    earlier = evaluation.temporal_backtest(spark, str(tmp_path)).toPandas().sort_values(["month", "model"])
    kept = rows[rows["month"] < last]
    assert len(kept) == len(earlier) > 0
    assert np.allclose(kept["f1"].to_numpy(), earlier["f1"].to_numpy())


def test_audit_counts_every_known_scan(spark, root):
    rows = evaluation.scan_verdict_audit(spark, root).toPandas()
    assert (rows["known"] == rows[["tp", "fp", "fn", "tn"]].sum(axis=1)).all() and rows["known"].sum() > 0
    assert not rows.duplicated(["day", "in_training"]).any()
    assert rows["known"].sum() <= serving.stream_scan_log(spark, root).count()
