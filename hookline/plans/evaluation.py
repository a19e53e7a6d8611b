"""Judging the trained models: validation, cross-validation, backtests, drift, audits and explanations.

Each job takes a session and the folder of snapshot tables. Fits that do not depend on each
other run at the same time, so that small ones share the cluster.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.functions.text import strip_ws
from hookline.functions.urls import MAX_SCORABLE_LENGTH, normalize_url
from hookline.operators import explain, metrics, sampling
from hookline.operators.distribution import greatest_gaps
from hookline.operators.knn import KnnModel
from hookline.operators.models import fit_model, score
from hookline.plans import jobs, pipeline, serving
from hookline.schema import FEATURE_NAMES, FLOAT_FEATURES
from hookline.session import fresh_dir, staged
from hookline.sources import sinks
from hookline.sources.tables import read_table
from hookline.streaming import scans

log = logging.getLogger(__name__)

PARALLEL_FITS = 6
# The slowest fits start first, so that none of them is left alone at the end.
FIT_ORDER = ["svm", "boosted_trees", "mlp", "random_forest", "logistic_regression", "knn", "decision_tree", "naive_bayes"]
TREE_MODELS = ("random_forest", "decision_tree", "boosted_trees")
KERNEL_SAMPLES = 512
PREDICTIONS = "model string, part string, row_id long, label int, prediction int, probability double"


def fit_and_score(spark: SparkSession, parts: dict[str, tuple[DataFrame, DataFrame]], names: list[str] | None = None) -> DataFrame:
    """Fit every model on the training rows of every part, and score the rows held out there.

    ``parts`` maps a name to (training rows, held-out rows). Returns the predictions with ``model`` and ``part``.
    """
    folder = fresh_dir(spark, "fold_predictions")

    def run(task: tuple[str, str]) -> str:
        name, part = task
        train, held = parts[part]
        keep = ("row_id", "label")
        if name == "knn":
            scored = KnnModel.fit(train, FEATURE_NAMES, k=5).transform(held, keep=keep)
        else:
            scored = score(fit_model(name, train, FEATURE_NAMES)[0], held, keep=keep)
        return sinks.write_table(scored.select(
            F.lit(name).alias("model"), F.lit(part).alias("part"), "row_id", F.col("label").cast("int").alias("label"),
            "prediction", "probability"), f"{folder}/{name}-{part}")

    tasks = [(name, part) for name in sorted(names or pipeline.MODEL_ORDER, key=FIT_ORDER.index) for part in parts]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        paths = list(pool.map(run, tasks))
    return spark.read.schema(PREDICTIONS).parquet(*paths)


def _scores(preds: DataFrame, keys: list[str]) -> DataFrame:
    """Number of rows, class-1 metrics and area under the ROC curve for each group of predictions."""
    rows = preds.groupBy(*keys).agg(F.count("*").alias("scored_rows"))
    return rows.join(metrics.classification_metrics(preds, keys), keys).join(metrics.auc_only(preds, keys), keys, "left")


def validate_models(spark: SparkSession, root: str) -> DataFrame:
    """How well each trained model does on the validation split, and which is the champion there.

    The figures are also written as JSON and as one text report per model.
    """
    preds = pipeline.predictions(spark, pipeline.train_all(spark, root)).filter(F.col("split") == "val")
    best = metrics.select_champion(preds, "val_f1").select(F.col("model").alias("best"))
    table = staged(_scores(preds, ["model"]).join(F.broadcast(best), F.col("model") == F.col("best"), "left").select(
        "model", F.col("scored_rows").alias("val_rows"), *[F.col(c).alias(f"val_{c}") for c in ("accuracy", "f1", "auc", "fpr", "fnr")],
        F.col("best").isNotNull().alias("is_champion")), "validation")
    folder = fresh_dir(spark, "validation_results")
    sinks.write_json_rows(table, f"{folder}/results")
    report = F.format_string("model: %s\nvalidation rows: %d\naccuracy: %.4f f1: %.4f false positives: %.4f false negatives: %.4f\n",
                             "model", "val_rows", "val_accuracy", "val_f1", "val_fpr", "val_fnr")
    sinks.write_text_reports(table.withColumn("report", report), f"{folder}/reports", "model", "report")
    return table


def cross_validate_models(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Every model fitted anew on all folds but one of the training split, and scored on that one.

    Mean and spread of F1 and AUC per model are written beside the result.
    """
    store = pipeline.train_all(spark, root)
    train = spark.read.parquet(f"{store}/splits").filter(F.col("split") == "train")
    folded = staged(sampling.stratified_folds(train, k), "training_folds")
    fold = F.col("fold")
    preds = fit_and_score(spark, {str(i): (folded.filter(fold != i), folded.filter(fold == i)) for i in range(1, k + 1)})
    table = staged(_scores(preds.withColumn("fold", F.col("part").cast("int")), ["model", "fold"]).select(
        "model", "fold", F.col("scored_rows").alias("test_rows"), *metrics.METRICS), "cross_validation")
    summary = table.groupBy("model").agg(*[f(c).alias(f"{c}_{n}") for c in ("f1", "auc") for n, f in (("mean", F.avg), ("std", F.stddev_pop))])
    sinks.write_json_rows(summary, fresh_dir(spark, "cross_validation_results") + "/summary")
    return table


def temporal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Train on the URLs first seen before each month, and test on that month's new ones.

    Preparation and models are fitted on the earlier months alone, so later URLs never change a row.
    """
    seen = (read_table(spark, root, "url_feed").filter(F.col("url").isNotNull() & F.col("seen_at").isNotNull())
            .groupBy(strip_ws(F.col("url")).alias("url")).agg(F.trunc(F.min("seen_at"), "month").alias("month")))
    rows = jobs.dedup_urls(spark, root).join(seen, "url")
    features = staged(pipeline.enrich(spark, root, rows).drop("extract_error"), "backtest_features")
    sizes = {r["month"]: r["n"] for r in features.groupBy("month").agg(F.count("*").alias("n")).collect()}
    parts, counts, before = {}, [], 0
    for month in sorted(sizes):
        if before:
            train, prep = pipeline.prepare_training_rows(spark, root, features.filter(F.col("month") < month))
            held = prep.transform(features.filter(F.col("month") == month))
            parts[month.isoformat()] = (staged(train, "backtest_train"), staged(held, "backtest_test"))
            counts.append((month.isoformat(), month, before, sizes[month]))
        before += sizes[month]
    if not parts:
        preds = spark.createDataFrame([], PREDICTIONS)
    else:
        preds = fit_and_score(spark, parts)
    months = spark.createDataFrame(counts, "part string, month date, train_urls long, test_urls long")
    return staged(_scores(preds, ["model", "part"]).join(F.broadcast(months), "part").select(
        "month", "model", "train_urls", "test_urls", *metrics.METRICS), "backtest")


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How differently each feature is distributed in the corpus and in the scan requests."""
    requests = read_table(spark, root, "scan_requests").select("request_id", "url").dropDuplicates(["request_id"])
    accepted = requests.filter(F.col("url").isNotNull() & (F.length(normalize_url(F.col("url"))) <= MAX_SCORABLE_LENGTH))

    def features(rows: DataFrame) -> DataFrame:
        table = pipeline.enrich(spark, root, rows)
        return table.select(*[F.round(c, 9).alias(c) if c in FLOAT_FEATURES else F.col(c) for c in FEATURE_NAMES])

    return greatest_gaps(features(jobs.dedup_urls(spark, root)), features(accepted), FEATURE_NAMES, ("corpus", "scan"))


def scan_verdict_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logged scan verdicts against the feeds' labels, per day, apart for URLs that the model was trained on."""
    store = pipeline.train_all(spark, root)
    logged = scans.read_scan_log(spark, serving.scan_log(spark, root))
    truth = jobs.resolve_label_conflicts(spark, root).groupBy(normalize_url(F.col("url")).alias("url")).agg(F.max("label").alias("label"))
    trained = (spark.read.parquet(f"{store}/splits").filter(F.col("split") == "train")
               .select(normalize_url(F.col("url")).alias("url"), F.lit(True).alias("trained")).distinct())
    known = logged.select("ts", "url", F.col("is_phishing").cast("int").alias("prediction")).join(truth, "url").join(trained, "url", "left")
    keys = ["day", "in_training"]
    counts = metrics.confusion_matrix(known.withColumn("day", F.to_date("ts")).withColumn("in_training", F.coalesce("trained", F.lit(False))), keys)
    tp = F.col("tp")
    return counts.select(*keys, (tp + F.col("fp") + F.col("fn") + F.col("tn")).alias("known"), "tp", "fp", "fn", "tn",
                         F.try_divide(tp, tp + F.col("fp")).alias("precision"), F.try_divide(tp, tp + F.col("fn")).alias("recall"))


def explain_with(spark: SparkSession, store: str, name: str, rows: DataFrame) -> DataFrame:
    """Shapley values of all 30 prepared features for ``rows``, by the method that fits the stored model."""
    if name in TREE_MODELS:
        return explain.shap_tree(pipeline.load_model(spark, store, name), rows, FEATURE_NAMES, name)
    train = spark.read.parquet(f"{store}/splits").filter(F.col("split") == "train")
    background = staged(explain.shap_background(train, FEATURE_NAMES), "background")
    if name == "logistic_regression":
        means = background.filter("kind = 'sample'").agg(*[F.avg(f).alias(f) for f in FEATURE_NAMES]).first().asDict()
        return explain.shap_linear(pipeline.load_model(spark, store, name), rows, FEATURE_NAMES, means)
    return explain.shap_kernel(lambda df, keep: pipeline.score_with(spark, store, name, df, keep=tuple(keep)), rows, FEATURE_NAMES,
                               background.filter("kind = 'centroid'"), name, KERNEL_SAMPLES)


def explain_scored_urls(spark: SparkSession, root: str, k: int = 8, name: str | None = None) -> DataFrame:
    """The ``k`` features that moved the champion's score of each scan request most, out of all 30.

    Requests for the same URL share one explanation. ``rest_value`` sums the features not listed, so base, rest
    and listed values add up to the model's output: the class-1 probability, or the log-odds for
    logistic regression and boosted trees. Another trained model can be named.
    """
    if not 1 <= k <= len(FEATURE_NAMES):
        raise ValueError(f"k must lie between 1 and {len(FEATURE_NAMES)}")
    store = pipeline.serving_store(spark, root)
    name = name or pipeline.champion_name(spark, store)
    requests = read_table(spark, root, "scan_requests").select("request_id", "url").dropDuplicates(["request_id"])
    prepared = staged(pipeline.prepare_requests(spark, root, requests, store), "explained_requests")
    urls = staged(prepared.dropDuplicates(["__keep_url"]).select(
        F.monotonically_increasing_id().alias("row_id"), F.col("__keep_url").alias("url"), *FEATURE_NAMES), "explained_urls")
    place = F.array_position(F.array(*[F.lit(f) for f in FEATURE_NAMES]), F.col("feature"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.abs("shap_value")).alias("order"), place.alias("place"), "feature", "shap_value")))
    per_url = explain_with(spark, store, name, urls).groupBy("row_id").agg(
        ranked.alias("values"), F.first("base_value").alias("base_value"))  # 30 values for each URL

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda sum_, v: sum_ + v["shap_value"])

    explained = per_url.select("row_id", "base_value", total(F.slice("values", k + 1, len(FEATURE_NAMES))).alias("rest_value"),
                               (F.col("base_value") + total(F.col("values"))).alias("model_output"),
                               F.posexplode(F.slice("values", 1, k)).alias("pos", "value"))
    listed = urls.select("row_id", "url").join(explained, "row_id")
    return prepared.select(F.col("__keep_request_id").alias("request_id"), F.col("__keep_url").alias("url")).join(listed, "url").select(
        "request_id", (F.col("pos") + 1).cast("int").alias("position"), "value.feature", F.round("value.shap_value", 5).alias("shap_value"),
        "rest_value", "base_value", "model_output", F.lit(name).alias("model_used"))
