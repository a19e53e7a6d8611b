"""The end-to-end training path: corpus, features, splits, models, holdout, scoring.

Trained artefacts are written once under the shared checkpoint folder
(``model_store_dir``) and reloaded by every scoring job, the way a scheduled
pipeline separates training from serving.  Each step is a function of the
session and the snapshot folder.
"""

from __future__ import annotations

import hashlib
import json
import logging
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.operators import corpus, metrics, preprocess, sampling
from hookline.operators.features import extract_features, fetch_features
from hookline.operators.knn import KnnModel
from hookline.operators.models import fit_model, score
from hookline.plans import jobs
from hookline.functions.domains import same_domain
from hookline.functions.text import strip_ws
from hookline.functions.urls import MAX_SCORABLE_LENGTH, normalize_url
from hookline.schema import FEATURE_NAMES, FLOAT_FEATURES, MODEL_ORDER, RETRIEVAL
from hookline.session import checkpoint_root, fresh_dir, path_exists, staged
from hookline.sources import sinks
from hookline.sources.tables import PROJECT_TABLES, read_table, table_path

log = logging.getLogger("hookline")

# Names, in a model store, of tuned releases and of the table that ranks a release's models.
RELEASE, RANKING = "release-", "ranking"


def enrich(spark: SparkSession, root: str, rows: DataFrame, crawl: DataFrame | None = None) -> DataFrame:
    return extract_features(rows, jobs.rules_of(spark, root), read_table(spark, root, "whois_records"),
                            read_table(spark, root, "dns_records"), read_table(spark, root, "fetch_results"),
                            jobs.AS_OF, crawl_features=crawl)


def crawl_features(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Per-page features of the crawl snapshot, computed once and kept in the model store.

    Scoring jobs (and every stream micro-batch) join these small rows
    instead of parsing the crawl again.
    """
    folder = f"{store}/crawl_features"
    done = _finished(spark, f"{folder}/*/_SUCCESS")
    if not done:  # a write that broke off has no marker and is left alone
        done = [f"{folder}/{uuid.uuid4().hex}"]
        sinks.write_table(fetch_features(read_table(spark, root, "fetch_results"), jobs.rules_of(spark, root)), done[0])
    return spark.read.parquet(done[0])


# ---- corpus -------------------------------------------------------------------

def collect_url_corpus(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Phishing and legitimate URLs from every feed, valid, distinct, conflict-free and balanced.

    The corpus is written as CSV (whole and one folder per class) and returned.
    """
    tagged = corpus.tagged_feed_urls(read_table(spark, root, "url_feed")).select("url", "label")
    ranked = read_table(spark, root, "ranked_domains")
    domain = strip_ws(F.col("domain"))
    extra = ranked.filter(domain.isNotNull() & (domain != "")).select(
        F.concat(F.lit("https://"), domain).alias("url"), F.lit(0).alias("label"))
    candidates = corpus.filter_valid_urls(tagged.unionByName(extra))
    resolved = corpus.resolve_label_conflicts(candidates.groupBy("url", "label").agg(F.lit(1).alias("__x")))
    log.info("urls in both classes (kept as phishing): %d", corpus.count_conflicts(resolved))
    distinct = resolved.select("url", "label")
    sizes = {r["label"]: r["n"] for r in distinct.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) == 2 and sizes[0] != sizes[1]:
        m = min(sizes.values())
        ranked_rows = sampling.hash_rank(distinct, ["label"], F.col("url"), "collect_url_corpus", seed, "__r")
        distinct = ranked_rows.filter(F.col("__r") <= m).drop("__r")
    folder = fresh_dir(spark, "url_corpus")
    paths = sinks.write_url_corpus(distinct, folder)
    return sinks.read_url_corpus(spark, paths["whole"], "url string, label int")


def write_url_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The labelled corpus written as CSV (whole and per class) and read back."""
    rows = jobs.read_labelled_urls(spark, root)
    paths = sinks.write_url_corpus(rows, fresh_dir(spark, "labelled_corpus"))
    return sinks.read_url_corpus(spark, paths["whole"])


def build_feature_dataset(spark: SparkSession, root: str, num_urls: int = 5000) -> DataFrame:
    """Labelled URLs, deduplicated, sampled per class and enriched to 30 features; written as Parquet."""
    rows = corpus.dedup_urls(jobs.read_labelled_urls(spark, root), "load")
    rows = sampling.sample_per_class(rows, num_urls)
    features = enrich(spark, root, rows)
    failures = features.filter("extract_error").count()
    log.info("feature extraction failures: %d", failures)
    path = sinks.write_table(features, fresh_dir(spark, "feature_dataset") + "/features")
    return spark.read.parquet(path)


def build_url_only_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The 30-feature table of all labelled URLs without any lookup, for a fast first model; written as Parquet.

    Features that need WHOIS, DNS or crawl data hold the values of a failed lookup.
    """
    table = staged(extract_features(jobs.dedup_urls(spark, root), fetch_content=False), "url_only_dataset")
    log.info("urls that could not be parsed: %d", table.filter("extract_error").count())
    return table.select("row_id", "url", *FEATURE_NAMES, "label")


def write_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """URL, 30 features and label of the whole deduplicated corpus and of the holdout, as Parquet."""
    rows = corpus.dedup_urls(jobs.read_labelled_urls(spark, root), "load")
    corpus_features = enrich(spark, root, rows).withColumn("source", F.lit("corpus"))
    holdout = build_external_holdout_rows(spark, root)
    holdout_features = enrich(spark, root, holdout.select(F.col("entry_id").alias("row_id"), "url", "label")) \
        .withColumn("source", F.lit("holdout"))
    both = corpus_features.unionByName(holdout_features).drop("extract_error")
    path = sinks.write_table(both, fresh_dir(spark, "feature_table") + "/features", ["source"])
    return spark.read.parquet(path)


# ---- splits and preprocessing ---------------------------------------------------

def preprocess_features(spark: SparkSession, root: str, features: DataFrame, skip_zero_iqr: bool = True,
                        balance: bool = True):
    """Domain-disjoint, imputed, capped, balanced and scaled splits of a feature table.

    Returns (split table, preprocessing pipeline model, leakage report).  Fits
    use training rows only: medians on the unbalanced split, caps on the
    imputed one, the scaler and the leakage audit on the capped, balanced one.
    """
    aligned = preprocess.FeatureAligner(keep=["row_id", "url"]).transform(features)
    rows = jobs.rules_of(spark, root).add_url_parts(aligned, "url", parts=("registered_domain",))
    rows = corpus.dedup_urls(rows, "preprocess")
    rows = preprocess.dedup_feature_rows(rows, FEATURE_NAMES, FLOAT_FEATURES)
    rows = sampling.split_by_domain(rows).checkpoint(eager=True)
    rows = preprocess.sentinel_to_null(rows)
    train = F.col("split") == "train"
    imputer = preprocess.MedianImputer(FEATURE_NAMES).fit(rows.filter(train))
    imputed = imputer.transform(rows)
    capper = preprocess.OutlierCapper(FEATURE_NAMES, skipZeroIqr=skip_zero_iqr).fit(imputed.filter(train))
    capped = capper.transform(imputed)
    train_rows = capped.filter(train)
    if balance:
        train_rows = sampling.balance_classes(train_rows)
    scaler = preprocess.PopulationScaler(FEATURE_NAMES).fit(train_rows)
    leakage = preprocess.leakage_audit(train_rows, RETRIEVAL)
    kept = train_rows.unionByName(capped.filter(~train))
    scaled = scaler.transform(kept)
    medians = imputer.medians()
    aligner = preprocess.FeatureAligner(mode="score", values=[medians[c] for c in FEATURE_NAMES], keep=["row_id"])
    prep = PipelineModel(stages=[aligner, preprocess.SentinelToNull(), imputer, capper, scaler])
    return scaled, prep, leakage, capped


def prepare_training_rows(spark: SparkSession, root: str, features: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Distinct, balanced and scaled training rows, and the pipeline that prepares any other rows alike.

    Everything is fitted on ``features``, and only they lose rows.
    """
    aligned = preprocess.FeatureAligner(keep=["row_id", "url"]).transform(features)
    rows = preprocess.dedup_feature_rows(corpus.dedup_urls(aligned, "preprocess"), FEATURE_NAMES, FLOAT_FEATURES)
    rows = preprocess.sentinel_to_null(staged(rows, "distinct_training_rows"))
    imputer = preprocess.MedianImputer(FEATURE_NAMES).fit(rows)
    imputed = imputer.transform(rows)
    capper = preprocess.OutlierCapper(FEATURE_NAMES).fit(imputed)
    balanced = sampling.balance_classes(capper.transform(imputed))
    scaler = preprocess.PopulationScaler(FEATURE_NAMES).fit(balanced)
    medians = imputer.medians()
    aligner = preprocess.FeatureAligner(mode="score", values=[medians[c] for c in FEATURE_NAMES], keep=["row_id"])
    return scaler.transform(balanced), PipelineModel(stages=[aligner, preprocess.SentinelToNull(), imputer, capper, scaler])


def preprocess_splits(spark: SparkSession, root: str) -> DataFrame:
    """Train/val/test splits written to a split store, with the leakage report as JSON."""
    features = build_feature_dataset(spark, root)
    scaled, _, leakage, capped = preprocess_features(spark, root, features)
    folder = fresh_dir(spark, "preprocess_splits")
    sinks.write_split_store(scaled, f"{folder}/scaled")
    sinks.write_split_store(capped.filter(F.col("split") != "train"), f"{folder}/unscaled")
    sinks.write_keyed_json(spark, [r.asDict() for r in leakage.collect()], "feature", f"{folder}/leakage")
    return sinks.load_split_store(spark, f"{folder}/scaled")


# ---- training and the model store ------------------------------------------------

def model_store_dir(spark: SparkSession, root: str) -> str:
    """Where models of a snapshot are kept; new or changed table files lead to another folder."""
    conf, jvm, state = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm, [root.rstrip("/")]
    for name in PROJECT_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        if path_exists(spark, table_path(root, name)):
            state += sorted(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}"
                            for f in path.getFileSystem(conf).listStatus(path))
    key = hashlib.sha1("\n".join(state).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/hookline/model_store/{key}"


def _finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that hold the marker file which a writer leaves last, in order."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker) or []
    return sorted(str(st.getPath().getParent().toString()) for st in found)


def train_all(spark: SparkSession, root: str) -> str:
    """Fit the eight models on the prepared training split and save everything; returns the store.

    The store holds the split table, the preprocessing pipeline, each model,
    the feature order, the test predictions and the comparison table.  A
    complete store is reused; the ``_SUCCESS`` marker is written last.
    """
    base = model_store_dir(spark, root)
    done = _finished(spark, f"{base}/attempt-*/_COMPLETE")
    if done:
        return done[0]
    store = f"{base}/attempt-{uuid.uuid4().hex}"
    features = build_feature_dataset(spark, root)
    scaled, prep, leakage, _ = preprocess_features(spark, root, features)
    sinks.write_split_store(scaled, f"{store}/splits")
    splits = spark.read.parquet(f"{store}/splits")
    prep.write().save(f"{store}/preprocessing")
    train = splits.filter(F.col("split") == "train")
    test = splits.filter(F.col("split") != "train")  # validation rows are scored as well
    results = []
    for name in MODEL_ORDER:
        if name == "knn":
            start = time.time()
            model = KnnModel.fit(train, FEATURE_NAMES, k=5)
            seconds = time.time() - start
        else:
            model, seconds = fit_model(name, train, FEATURE_NAMES)
        save_model(model, f"{store}/models/{name}")
        results.append((name, round(seconds, 2)))
        write_predictions(store, name, model, test)
    spark.createDataFrame(results, "model string, fit_seconds double").coalesce(1).write.parquet(f"{store}/fit_times")
    spark.createDataFrame([(json.dumps(FEATURE_NAMES),)], "value string").coalesce(1).write.text(f"{store}/feature_order")
    spark.createDataFrame([("done",)], "value string").coalesce(1).write.text(f"{store}/_COMPLETE")
    return store


def save_model(model: PipelineModel | KnnModel, path: str) -> None:
    if isinstance(model, KnnModel):
        model.save(path)
    else:
        model.write().save(path)


def write_predictions(store: str, name: str, model: PipelineModel | KnnModel, held: DataFrame) -> None:
    """Score the held-out rows with one model and add them to the store's predictions."""
    keep = ("row_id", "split")
    scored = model.transform(held, keep=keep) if isinstance(model, KnnModel) else score(model, held, keep=keep)
    part = scored.join(held.select("row_id", "label"), "row_id").select(
        F.lit(name).alias("model"), "split", "row_id", "label", "prediction", "probability")
    sinks.write_table(part, f"{store}/predictions/model={name}")


def serving_store(spark: SparkSession, root: str) -> str:
    """The models that scoring jobs use: the finished release of tuned models, else the default ones."""
    tuned = _finished(spark, f"{model_store_dir(spark, root)}/{RELEASE}*/_COMPLETE")
    return tuned[0] if tuned else train_all(spark, root)


def predictions(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/predictions")


def train_and_compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Test metrics and fit time of every model (4 places; fit seconds to 2)."""
    store = train_all(spark, root)
    preds = predictions(spark, store).filter(F.col("split") == "test")
    m = metrics.classification_metrics(preds, ["model"]).select("model", "accuracy", "precision", "recall", "f1")
    auc = metrics.auc_only(preds, ["model"])
    fit = spark.read.parquet(f"{store}/fit_times")
    out = fit.join(m, "model").join(auc, "model", "left")
    return staged(out.select("model", "fit_seconds", *[F.round(c, 4).alias(c) for c in
                                                       ["accuracy", "precision", "recall", "f1", "auc"]]), "model_comparison")


def load_model(spark: SparkSession, store: str, name: str):
    if name == "knn":
        return KnnModel.load(spark, f"{store}/models/{name}")
    return PipelineModel.load(f"{store}/models/{name}")


def score_with(spark: SparkSession, store: str, name: str, df: DataFrame, keep=("row_id", "split")) -> DataFrame:
    model = load_model(spark, store, name)
    if isinstance(model, KnnModel):
        return model.transform(df, keep=keep)
    return score(model, df, keep=keep)


def champion_name(spark: SparkSession, store: str, criterion: str = "test_f1") -> str:
    """The model that scores requests: a release names its own, else the best by ``criterion``."""
    if path_exists(spark, f"{store}/{RANKING}"):
        return spark.read.parquet(f"{store}/{RANKING}").filter("is_champion").first()["model"]
    return metrics.select_champion(predictions(spark, store), criterion).first()["model"]


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Every saved model reloaded in a fresh session scores the test split."""
    store = train_all(spark, root)
    fresh = spark.newSession()
    order = json.loads(fresh.read.text(f"{store}/feature_order").first()[0])
    if order != FEATURE_NAMES:
        raise ValueError("saved feature order differs from the schema")
    test = fresh.read.parquet(f"{store}/splits").filter(F.col("split") == "test")
    out = None
    for name in MODEL_ORDER:
        part = score_with(fresh, store, name, test).select(F.lit(name).alias("model"), "row_id", "prediction",
                                                            "probability")
        out = part if out is None else out.unionByName(part)
    return out


def tree_importance(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Top features by impurity importance for the forest, single tree and boosted trees."""
    store = train_all(spark, root)
    rows = []
    for name in ("random_forest", "decision_tree", "boosted_trees"):
        imp = PipelineModel.load(f"{store}/models/{name}").stages[-1].featureImportances.toArray().tolist()
        rows += [(name, i, FEATURE_NAMES[i], float(v)) for i, v in enumerate(imp)]
    df = spark.createDataFrame(rows, "model string, position int, feature string, importance double")
    from pyspark.sql import Window
    w = Window.partitionBy("model").orderBy(F.desc("importance"), "position")
    return (df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
            .select("model", "rank", "feature", "importance"))


# ---- holdout --------------------------------------------------------------------

def build_external_holdout_rows(spark: SparkSession, root: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """Second-feed URLs unseen in the corpus, by URL and by registered domain; n drawn reproducibly."""
    rules = jobs.rules_of(spark, root)
    hold = read_table(spark, root, "holdout_feed").select("entry_id", strip_ws(F.col("url")).alias("url")) \
        .filter(F.col("url").isNotNull())
    hold = hold.groupBy("url").agg(F.min("entry_id").alias("entry_id"))
    feed = read_table(spark, root, "url_feed").select(strip_ws(F.col("url")).alias("url")).filter(F.col("url").isNotNull())
    feed_urls = feed.distinct()
    feed_domains = rules.add_url_parts(feed_urls, "url", parts=("registered_domain",)) \
        .select(F.col("registered_domain").alias("__fd")).distinct()
    cand = hold.join(feed_urls, "url", "left_anti")
    cand = rules.add_url_parts(cand, "url", parts=("registered_domain",))
    cand = cand.join(feed_domains, same_domain(F.col("registered_domain"), F.col("__fd")), "left_anti")
    ranked = sampling.hash_rank(cand.select("entry_id", "url"), [], F.col("entry_id"), "build_external_holdout",
                                seed, "__r")
    return ranked.filter(F.col("__r") <= n).select("entry_id", "url", F.lit(1).alias("label"))


def build_external_holdout(spark: SparkSession, root: str) -> DataFrame:
    """The holdout rows; their 30 features are extracted and written as a table."""
    rows = build_external_holdout_rows(spark, root)
    feats = enrich(spark, root, rows.select(F.col("entry_id").alias("row_id"), "url", "label"))
    sinks.write_table(feats, fresh_dir(spark, "external_holdout") + "/features")
    return rows


def evaluate_external_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Champion's detection metrics on the phishing-only holdout (AUC undefined, NULL)."""
    store = serving_store(spark, root)
    name = champion_name(spark, store)
    rows = build_external_holdout_rows(spark, root)
    feats = enrich(spark, root, rows.select(F.col("entry_id").alias("row_id"), "url", "label"),
                    crawl_features(spark, root, store))
    prep = PipelineModel.load(f"{store}/preprocessing")
    prepared = prep.transform(feats.drop("url", "extract_error"))
    scored = score_with(spark, store, name, prepared, keep=("row_id", "label"))
    m = metrics.classification_metrics(scored.withColumn("__g", F.lit(1)), ["__g"])
    n = scored.groupBy(F.lit(1).alias("__g")).agg(F.count(F.lit(1)).alias("n"))
    out = n.join(m, "__g").select("n", *[F.round(c, 4).alias(c) for c in ["accuracy", "precision", "recall", "f1"]],
                                  F.lit(None).cast("double").alias("auc"))
    sinks.write_json_rows(out, fresh_dir(spark, "holdout_results") + "/results")
    return out


# ---- scoring ----------------------------------------------------------------------

def prepare_requests(spark: SparkSession, root: str, requests: DataFrame, store: str) -> DataFrame:
    """The requests that can be scored, with normalized URLs and all prepared features.

    Other columns are kept as ``__keep_<name>``. Works on batch and streaming DataFrames alike: every
    lookup table is on the static side of its join.
    """
    u = normalize_url(F.col("url"))
    accepted = requests.filter(F.col("url").isNotNull() & (F.length(u) <= MAX_SCORABLE_LENGTH)) \
        .withColumn("url", u)
    keep = [c for c in accepted.columns]
    feats = enrich(spark, root, accepted, crawl_features(spark, root, store))
    prep = PipelineModel.load(f"{store}/preprocessing")
    prep.stages[0]._set(keep=[f"__keep_{c}" for c in keep])
    return prep.transform(feats.select(*FEATURE_NAMES, *[F.col(c).alias(f"__keep_{c}") for c in keep]))


def score_requests(spark: SparkSession, root: str, requests: DataFrame, store: str | None = None,
                   name: str | None = None) -> DataFrame:
    """Verdicts for request rows (request_id, url, ...): reject, normalize, enrich, preprocess, score."""
    store = store or serving_store(spark, root)
    name = name or champion_name(spark, store)
    prepared = prepare_requests(spark, root, requests, store)
    keep = requests.columns
    scored = score_with(spark, store, name, prepared, keep=tuple(f"__keep_{c}" for c in keep))
    p = F.col("probability")
    return scored.select(*[F.col(f"__keep_{c}").alias(c) for c in keep],
                         (F.col("prediction") == 1).alias("is_phishing"),
                         F.round(p, 4).alias("probability_score"),
                         F.round(100 * F.greatest(p, 1 - p), 2).alias("confidence"),
                         F.round(100 * p, 1).alias("risk_percent"),
                         F.lit(name).alias("model_used"))
