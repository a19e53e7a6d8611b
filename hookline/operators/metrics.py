"""Evaluation over a predictions table (model, split, fold, label, prediction, probability).

Every metric takes group keys, so one pass covers all models, splits and
folds.  Curves need running sums ordered by score; those are computed in two
levels (ranges of scores, then rows inside a range) so no single task sorts a
whole model's scores, and the trapezoid area needs no ``lag``: each distinct
score contributes neg * (2 * positives_above + pos) / (2 * N * P).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hookline.schema import MODEL_ORDER

SCORE_RANGES = 256
METRICS = ["accuracy", "precision", "recall", "f1", "auc"]


def _div(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def model_rank(model: Column) -> Column:
    """Position in the fixed model order; other models after, by name."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), model)
    return F.when(pos == 0, F.lit(len(MODEL_ORDER) + 1)).otherwise(pos)


def confusion_matrix(preds: DataFrame, keys: list[str] = ("model", "split", "fold")) -> DataFrame:
    label, pred = F.col("label"), F.col("prediction")
    return preds.groupBy(*keys).agg(
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
    )


def metric_columns(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    return {
        "accuracy": _div(tp + tn, tp + tn + fp + fn),
        "precision": _div(tp, tp + fp),
        "recall": _div(tp, tp + fn),
        "f1": _div(2 * tp, 2 * tp + fp + fn),
        "fpr": _div(fp, fp + tn),
        "fnr": _div(fn, fn + tp),
    }


def classification_metrics(preds: DataFrame, keys: list[str] = ("model", "split", "fold")) -> DataFrame:
    cm = confusion_matrix(preds, keys)
    cols = metric_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    return cm.select(*keys, *[v.alias(k) for k, v in cols.items()])


def mcc_column(tn: Column, fp: Column, fn: Column, tp: Column) -> Column:
    d = F.sqrt((tp + fp).cast("double") * (tp + fn) * (tn + fp) * (tn + fn))
    return F.when(d == 0, F.lit(0.0)).otherwise((tp.cast("double") * tn - fp.cast("double") * fn) / d)


def score_counts(preds: DataFrame, keys: list[str]) -> DataFrame:
    """Positives and negatives per distinct score, with running sums from the top score.

    Scores are cut into ranges that hold about as many distinct scores each, so that also
    scores that crowd near 0 and 1 spread over tasks. Running sums use an offset per range (a
    small table) plus a window inside each range, keeping every sort local.
    """
    scored = preds.filter(F.col("probability").isNotNull())
    per_score = scored.groupBy(*keys, F.col("probability").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    cuts = per_score.filter(~F.isnan("threshold")).approxQuantile(
        "threshold", [i / SCORE_RANGES for i in range(1, SCORE_RANGES)], 0.1 / SCORE_RANGES)
    ranges = Bucketizer(splits=[-math.inf, *sorted(set(cuts) - {-math.inf, math.inf}), math.inf], inputCol="threshold",
                        outputCol="__b", handleInvalid="keep")
    per_score = (ranges.transform(per_score.withColumn("threshold", F.col("threshold").cast("double")))
                 if cuts else per_score.withColumn("__b", F.lit(0.0)))
    sizes = per_score.groupBy(*keys, "__b").agg(F.sum("pos").alias("__bp"), F.sum("neg").alias("__bn"))
    above = Window.partitionBy(*keys).orderBy(F.desc("__b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "__b", F.coalesce(F.sum("__bp").over(above), F.lit(0)).alias("__op"),
                           F.coalesce(F.sum("__bn").over(above), F.lit(0)).alias("__on"))
    totals = sizes.groupBy(*keys).agg(F.sum("__bp").alias("P"), F.sum("__bn").alias("N"))
    inner = Window.partitionBy(*keys, "__b").orderBy(F.desc("threshold")).rowsBetween(
        Window.unboundedPreceding, 0)
    out = (per_score.join(F.broadcast(offsets), [*keys, "__b"])
           .withColumn("cum_pos", F.col("__op") + F.sum("pos").over(inner))
           .withColumn("cum_neg", F.col("__on") + F.sum("neg").over(inner))
           .join(totals, list(keys)))
    return out.drop("__b", "__op", "__on")


def roc_curve_auc(preds: DataFrame, keys: list[str] = ("model", "split")) -> DataFrame:
    """ROC points per distinct score plus a (0, 0) start point, and the trapezoid AUC."""
    keys = list(keys)
    sc = score_counts(preds, keys)
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    defined = (F.col("P") > 0) & (F.col("N") > 0)
    area = F.col("neg") * (2 * (F.col("cum_pos") - F.col("pos")) + F.col("pos")) / (2 * N * P)
    points = sc.select(*keys, "threshold",
                       F.when(defined, F.col("cum_neg") / N).alias("fpr"),
                       F.when(defined, F.col("cum_pos") / P).alias("tpr"),
                       F.when(defined, area).alias("__a"), "P", "N")
    auc = points.groupBy(*keys).agg(F.sum("__a").alias("auc"), F.first("P").alias("P"), F.first("N").alias("N"))
    auc = auc.withColumn("auc", F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("auc")))
    start = auc.select(*keys, F.lit(None).cast("double").alias("threshold"),
                       F.when(F.col("auc").isNotNull(), F.lit(0.0)).alias("fpr"),
                       F.when(F.col("auc").isNotNull(), F.lit(0.0)).alias("tpr"))
    curve = points.select(*keys, "threshold", "fpr", "tpr").unionByName(start)
    return curve.join(auc.select(*keys, "auc"), keys)


def auc_only(preds: DataFrame, keys: list[str]) -> DataFrame:
    sc = score_counts(preds, keys)
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    area = F.col("neg") * (2 * (F.col("cum_pos") - F.col("pos")) + F.col("pos")) / (2 * N * P)
    return (sc.groupBy(*keys).agg(F.sum(area).alias("auc"), F.first("P").alias("P"), F.first("N").alias("N"))
            .select(*keys, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("auc")).alias("auc")))


def precision_recall_curve(preds: DataFrame, keys: list[str] = ("model", "split")) -> DataFrame:
    """Precision and recall per distinct score, plus the (recall 0, precision 1) end point."""
    keys = list(keys)
    sc = score_counts(preds, keys)
    points = sc.select(*keys, "threshold",
                       (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                       F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("recall"))
    groups = sc.groupBy(*keys).agg(F.first("P").alias("P"))
    end = groups.select(*keys, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
                        F.when(F.col("P") > 0, F.lit(0.0)).alias("recall"))
    return points.unionByName(end)


def cross_validate(preds: DataFrame) -> DataFrame:
    """Per model and fold of the out-of-fold scores: accuracy, precision, recall, F1, AUC."""
    cv = preds.filter(F.col("split") == "cv")
    m = classification_metrics(cv, ["model", "fold"]).select("model", "fold", "accuracy", "precision",
                                                             "recall", "f1")
    return m.join(auc_only(cv, ["model", "fold"]), ["model", "fold"], "left")


def cv_summary(cv_scores: DataFrame) -> DataFrame:
    """Mean, population std, quartiles, 1.5-IQR whiskers and outliers per model and metric."""
    long = cv_scores.unpivot(["model", "fold"], METRICS, "metric", "value").filter(F.col("value").isNotNull())
    stats = long.groupBy("model", "metric").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
        F.percentile("value", 0.25).alias("q1"), F.percentile("value", 0.5).alias("median"),
        F.percentile("value", 0.75).alias("q3"), F.collect_list("value").alias("__v"))
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    inside = F.filter("__v", lambda v: (v >= lo) & (v <= hi))
    return stats.select(
        "model", "metric", "mean", "std", "q1", "median", "q3",
        F.array_min(inside).alias("whisker_lo"), F.array_max(inside).alias("whisker_hi"),
        F.array_sort(F.filter("__v", lambda v: (v < lo) | (v > hi))).alias("outliers"))


def select_champion(preds: DataFrame, criterion: str = "test_f1") -> DataFrame:
    """The model with the best F1 on the test (or val) split; ties to the earlier model."""
    split = {"test_f1": "test", "val_f1": "val"}[criterion]
    m = classification_metrics(preds.filter(F.col("split") == split), ["model"])
    return (m.orderBy(F.desc("f1"), model_rank(F.col("model")), F.col("model")).limit(1)
            .select("model", F.lit(criterion).alias("criterion"), F.col("f1").alias("score")))


def model_comparison(preds: DataFrame) -> DataFrame:
    """Test metrics, test AUC and CV F1/AUC summary per model, sorted by test F1."""
    test = preds.filter(F.col("split") == "test")
    m = classification_metrics(test, ["model"]).select(
        "model", *[F.col(c).alias(f"test_{c}") for c in ["accuracy", "precision", "recall", "f1"]])
    auc = auc_only(test, ["model"]).withColumnRenamed("auc", "test_auc")
    cvs = cv_summary(cross_validate(preds))
    cv = cvs.groupBy("model").agg(
        F.max(F.when(F.col("metric") == "f1", F.col("mean"))).alias("cv_f1_mean"),
        F.max(F.when(F.col("metric") == "f1", F.col("std"))).alias("cv_f1_std"),
        F.max(F.when(F.col("metric") == "auc", F.col("mean"))).alias("cv_auc_mean"))
    models = preds.select("model").distinct()
    out = models.join(m, "model", "left").join(auc, "model", "left").join(cv, "model", "left")
    cols = ["test_accuracy", "test_precision", "test_recall", "test_f1", "test_auc",
            "cv_f1_mean", "cv_f1_std", "cv_auc_mean"]
    return (out.select("model", *[F.round(c, 4).alias(c) for c in cols])
            .orderBy(F.desc_nulls_last("test_f1"), model_rank(F.col("model")), "model"))


def metric_matrix(preds: DataFrame) -> DataFrame:
    """Model-by-metric matrix on the test split, with the Matthews correlation."""
    test = preds.filter(F.col("split") == "test")
    cm = confusion_matrix(test, ["model"])
    cols = metric_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    m = cm.select("model", *[cols[c].alias(c) for c in ["accuracy", "precision", "recall", "f1"]],
                  mcc_column(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")).alias("mcc"))
    return m.join(auc_only(test, ["model"]), "model", "left").select(
        "model", "accuracy", "precision", "recall", "f1", "auc", "mcc")


# ---- The same metrics stated in SQL over a view named model_scores ----

CONFUSION_MATRIX_SQL = """
SELECT model, split, fold,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
FROM model_scores GROUP BY model, split, fold
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH cm AS ({CONFUSION_MATRIX_SQL})
SELECT model, split, fold,
  CASE WHEN tp+tn+fp+fn = 0 THEN 0 ELSE (tp+tn)::DOUBLE/(tp+tn+fp+fn) END AS accuracy,
  CASE WHEN tp+fp = 0 THEN 0 ELSE tp::DOUBLE/(tp+fp) END AS precision,
  CASE WHEN tp+fn = 0 THEN 0 ELSE tp::DOUBLE/(tp+fn) END AS recall,
  CASE WHEN 2*tp+fp+fn = 0 THEN 0 ELSE 2*tp::DOUBLE/(2*tp+fp+fn) END AS f1,
  CASE WHEN fp+tn = 0 THEN 0 ELSE fp::DOUBLE/(fp+tn) END AS fpr,
  CASE WHEN fn+tp = 0 THEN 0 ELSE fn::DOUBLE/(fn+tp) END AS fnr
FROM cm
"""

_ROC_POINTS_SQL = """
pts AS (
  SELECT model, split, probability AS threshold,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM model_scores WHERE probability IS NOT NULL GROUP BY model, split, probability),
cum AS (
  SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
         sum(pos) OVER (PARTITION BY model, split) AS P, sum(neg) OVER (PARTITION BY model, split) AS N
  FROM pts WINDOW w AS (PARTITION BY model, split ORDER BY threshold DESC))
"""

ROC_CURVE_AUC_SQL = f"""
WITH {_ROC_POINTS_SQL},
auc AS (
  SELECT model, split,
         CASE WHEN any_value(P) > 0 AND any_value(N) > 0
              THEN sum(neg * (2 * (cp - pos) + pos) / (2.0 * N * P)) END AS auc,
         any_value(P) > 0 AND any_value(N) > 0 AS ok
  FROM cum GROUP BY model, split)
SELECT c.model, c.split, c.threshold,
       CASE WHEN a.ok THEN cn / N::DOUBLE END AS fpr, CASE WHEN a.ok THEN cp / P::DOUBLE END AS tpr, a.auc
FROM cum c JOIN auc a USING (model, split)
UNION ALL
SELECT model, split, NULL, CASE WHEN ok THEN 0.0 END, CASE WHEN ok THEN 0.0 END, auc FROM auc
"""

PRECISION_RECALL_CURVE_SQL = f"""
WITH {_ROC_POINTS_SQL}
SELECT model, split, threshold, cp / (cp + cn)::DOUBLE AS precision,
       CASE WHEN P > 0 THEN cp / P::DOUBLE END AS recall FROM cum
UNION ALL
SELECT model, split, NULL, 1.0, CASE WHEN any_value(P) > 0 THEN 0.0 END FROM cum GROUP BY model, split
"""

CROSS_VALIDATE_SQL = """
WITH cv AS (SELECT * FROM model_scores WHERE split = 'cv'),
cm AS (
  SELECT model, fold,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM cv GROUP BY model, fold),
pts AS (
  SELECT model, fold, probability AS t,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM cv WHERE probability IS NOT NULL GROUP BY model, fold, probability),
cum AS (
  SELECT *, sum(pos) OVER (PARTITION BY model, fold ORDER BY t DESC) AS cp,
         sum(pos) OVER (PARTITION BY model, fold) AS P, sum(neg) OVER (PARTITION BY model, fold) AS N
  FROM pts),
auc AS (
  SELECT model, fold, CASE WHEN any_value(P) > 0 AND any_value(N) > 0
                           THEN sum(neg * (2 * (cp - pos) + pos) / (2.0 * N * P)) END AS auc
  FROM cum GROUP BY model, fold)
SELECT model, fold,
  CASE WHEN tp+tn+fp+fn = 0 THEN 0 ELSE (tp+tn)::DOUBLE/(tp+tn+fp+fn) END AS accuracy,
  CASE WHEN tp+fp = 0 THEN 0 ELSE tp::DOUBLE/(tp+fp) END AS precision,
  CASE WHEN tp+fn = 0 THEN 0 ELSE tp::DOUBLE/(tp+fn) END AS recall,
  CASE WHEN 2*tp+fp+fn = 0 THEN 0 ELSE 2*tp::DOUBLE/(2*tp+fp+fn) END AS f1,
  auc.auc
FROM cm LEFT JOIN auc USING (model, fold)
"""

CV_SUMMARY_SQL = f"""
WITH cv AS ({CROSS_VALIDATE_SQL}),
long AS (UNPIVOT cv ON accuracy, precision, recall, f1, auc INTO NAME metric VALUE value),
s AS (
  SELECT model, metric, avg(value) AS mean, stddev_pop(value) AS std,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3, list(value) AS v
  FROM long WHERE value IS NOT NULL GROUP BY model, metric)
SELECT model, metric, mean, std, q1, median, q3,
  list_min(list_filter(v, lambda x: x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1))) AS whisker_lo,
  list_max(list_filter(v, lambda x: x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1))) AS whisker_hi,
  list_sort(list_filter(v, lambda x: x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))) AS outliers
FROM s
"""

_MODEL_RANK_SQL = ("coalesce(nullif(list_position(['" + "', '".join(MODEL_ORDER) + "'], model), 0), "
                   f"{len(MODEL_ORDER) + 1})")

SELECT_CHAMPION_SQL = f"""
WITH m AS ({CLASSIFICATION_METRICS_SQL})
SELECT model, 'test_f1' AS criterion, f1 AS score FROM m WHERE split = 'test'
ORDER BY f1 DESC, {_MODEL_RANK_SQL}, model LIMIT 1
"""

METRIC_MATRIX_SQL = f"""
WITH m AS ({CLASSIFICATION_METRICS_SQL}), cm AS ({CONFUSION_MATRIX_SQL}),
r AS ({ROC_CURVE_AUC_SQL})
SELECT m.model, m.accuracy, m.precision, m.recall, m.f1,
  (SELECT any_value(auc) FROM r WHERE r.model = m.model AND r.split = 'test') AS auc,
  CASE WHEN (cm.tp+cm.fp)*(cm.tp+cm.fn)*(cm.tn+cm.fp)*(cm.tn+cm.fn) = 0 THEN 0.0
       ELSE (cm.tp*cm.tn - cm.fp*cm.fn)::DOUBLE / sqrt((cm.tp+cm.fp)::DOUBLE*(cm.tp+cm.fn)*(cm.tn+cm.fp)*(cm.tn+cm.fn)) END AS mcc
FROM m JOIN cm ON m.model = cm.model AND cm.split = 'test' WHERE m.split = 'test'
"""

MODEL_COMPARISON_SQL = f"""
WITH m AS ({CLASSIFICATION_METRICS_SQL}), r AS ({ROC_CURVE_AUC_SQL}), s AS ({CV_SUMMARY_SQL}),
models AS (SELECT DISTINCT model FROM model_scores)
SELECT models.model,
  round(m.accuracy, 4) AS test_accuracy, round(m.precision, 4) AS test_precision,
  round(m.recall, 4) AS test_recall, round(m.f1, 4) AS test_f1,
  round((SELECT any_value(auc) FROM r WHERE r.model = models.model AND r.split = 'test'), 4) AS test_auc,
  round((SELECT mean FROM s WHERE s.model = models.model AND metric = 'f1'), 4) AS cv_f1_mean,
  round((SELECT std FROM s WHERE s.model = models.model AND metric = 'f1'), 4) AS cv_f1_std,
  round((SELECT mean FROM s WHERE s.model = models.model AND metric = 'auc'), 4) AS cv_auc_mean
FROM models LEFT JOIN m ON m.model = models.model AND m.split = 'test'
ORDER BY test_f1 DESC NULLS LAST
"""

WRITE_RESULTS_SQL = """
WITH cm AS (
  SELECT model,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM model_scores WHERE split = 'test' GROUP BY model)
SELECT model, tn, fp, fn, tp,
  round(CASE WHEN tp+tn+fp+fn = 0 THEN 0 ELSE (tp+tn)::DOUBLE/(tp+tn+fp+fn) END, 4) AS accuracy,
  round(CASE WHEN tp+fp = 0 THEN 0 ELSE tp::DOUBLE/(tp+fp) END, 4) AS precision,
  round(CASE WHEN tp+fn = 0 THEN 0 ELSE tp::DOUBLE/(tp+fn) END, 4) AS recall,
  round(CASE WHEN 2*tp+fp+fn = 0 THEN 0 ELSE 2*tp::DOUBLE/(2*tp+fp+fn) END, 4) AS f1
FROM cm
"""
