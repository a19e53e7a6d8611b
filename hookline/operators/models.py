"""The eight classifiers as MLlib pipelines, plus the scoring interface they share.

Every model is a ``PipelineModel`` (feature assembly, the learner, and for
the SVM a kernel map and a probability calibration), so it saves, reloads and
scores a table like any Spark ML model.  Scores come out as ``prediction``
(0/1) and ``probability`` (class-1 score).
"""

from __future__ import annotations

import math
import time

import numpy as np
from pyspark import StorageLevel
import pandas as pd
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
    MultilayerPerceptronClassifier, NaiveBayes, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.schema import MODEL_ORDER

SEED = 42
ROWS_PER_PARTITION = 20_000
SVM_TOLERANCE = 1e-3
# Boosting rounds between checkpoints. Every task carries the plan since the last one, so more is slower.
BOOSTING_CHECKPOINT = 5
MAX_TREE_DEPTH = 30  # the deepest tree MLlib grows; stands in for "unlimited"


class RandomFourierFeatures(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Map vectors to random Fourier features approximating an RBF kernel (Rahimi and Recht)."""

    weights = Param(Params._dummy(), "weights", "projection matrix, row-major", typeConverter=TypeConverters.toListFloat)
    offsets = Param(Params._dummy(), "offsets", "phase offsets", typeConverter=TypeConverters.toListFloat)

    def __init__(self, inputCol: str = "features", outputCol: str = "rff", weights=None, offsets=None):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, weights=weights or [], offsets=offsets or [])

    @classmethod
    def draw(cls, n_features: int, gamma: float, components: int = 200, seed: int = SEED, **kw):
        rng = np.random.default_rng(seed)
        w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(components, n_features))
        b = rng.uniform(0.0, 2.0 * np.pi, size=components)
        return cls(weights=w.ravel().tolist(), offsets=b.tolist(), **kw)

    def _transform(self, df: DataFrame) -> DataFrame:
        b = np.asarray(self.getOrDefault(self.offsets))
        w = np.asarray(self.getOrDefault(self.weights)).reshape(len(b), -1)
        scale = np.sqrt(2.0 / len(b))

        @F.pandas_udf("array<double>")
        def project(x: pd.Series) -> pd.Series:
            m = np.stack(x.to_numpy()) if len(x) else np.zeros((0, w.shape[1]))
            z = scale * np.cos(m @ w.T + b)
            return pd.Series(list(z))

        arr = vector_to_array(F.col(self.getInputCol()))
        return df.withColumn(self.getOutputCol(), array_to_vector(project(arr)))


class PlattCalibration(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Class-1 probability = sigmoid(a * margin + b), a >= 0, fitted on held-out margins."""

    a = Param(Params._dummy(), "a", "slope", typeConverter=TypeConverters.toFloat)
    b = Param(Params._dummy(), "b", "intercept", typeConverter=TypeConverters.toFloat)

    def __init__(self, a: float = 1.0, b: float = 0.0):
        super().__init__()
        self._set(a=a, b=b)

    def _transform(self, df: DataFrame) -> DataFrame:
        margin = vector_to_array(F.col("rawPrediction"))[1]
        p = 1.0 / (1.0 + F.exp(-(F.lit(self.getOrDefault(self.a)) * margin + F.lit(self.getOrDefault(self.b)))))
        return df.withColumn("probability", array_to_vector(F.array(1.0 - p, p)))


def assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")


def learner(name: str, n_features: int, n_rows: int, params: dict | None = None):
    """The MLlib estimator for a model name, with the library defaults used for comparison."""
    p = dict(params or {})
    if name == "random_forest":
        return RandomForestClassifier(numTrees=p.get("numTrees", 100), featureSubsetStrategy="sqrt",
                                      maxDepth=p.get("maxDepth", MAX_TREE_DEPTH),
                                      minInstancesPerNode=p.get("minInstancesPerNode", 1), seed=SEED)
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=MAX_TREE_DEPTH, maxBins=256, seed=SEED)
    if name == "logistic_regression":
        c = p.get("C", 1.0)
        return LogisticRegression(regParam=1.0 / (c * max(n_rows, 1)), standardization=False, maxIter=1000,
                                  tol=1e-10, elasticNetParam=0.0)
    if name == "naive_bayes":
        return NaiveBayes(modelType="gaussian")
    if name == "mlp":
        return MultilayerPerceptronClassifier(layers=[n_features, 128, 64, 2], maxIter=500, seed=SEED)
    if name == "boosted_trees":
        return GBTClassifier(maxIter=p.get("maxIter", 100), maxDepth=p.get("maxDepth", 6),
                             stepSize=p.get("stepSize", 0.3), seed=SEED, checkpointInterval=BOOSTING_CHECKPOINT)
    raise ValueError(f"no learner named {name}")


def _svm_pipeline(train: DataFrame, features: list[str], kernel: str = "rbf", c: float = 1.0,
                  folds: int = 3, calibrate: bool = True) -> PipelineModel:
    """Kernel SVM: optional Fourier map, LinearSVC, Platt scaling on out-of-fold margins."""
    n = train.count()
    stages = [assembler(features)]
    col = "features"
    if kernel == "rbf":
        d = len(features)
        var = train.select(F.explode(F.array(*[F.col(f).cast("double") for f in features])).alias("v")) \
            .agg(F.var_pop("v")).first()[0] or 1.0
        gamma = 1.0 / (d * var) if var > 0 else 1.0
        stages.append(RandomFourierFeatures.draw(d, gamma, inputCol="features", outputCol="rff"))
        col = "rff"
    svc = LinearSVC(featuresCol=col, regParam=1.0 / (c * max(n, 1)), maxIter=100, standardization=False, tol=SVM_TOLERANCE)
    prep = PipelineModel(stages=stages)
    base = prep.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    if not calibrate:
        final = svc.fit(base)
        base.unpersist()
        return PipelineModel(stages=stages + [final, PlattCalibration()])
    # Out-of-fold margins for the calibration.
    folded = base.withColumn("__fold", F.pmod(F.xxhash64("row_id", F.lit(SEED)), F.lit(folds)))
    margins = None
    for k in range(folds):
        m = svc.fit(folded.filter(F.col("__fold") != k))
        part = m.transform(folded.filter(F.col("__fold") == k)).select(
            "label", vector_to_array("rawPrediction")[1].alias("margin"))
        margins = part if margins is None else margins.unionByName(part)
    cal = LogisticRegression(featuresCol="m", labelCol="label", regParam=0.0,
                             lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0]))
    calm = cal.fit(margins.select(array_to_vector(F.array("margin")).alias("m"), F.col("label").cast("double")))
    platt = PlattCalibration(a=float(calm.coefficients[0]), b=float(calm.intercept))
    final = svc.fit(base)
    base.unpersist()
    return PipelineModel(stages=stages + [final, platt])


def sized_partitions(train: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` training rows in partitions of about ``ROWS_PER_PARTITION``.

    Iterative learners run several jobs per iteration: a small set must not be split into many
    near-empty tasks, and a large one that arrives in few partitions would leave most cores idle.
    Rows are spread by value and sorted, so that a seeded fit gives the same model again.
    """
    target, current = max(1, math.ceil(rows / ROWS_PER_PARTITION)), train.rdd.getNumPartitions()
    if target < current:
        return train.coalesce(target)
    if target > current:
        return train.repartition(target, *train.columns).sortWithinPartitions(*train.columns)
    return train


def fit_model(name: str, train: DataFrame, features: list[str], params: dict | None = None,
              cached: bool = False) -> tuple[PipelineModel, float]:
    """Fit one named model on the training rows; returns the model and the fit seconds.

    ``cached`` says that the caller keeps ``train`` in memory, and leaves that to it.
    """
    train = train.select("row_id", *features, F.col("label").cast("double").alias("label"))
    n = train.count()
    train = sized_partitions(train, n)
    if not cached:
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
        train.count()
    try:
        start = time.time()
        if name == "svm":
            p = params or {}
            model = _svm_pipeline(train, features, p.get("kernel", "rbf"), p.get("C", 1.0),
                                  calibrate=p.get("calibrate", True))
        else:
            model = Pipeline(stages=[assembler(features), learner(name, len(features), n, params)]).fit(train)
        return model, time.time() - start
    finally:
        if not cached:
            train.unpersist()


def score(model: PipelineModel, df: DataFrame, keep: tuple = ("row_id", "split")) -> DataFrame:
    """``prediction`` and class-1 ``probability`` for every row.

    A calibrated SVM predicts by the sign of its margin; the others by their
    own decision rule (class-1 probability above 0.5).
    """
    out = model.transform(df)
    p1 = vector_to_array(F.col("probability"))[1]
    if isinstance(model.stages[-1], PlattCalibration):
        pred = (vector_to_array(F.col("rawPrediction"))[1] > 0).cast("int")
    else:
        pred = F.col("prediction").cast("int")
    return out.select(*[c for c in keep if c in df.columns], pred.alias("prediction"), p1.alias("probability"))


def model_names() -> list[str]:
    return list(MODEL_ORDER)
