"""Exact k-nearest-neighbour classification without comparing all pairs.

Training rows are placed in a grid over (at most three) coordinates of an
orthonormal projection of the features; a projection never lengthens a
distance, so a query whose k-th nearest candidate lies within the searched
cube is provably exact.  Each round a query searches its own cell and the 26
around it; queries whose k-th distance is not yet covered move to the next
round, where the cells are twice as wide, so the join fan-out stays at 27
cells per query however far the search must reach.  Of queries and training rows,
the fewer are copied to the cells around them, and every batch of candidates is cut
to the k nearest of each query before it is sorted or sent on.  Repeated training vectors are
first cut to their k smallest row_ids (only those can ever be chosen), with a
salted two-level pass so a hot vector spreads over many tasks.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hookline.session import checkpoint_root, staged

GRID_DIMS = 3
TARGET_PER_CELL = 8
SALTS = 256


def _dedup_vectors(train: DataFrame, features: list[str], k: int) -> DataFrame:
    """Keep the k smallest row_ids of every distinct feature vector."""
    salted = train.withColumn("__salt", F.pmod(F.xxhash64("row_id"), F.lit(SALTS)))
    w1 = Window.partitionBy(*features, "__salt").orderBy("row_id")
    first = salted.withColumn("__r", F.row_number().over(w1)).filter(F.col("__r") <= k).drop("__r", "__salt")
    w2 = Window.partitionBy(*features).orderBy("row_id")
    return first.withColumn("__r", F.row_number().over(w2)).filter(F.col("__r") <= k).drop("__r")


def _nearest(k: int):
    """Keep at most the k nearest candidates of each query in a batch; ties go to the smaller training id."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, dist = batch.column("__qid").to_numpy(), batch.column("__dist").fill_null(-1.0).to_numpy()
            ids = pc.rank(batch.column("__tid"), null_placement="at_start", tiebreaker="dense").to_numpy()
            order = np.lexsort((ids, dist, query))
            first = np.flatnonzero(np.diff(query[order], prepend=-1))
            place = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
            yield batch.take(pa.array(order[place < k]))
    return cut


class KnnModel:
    """The training table plus grid parameters; scores any table with the same features."""

    def __init__(self, train: DataFrame, features: list[str], k: int, basis: list[list[float]],
                 lows: list[float], side: float, span: float):
        self.train, self.features, self.k = train, features, k
        self.basis, self.lows, self.side, self.span = basis, lows, side, span

    @classmethod
    def fit(cls, train: DataFrame, features: list[str], k: int = 5) -> "KnnModel":
        rows = _dedup_vectors(train.select("row_id", *features, "label"), features, k)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        n = rows.count()
        d = len(features)
        if d <= GRID_DIMS:
            basis = np.eye(d).tolist()
        else:
            vec = VectorAssembler(inputCols=features, outputCol="__v").transform(rows)
            pca = PCA(k=GRID_DIMS, inputCol="__v", outputCol="__p").fit(vec)
            basis = pca.pc.toArray().T.tolist()
        proj = cls._project(rows, features, basis)
        dims = len(basis)
        agg = proj.agg(*[F.min(f"__g{i}").alias(f"lo{i}") for i in range(dims)],
                       *[F.max(f"__g{i}").alias(f"hi{i}") for i in range(dims)]).first()
        lows = [float(agg[f"lo{i}"] or 0.0) for i in range(dims)]
        ranges = [max(float((agg[f"hi{i}"] or 0.0) - (agg[f"lo{i}"] or 0.0)), 1e-9) for i in range(dims)]
        cells = max(n / TARGET_PER_CELL, 1.0)
        side = max((math.prod(ranges) / cells) ** (1.0 / dims), max(ranges) / 1e6)
        span = math.sqrt(sum(r * r for r in ranges)) + side
        return cls(rows, features, k, basis, lows, side, span)

    @staticmethod
    def _project(df: DataFrame, features: list[str], basis) -> DataFrame:
        cols = []
        for i, vec in enumerate(basis):
            expr = None
            for f, w in zip(features, vec):
                term = F.col(f).cast("double") * F.lit(float(w))
                expr = term if expr is None else expr + term
            cols.append(expr.alias(f"__g{i}"))
        return df.select("*", *cols)

    def _projected(self, df: DataFrame) -> DataFrame:
        return self._project(df, self.features, self.basis)

    def _cell(self, side: float) -> F.Column:
        """Grid cell of a row, clamped to the training range.

        Clamping never moves a query away from a training row, so the cells around it
        still hold all neighbours within ``side``, also for queries far outside.
        """
        return F.array(*[F.floor(F.least(F.greatest(F.col(f"__g{i}") - F.lit(self.lows[i]), F.lit(0.0)), F.lit(self.span))
                                 / F.lit(side)).cast("long") for i in range(len(self.basis))])

    def transform(self, query: DataFrame, keep: tuple = ("row_id", "split")) -> DataFrame:
        """``prediction`` and ``probability`` (share of phishing among the k nearest)."""
        k, dims = self.k, len(self.basis)
        kept = [c for c in keep if c in query.columns]

        def kind(column: str) -> str:
            return self.train.schema[column].dataType.simpleString()

        train = self._projected(self.train).select(
            F.col("row_id").alias("__tid"), F.col("label").alias("__tl"),
            *[F.col(f"__g{i}") for i in range(dims)],
            *[F.col(f).alias(f"__t_{f}") for f in self.features]).persist(StorageLevel.MEMORY_AND_DISK)
        checkpoint_root(query.sparkSession)
        # Query ids are fixed by a reliable checkpoint, so a recomputed task cannot renumber rows.
        asked = (self._projected(query.select(*kept, *self.features))
                 .withColumn("__qid", F.monotonically_increasing_id()).checkpoint(eager=True))
        pending = asked.select("__qid", *[f"__g{i}" for i in range(dims)], *self.features)
        offsets = F.array(*[F.array(*[F.lit(x) for x in o])
                            for o in itertools.product((-1, 0, 1), repeat=dims)])
        results = []
        side, known, waiting = self.side, train.count(), asked.count()
        while True:
            last = side >= self.span
            tcells = train.withColumn("__cell", self._cell(side)).drop(*[f"__g{i}" for i in range(dims)])
            qcells = pending.withColumn("__cell", self._cell(side)).drop(*[f"__g{i}" for i in range(dims)])

            def around(rows: DataFrame) -> DataFrame:
                return (rows.withColumn("__off", F.explode(offsets))
                        .withColumn("__cell", F.transform("__cell", lambda c, i: c + F.col("__off")[i])).drop("__off"))

            cand = around(qcells).join(tcells, "__cell") if waiting < known else qcells.join(around(tcells), "__cell")
            dist = F.sqrt(sum((F.col(f).cast("double") - F.col(f"__t_{f}").cast("double")) ** 2
                              for f in self.features))
            w = Window.partitionBy("__qid").orderBy("__dist", "__tid")
            top = (cand.select("__qid", "__tid", "__tl", dist.alias("__dist"))
                   .mapInArrow(_nearest(k), f"__qid long, __tid {kind('row_id')}, __tl {kind('label')}, __dist double")
                   .withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= k))
            summary = top.groupBy("__qid").agg(F.count(F.lit(1)).alias("__n"), F.max("__dist").alias("__kd"),
                                               F.avg(F.col("__tl").cast("double")).alias("probability"))
            done_cond = F.lit(True) if last else (F.col("__n") >= k) & (F.col("__kd") <= F.lit(side))
            # Written each round: a plan that held all rounds before would double with every one.
            done = staged(summary.filter(done_cond).select("__qid", "probability"), "nearest_found")
            results.append(done)
            if last:
                break
            pending = staged(pending.join(done, "__qid", "left_anti"), "nearest_pending")
            waiting = pending.count()
            if not waiting:
                break
            side *= 2
        train.unpersist()
        out = results[0]
        for r in results[1:]:
            out = out.unionByName(r)
        return asked.join(out, "__qid").withColumn("prediction", (F.col("probability") > 0.5).cast("int")).select(
            *kept, "prediction", "probability")

    def save(self, path: str) -> None:
        self.train.write.mode("errorifexists").parquet(f"{path}/train")
        meta = {"features": self.features, "k": self.k, "basis": self.basis, "lows": self.lows,
                "side": self.side, "span": self.span}
        spark = self.train.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KnnModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        train = spark.read.parquet(f"{path}/train")
        return cls(train, meta["features"], meta["k"], meta["basis"], meta["lows"], meta["side"], meta["span"])
