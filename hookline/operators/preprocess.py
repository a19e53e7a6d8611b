"""Fitted preprocessing: sentinels, median imputation, IQR capping, scaling, audits.

Each fitted step is an ML ``Estimator``/``Model`` pair whose fitted values are
Params, so a whole preprocessing chain saves and reloads inside a
``PipelineModel``.  A fit selects exact, interpolated quantiles of the training
rows (``percentile_approx`` on request) and brings a few numbers per column to
the driver; transforms are narrow projections.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.operators.distribution import exact_quantiles
from hookline.schema import FEATURES, RETRIEVAL, WHOIS_DAYS

LEAKAGE_THRESHOLD = 0.3


def sentinel_to_null(df: DataFrame, cols: list[str] = WHOIS_DAYS, sentinel: int = -1) -> DataFrame:
    """Turn the -1 'unknown' sentinel into NULL in the WHOIS day features only."""
    return df.select(*[F.when(F.col(c) == sentinel, F.lit(None)).otherwise(F.col(c)).alias(c)
                       if c in cols else F.col(c) for c in df.columns])


def _quantiles(df: DataFrame, cols: list[str], fractions: list[float], exact: bool) -> dict[str, list[float] | None]:
    if exact:
        return exact_quantiles(df, cols, fractions)
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), fractions, 10000).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


class _Fitted(Params):
    values = Param(Params._dummy(), "values", "fitted numbers, flattened", typeConverter=TypeConverters.toListFloat)
    present = Param(Params._dummy(), "present", "1 where a value applies", typeConverter=TypeConverters.toListInt)


class MedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULLs with the interpolated median of the fitting rows (0 if all NULL)."""

    exact = Param(Params._dummy(), "exact", "use exact percentiles", typeConverter=TypeConverters.toBoolean)

    def __init__(self, inputCols: list[str] | None = None, exact: bool = True):
        super().__init__()
        self._setDefault(exact=True)
        self._set(inputCols=inputCols or [], exact=exact)

    def _fit(self, df: DataFrame) -> "MedianImputerModel":
        cols = self.getInputCols()
        found = _quantiles(df, cols, [0.5], self.getOrDefault(self.exact))
        medians = [float(found[c][0]) if found[c] else 0.0 for c in cols]
        return MedianImputerModel(inputCols=cols, values=medians)


class MedianImputerModel(Model, HasInputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols: list[str] | None = None, values: list[float] | None = None):
        super().__init__()
        self._set(inputCols=inputCols or [], values=values or [])

    def medians(self) -> dict[str, float]:
        return dict(zip(self.getInputCols(), self.getOrDefault(self.values)))

    def _transform(self, df: DataFrame) -> DataFrame:
        m = self.medians()
        return df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(m[c])).alias(c) if c in m else F.col(c)
                           for c in df.columns])


class OutlierCapper(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Clip to [q1 - k*IQR, q3 + k*IQR] of the fitting rows.

    With ``skipZeroIqr`` a column whose IQR is 0 is left unchanged, so binary
    flags are not flattened to constants.
    """

    skipZeroIqr = Param(Params._dummy(), "skipZeroIqr", "leave zero-IQR columns alone",
                        typeConverter=TypeConverters.toBoolean)
    factor = Param(Params._dummy(), "factor", "IQR multiple", typeConverter=TypeConverters.toFloat)
    exact = Param(Params._dummy(), "exact", "use exact percentiles", typeConverter=TypeConverters.toBoolean)

    def __init__(self, inputCols: list[str] | None = None, skipZeroIqr: bool = True, factor: float = 3.0,
                 exact: bool = True):
        super().__init__()
        self._setDefault(skipZeroIqr=True, factor=3.0, exact=True)
        self._set(inputCols=inputCols or [], skipZeroIqr=skipZeroIqr, factor=factor, exact=exact)

    def _fit(self, df: DataFrame) -> "OutlierCapperModel":
        cols = self.getInputCols()
        k = self.getOrDefault(self.factor)
        found = _quantiles(df, cols, [0.25, 0.75], self.getOrDefault(self.exact))
        values, present = [], []
        for c in cols:
            q1, q3 = found[c] or (None, None)
            if q1 is None:
                values += [0.0, 0.0]
                present.append(0)
                continue
            iqr = q3 - q1
            values += [q1 - k * iqr, q3 + k * iqr]
            present.append(0 if (iqr == 0 and self.getOrDefault(self.skipZeroIqr)) else 1)
        return OutlierCapperModel(inputCols=cols, values=values, present=present)


class OutlierCapperModel(Model, HasInputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols: list[str] | None = None, values: list[float] | None = None,
                 present: list[int] | None = None):
        super().__init__()
        self._set(inputCols=inputCols or [], values=values or [], present=present or [])

    def caps(self) -> dict[str, tuple[float, float] | None]:
        v = self.getOrDefault(self.values)
        p = self.getOrDefault(self.present)
        return {c: ((v[2 * i], v[2 * i + 1]) if p[i] else None) for i, c in enumerate(self.getInputCols())}

    def _transform(self, df: DataFrame) -> DataFrame:
        caps = self.caps()

        def clip(c):
            lo, hi = caps[c]
            x = F.col(c).cast("double")
            return F.when(x.isNull(), x).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi))).alias(c)

        return df.select(*[clip(c) if caps.get(c) else F.col(c) for c in df.columns])

    def clipped_counts(self, df: DataFrame) -> DataFrame:
        """How many values each capped column would clip, in one aggregate."""
        caps = {c: v for c, v in self.caps().items() if v}
        return df.agg(*[F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(c) for c, (lo, hi) in caps.items()])


class PopulationScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population std of the fitting rows; a zero std becomes 1."""

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._set(inputCols=inputCols or [])

    def _fit(self, df: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        aggs = []
        for c in cols:
            aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__m"), F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s")]
        row = df.agg(*aggs).first()
        values = []
        for c in cols:
            mean = row[f"{c}__m"] or 0.0
            std = row[f"{c}__s"]
            values += [float(mean), float(std) if std else 1.0]
        return PopulationScalerModel(inputCols=cols, values=values)


class PopulationScalerModel(Model, HasInputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols: list[str] | None = None, values: list[float] | None = None):
        super().__init__()
        self._set(inputCols=inputCols or [], values=values or [])

    def stats(self) -> dict[str, tuple[float, float]]:
        v = self.getOrDefault(self.values)
        return {c: (v[2 * i], v[2 * i + 1]) for i, c in enumerate(self.getInputCols())}

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.stats()
        return df.select(*[((F.col(c).cast("double") - F.lit(s[c][0])) / F.lit(s[c][1])).alias(c) if c in s
                           else F.col(c) for c in df.columns])


class FeatureAligner(Model, HasInputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    """Bring any table to the fixed feature schema: add, drop, order and cast columns.

    Missing features take 0 (``train`` mode) or the given defaults (``score``
    mode); NULL values become the same default.  Extra columns are dropped
    except ``keep``.
    """

    mode = Param(Params._dummy(), "mode", "train or score", typeConverter=TypeConverters.toString)
    keep = Param(Params._dummy(), "keep", "columns passed through", typeConverter=TypeConverters.toListString)
    types = Param(Params._dummy(), "types", "feature types", typeConverter=TypeConverters.toListString)

    def __init__(self, inputCols: list[str] | None = None, types: list[str] | None = None, mode: str = "train",
                 values: list[float] | None = None, keep: list[str] | None = None):
        super().__init__()
        cols = inputCols or [n for n, _ in FEATURES]
        self._set(inputCols=cols, types=types or [dict(FEATURES).get(c, "double") for c in cols], mode=mode,
                  values=values or [0.0] * len(cols), keep=keep if keep is not None else ["row_id"])

    def _transform(self, df: DataFrame) -> DataFrame:
        mode = self.getOrDefault(self.mode)
        if mode == "train" and "label" not in df.columns:
            raise ValueError("training input must have a label column")
        defaults = self.getOrDefault(self.values) if mode == "score" else [0.0] * len(self.getInputCols())
        out = [F.col(c) for c in self.getOrDefault(self.keep) if c in df.columns]
        for c, t, d in zip(self.getInputCols(), self.getOrDefault(self.types), defaults):
            value = F.col(c) if c in df.columns else F.lit(None)
            out.append(F.coalesce(value.cast(t), F.lit(d).cast(t)).alias(c))
        if "label" in df.columns:
            out.append(F.col("label").cast("int").alias("label"))
        return df.select(*out)


def leakage_audit(train: DataFrame, cols: list[str] = RETRIEVAL, label_col: str = "label") -> DataFrame:
    """Class means of the retrieval features on training rows, flagged above a 0.3 gap."""
    long = train.unpivot([label_col], cols, "feature", "value")
    agg = long.groupBy("feature").agg(
        F.coalesce(F.avg(F.when(F.col(label_col) == 1, F.col("value").cast("double"))), F.lit(0.0)).alias("pm"),
        F.coalesce(F.avg(F.when(F.col(label_col) == 0, F.col("value").cast("double"))), F.lit(0.0)).alias("lm"))
    diff = F.abs(F.col("pm") - F.col("lm"))
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("feature"))
    return agg.select("feature", F.round("pm", 4).alias("phishing_mean"), F.round("lm", 4).alias("legit_mean"),
                      F.round(diff, 4).alias("abs_diff"),
                      F.when(diff > LEAKAGE_THRESHOLD, F.lit("POTENTIAL LEAKAGE")).otherwise(F.lit("OK")).alias("flag"),
                      order.alias("__o")).orderBy("__o").drop("__o")


def dedup_feature_rows(df: DataFrame, features: list[str], float_cols: list[str], label_col: str = "label",
                       digits: int = 9) -> DataFrame:
    """First row (smallest row_id) per feature vector and label; floats compared at 9 places."""
    key = [F.round(F.col(c), digits).alias(f"__k_{c}") if c in float_cols else F.col(c).alias(f"__k_{c}")
           for c in features]
    keyed = df.select("*", *key)
    first = F.min_by(F.struct(*[F.col(c) for c in df.columns]), F.col("row_id"))
    return keyed.groupBy(*[f"__k_{c}" for c in features], label_col).agg(first.alias("__r")).select("__r.*")


def fit_chain(df: DataFrame, features: list[str], train: Column, skip_zero_iqr: bool = True,
              exact: bool = True):
    """Fit imputer, capper and scaler in order on the training rows; transform every row.

    Medians are fitted on the raw training rows, caps on the imputed ones and
    the scaler on the capped ones, so val and test never influence a fit.
    Returns the three fitted models and the scaled table.
    """
    train_rows = df.filter(train)
    imputer = MedianImputer(features, exact=exact).fit(train_rows)
    imputed = imputer.transform(df)
    capper = OutlierCapper(features, skipZeroIqr=skip_zero_iqr, exact=exact).fit(imputed.filter(train))
    capped = capper.transform(imputed)
    scaler = PopulationScaler(features).fit(capped.filter(train))
    return (imputer, capper, scaler), scaler.transform(capped)


def preprocessing_profile(features: list[str], imputer: MedianImputerModel, capper: OutlierCapperModel,
                          scaler: PopulationScalerModel, sizes: dict[str, int], spark) -> DataFrame:
    """One row per feature: position, median, caps, mean, std and split sizes."""
    med, caps, stats = imputer.medians(), capper.caps(), scaler.stats()
    rows = []
    for i, c in enumerate(features, start=1):
        lo, hi = caps.get(c) or (None, None)
        rows.append((c, i, med[c], lo, hi, stats[c][0], stats[c][1],
                     sizes.get("train", 0), sizes.get("val", 0), sizes.get("test", 0)))
    schema = ("feature string, position int, median double, cap_lo double, cap_hi double, mean double, "
              "std double, train_rows bigint, val_rows bigint, test_rows bigint")
    return spark.createDataFrame(rows, schema)


class SentinelToNull(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage form of ``sentinel_to_null``."""

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._set(inputCols=inputCols or list(WHOIS_DAYS))

    def _transform(self, df: DataFrame) -> DataFrame:
        return sentinel_to_null(df, self.getInputCols())
