"""Distributed selection and two-sample distances against plain computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hookline.operators import distribution

FRACTIONS = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.fixture(scope="module")
def numbers(spark):
    rng = np.random.default_rng(4)
    n = 3001
    cols = [rng.normal(size=n), np.where(rng.random(n) < 0.9, 0.0, 1.0), rng.pareto(0.4, n) * 1e6, rng.integers(-3, 4, n).astype(float),
            np.where(np.arange(n) < 2, [-1.7e308, 1.7e308] + [0.0] * (n - 2), rng.random(n))]
    rows = [tuple(None if rng.random() < 0.05 else float(c[i]) for c in cols) + (None, 7) for i in range(n)]
    return spark.createDataFrame(rows, "a double, b double, c double, d double, e double, f double, g int")


def test_selection_equals_the_single_aggregate(numbers, monkeypatch):
    single = distribution.exact_quantiles(numbers, numbers.columns, FRACTIONS)
    monkeypatch.setattr(distribution, "SINGLE_PASS_ROWS", 0)
    monkeypatch.setattr(distribution, "RANGES", 16)
    selected = distribution.exact_quantiles(numbers, numbers.columns, FRACTIONS)
    assert selected["f"] is None and single["f"] is None
    assert selected == single
    assert distribution.exact_quantiles(numbers.limit(0), ["a"], [0.5]) == {"a": None}


def gap_by_hand(one, two):
    values = np.unique(np.concatenate([one, two]))
    return max(abs((one <= v).mean() - (two <= v).mean()) for v in values)


def test_greatest_gap_equals_comparing_all_values(spark, numbers):
    other = numbers.select(*[(F.col(c) * 1.1 + 0.1).alias(c) if c in "ac" else F.col(c) for c in numbers.columns]).filter("g = 7").limit(900)
    other = spark.createDataFrame(other.collect(), numbers.schema)
    found = {r["feature"]: r for r in distribution.greatest_gaps(numbers, other, numbers.columns).collect()}
    back = {r["feature"]: r for r in distribution.greatest_gaps(other, numbers, numbers.columns).collect()}
    one, two = numbers.toPandas(), other.toPandas()
    for c in "abcdeg":
        expected = gap_by_hand(one[c].dropna().to_numpy(float), two[c].dropna().to_numpy(float))
        assert found[c]["distance"] == pytest.approx(expected, abs=1e-12) == back[c]["distance"]
        assert found[c]["position"] == numbers.columns.index(c) + 1
    assert found["f"]["distance"] is None and found["g"]["distance"] == 0
    assert found["b"]["distance"] == pytest.approx(abs(found["b"]["first_mean"] - found["b"]["second_mean"]), abs=1e-12)


def test_no_distance_from_an_empty_table(numbers):
    rows = distribution.greatest_gaps(numbers, numbers.limit(0), ["a", "b"]).collect()
    assert [(r["second_mean"], r["distance"]) for r in rows] == [(None, None)] * 2 and rows[0]["first_mean"] is not None
