"""Exact order statistics of columns that no single task could hold.

``exact_quantiles`` selects values by rank: every pass counts the values in a few hundred
ranges per column and goes on with the one that holds the wanted rank. ``greatest_gaps``
compares two sets of rows by their running counts over all distinct values, cut into
ranges of about equally many values, so that each is summed on its own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hookline.session import staged

# Up to so many rows, one aggregate holds a column's distinct values; it gives the same result.
SINGLE_PASS_ROWS = 1_000_000
RANGES = 256


def exact_quantiles(df: DataFrame, cols: list[str], fractions: list[float]) -> dict[str, list[float] | None]:
    """Interpolated quantiles of each column, ignoring nulls; None for a column without values.

    The value at position ``fraction * (n - 1)`` of the sorted column, between two values in proportion.
    """
    if df.count() <= SINGLE_PASS_ROWS:
        row = df.agg(*[F.percentile(F.col(c).cast("double"), fractions).alias(c) for c in cols]).first()
        return {c: list(row[c]) if row[c] is not None else None for c in cols}
    sizes = df.agg(*[F.struct(F.count(c).alias("n"), F.min(F.col(c).cast("double")).alias("low"),
                              F.max(F.col(c).cast("double")).alias("high")).alias(c) for c in cols]).first()
    places = {(c, q): q * (sizes[c]["n"] - 1) for c in cols if sizes[c]["n"] for q in fractions}
    wanted = {(c, rank) for (c, _), place in places.items() for rank in (math.floor(place), math.ceil(place))}
    found = _select(df, cols, {(c, rank): (sizes[c]["low"], sizes[c]["high"], 0) for c, rank in wanted})

    def value(c: str, q: float) -> float:
        place = places[c, q]
        below, above = math.floor(place), math.ceil(place)
        if below == above or found[c, below] == found[c, above]:
            return found[c, below]
        return (above - place) * found[c, below] + (place - below) * found[c, above]

    return {c: [value(c, q) for q in fractions] if sizes[c]["n"] else None for c in cols}


def _select(df: DataFrame, cols: list[str], waiting: dict[tuple[str, int], tuple[float, float, int]]) -> dict[tuple[str, int], float]:
    """The value at each (column, rank), given a range that holds it and how many values lie below."""
    found: dict[tuple[str, int], float] = {}
    schema = "column string, rank long, low double, high double"
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                                           for c in cols])).alias("cell")).select("cell.*")
    while True:
        found |= {key: low for key, (low, high, _) in waiting.items() if low == high}
        waiting = {key: span for key, span in waiting.items() if key not in found}
        if not waiting:
            return found
        spans = df.sparkSession.createDataFrame([(*key, low, high) for key, (low, high, _) in waiting.items()], schema)
        # Halves, as the width of a range may exceed the greatest double.
        place = (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        counts = (values.join(F.broadcast(spans), "column").filter("value between low and high")
                  .groupBy("column", "rank", F.least(F.floor(place * RANGES), F.lit(RANGES - 1)).alias("range"))
                  .agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")))
        ranges: dict[tuple[str, int], list] = {}
        for row in counts.collect():  # at most RANGES rows for each column and rank
            ranges.setdefault((row["column"], row["rank"]), []).append(row)
        for key, rows in ranges.items():
            below = waiting[key][2]
            for row in sorted(rows, key=lambda r: r["range"]):
                if below + row["n"] > key[1]:
                    waiting[key] = (row["low"], row["high"], below)
                    break
                below += row["n"]


def greatest_gaps(first: DataFrame, second: DataFrame, cols: list[str], names: tuple[str, str] = ("first", "second")) -> DataFrame:
    """How differently each column is distributed in two tables.

    One row per column: ``feature``, ``position`` (from 1), both means, and ``distance``, the greatest
    difference between the shares of rows with at most some value. Nulls are left out. An
    empty side has no mean, and then there is no distance.
    """
    def cells(df: DataFrame, side: int) -> DataFrame:
        return df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("double").alias("value"))
                                             for i, c in enumerate(cols, start=1)])).alias("cell")).select(
            "cell.*", F.lit(1 - side).cast("long").alias("a"), F.lit(side).cast("long").alias("b"))

    counts = staged(cells(first, 0).unionAll(cells(second, 1)).filter("value is not null").groupBy("position", "value").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b")), "value_counts")
    # Ranges of about equally many distinct values; the few cuts are fixed here, so all steps agree on them.
    steps = [i / RANGES for i in range(1, RANGES)]
    cuts = counts.groupBy("position").agg(F.percentile_approx("value", steps, 1000).alias("cuts"))
    cuts = F.broadcast(counts.sparkSession.createDataFrame(cuts.collect(), cuts.schema))
    placed = counts.join(cuts, "position").withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    totals = placed.groupBy("position", "range").agg(F.sum("a").alias("a_range"), F.sum("b").alias("b_range"))
    before = Window.partitionBy("position").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("position", "range", *[F.coalesce(F.sum(f"{s}_range").over(before), F.lit(0)).alias(f"{s}_start") for s in "ab"])
    sums = counts.groupBy("position").agg(*[F.sum(s).alias(f"{s}_all") for s in "ab"],
                                          *[F.sum(F.col(s) * F.col("value")).alias(f"{s}_sum") for s in "ab"])
    upto = Window.partitionBy("position", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {s: (F.col(f"{s}_start") + F.sum(s).over(upto)) / F.col(f"{s}_all") for s in "ab"}
    both = (F.col("a_all") > 0) & (F.col("b_all") > 0)
    gaps = (placed.join(starts, ["position", "range"]).join(F.broadcast(sums), "position").filter(both)
            .select("position", F.abs(share["a"] - share["b"]).alias("gap")).groupBy("position").agg(F.max("gap").alias("distance")))
    means = [F.when(F.col(f"{s}_all") > 0, F.col(f"{s}_sum") / F.col(f"{s}_all")).alias(f"{name}_mean") for s, name in zip("ab", names)]
    listed = first.sparkSession.createDataFrame(list(enumerate(cols, start=1)), "position int, feature string")
    return listed.join(sums, "position", "left").join(gaps, "position", "left").select("feature", "position", *means, "distance")
