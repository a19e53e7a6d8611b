"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.columns import small_side
from hookline.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges(a, b)``; equal labels mean connected.

    Each round moves every node to its smallest neighbour and contracts the edges, until
    none are left. Node numbers should be hashes, so that no long chain is in order.
    """
    edges = staged(edges.select("a", "b").distinct(), "component_edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = staged(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")), "component_moves")
        step = small_side(moves)
        labels = staged(labels.join(step, F.col("component") == F.col("a"), "left")
                        .select("node", F.coalesce("to", "component").alias("component")), "component_labels")
        first, second = (step.select(F.col("a").alias(end), F.col("to").alias(f"{end}_to")) for end in ("a", "b"))
        edges = staged(edges.join(first, "a").join(second, "b").filter("a_to != b_to")
                       .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(),
                       "component_edges")
    return labels
