"""Distributed connected components for graphs too large for a single machine."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscout.operators.skew import lookup_join
from spreadscout.session import materialize, rows_per_task

# Pointer-jumping steps per iteration when the lookup is small enough to join without a shuffle.
_FREE_JUMPS = 3


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in the (`left`, `right`) edges to `root`, its component's smallest node.

    Roots have no row of their own. Each iteration rewires edges to the smallest neighbours of their
    endpoints, while every node stays connected to its own smallest neighbour. Paths shrink by a
    factor per iteration until every component is a star. Adjacency lists are never collected.
    """
    edges = _distinct_edges(pairs.withColumn("moved", F.lit(True)))
    while True:
        n_edges, n_changed = edges.agg(F.count("*"), F.count_if("moved")).first()
        if not n_changed:
            return edges.drop("moved")
        parents = edges.groupBy("node").agg(
            F.min("root").alias("parent"), F.count("*").alias("n")
        )
        parent_lookup = parents.select(
            F.col("node").alias("top"), F.col("parent").alias("above")
        )
        left_join = partial(lookup_join, how="left", most_rows=n_edges)
        with_ancestor = edges.withColumn("top", F.col("root"))
        for _ in range(
            _FREE_JUMPS if n_edges <= rows_per_task(edges.sparkSession) else 1
        ):
            joined = left_join(with_ancestor, parent_lookup, ["top"])
            with_ancestor = joined.withColumn("top", F.coalesce("above", "top")).drop(
                "above"
            )
        with_parent = left_join(with_ancestor, parents, ["node"], sized_by="n")
        is_parent_edge = F.col("root") == F.col("parent")
        edges = _distinct_edges(
            with_parent.select(
                F.when(is_parent_edge, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("left"),
                F.col("top").alias("right"),
                (~is_parent_edge | (F.col("top") != F.col("root"))).alias("moved"),
            )
        )


def _distinct_edges(pairs: DataFrame) -> DataFrame:
    endpoints = (
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    without_self_loops = pairs.filter(F.col("left") != F.col("right"))
    return materialize(
        without_self_loops.groupBy(*endpoints).agg(F.max("moved").alias("moved"))
    )
