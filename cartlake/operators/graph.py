"""Algorithms on undirected graphs, represented as edge lists with node columns `a` and `b`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import lookup_join
from cartlake.operators.lineage import stage

_ITERATIONS_PER_STAGE = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as `node` and `neighbour`, preserving its other columns."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(
        F.inline(F.array(*directions)),
        *(name for name in edges.columns if name not in ("a", "b")),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` that has an edge to another, with its component's smallest node as `component`.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is
    a star. This takes a logarithmic number of passes even on a long chain, never adds edges, and uses
    only min aggregations and lookup joins, so no task has to hold a node's full adjacency list.
    """
    current_edges = edges.filter(F.col("a") != F.col("b"))
    while True:
        current_edges = stage(_small_star(_large_star(current_edges)))
        if _is_star_forest(current_edges):
            components = current_edges.select(
                F.explode(F.array("a", "b")).alias("node"),
                F.col("b").alias("component"),
            )
            return components.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its closed neighbourhood. Output has `a` > `b`."""
    adjacency = symmetrize_edges(edges.select("a", "b"))
    min_nodes = adjacency.groupBy("node").agg(
        F.least(F.min("neighbour"), "node").alias("b")
    )
    larger_neighbours = adjacency.filter(F.col("neighbour") > F.col("node"))
    return lookup_join(larger_neighbours, min_nodes, "node").select(
        F.col("neighbour").alias("a"), "b"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node `a` and its smaller neighbours `b` to its smallest neighbour."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("smallest"))
    child_node = F.when(F.col("b") == F.col("smallest"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        lookup_join(edges, min_neighbours, "a")
        .select(child_node.alias("a"), F.col("smallest").alias("b"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    has_parent = F.bool_or(F.col("neighbour") < F.col("node"))
    nodes = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_parent & (F.count("*") > 1)).alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def page_rank(
    adjacency: DataFrame, node_count: int, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank from uniform initial scores, returning `node`, total edge `weight` and `score`.

    `adjacency` has a `weight` per `node` and `neighbour`. A row may represent several equivalent nodes, out of
    `node_count` in total; its weight is then the sum from one `node` to all nodes that `neighbour` represents.
    `adjacency` is read in every iteration and should be materialised.
    """
    nodes = stage(adjacency.groupBy("node").agg(F.sum("weight").alias("strength")))
    uniform_score = 1 / max(node_count, 1)
    scores = nodes.withColumn("score", F.lit(uniform_score))
    for iteration in range(1, iterations + 1):
        contributions = scores.select(
            F.col("node").alias("neighbour"),
            (F.col("score") / F.col("strength")).alias("offer"),
        )
        incoming_score = F.sum(F.col("offer") * F.col("weight"))
        scores = (
            lookup_join(adjacency, contributions, "neighbour")
            .groupBy("node")
            .agg(
                F.sum("weight").alias("strength"),
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                ),
            )
        )
        if iteration % _ITERATIONS_PER_STAGE == 0 and iteration < iterations:
            scores = stage(scores)
    return scores.withColumnRenamed("strength", "weight")
