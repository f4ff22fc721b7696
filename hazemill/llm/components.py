"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Edges are directed from the `high` id to the `low` id. Each step is a per-node minimum, partially aggregated
before the shuffle, followed by a skew-aware join, so no task collects all neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.llm.tables import join_skewed, store
from hazemill.operators.skew import fits_broadcast


def _with_min_neighbour(edges: DataFrame, node_col: str, max_edges: int) -> DataFrame:
    """Add `lowest`, the minimum neighbour below the node in `node_col`, or null. `max_edges` bounds the edge count."""
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    return join_skewed(edges, min_neighbours, [node_col], "left", max_edges)


def _large_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node's higher neighbours to the minimum node in its neighbourhood, including itself."""
    moved = F.col("lowest").isNotNull().alias("moved")
    return _with_min_neighbour(edges, "low", max_edges).select(
        "high", F.coalesce("lowest", "low").alias("low"), moved
    )


def _small_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    unchanged = F.col("low") == F.col("lowest")
    endpoints = F.when(unchanged, F.col("high")).otherwise(F.col("low")).alias(
        "high"
    ), F.col("lowest").alias("low")
    new_edges = _with_min_neighbour(edges, "high", max_edges).select(
        *endpoints, (F.col("moved") | ~unchanged).alias("moved")
    )
    return new_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum id in its `component`, given edges between the integer columns `a` and `b`.

    The minimum node of each component is omitted. Self-loops and duplicate edges have no effect.
    The steps alternate until no edge changes. Edges are materialized after each iteration to survive executor loss.
    """
    edges = input_edges.select(
        F.greatest("a", "b").alias("high"),
        F.least("a", "b").alias("low"),
        F.lit(True).alias("moved"),
    )
    edges = edges.filter(F.col("high") > F.col("low"))
    while True:
        edges = store(edges, "edges")
        edge_count, changed = edges.agg(F.count("*"), F.max("moved")).first()
        if not changed:
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )
        edges = _large_star(edges, edge_count)
        # Small-star reads these edges several times, and recomputing them is cheap only if the join was broadcast.
        edges = _small_star(
            edges if fits_broadcast(edge_count) else store(edges, "edges"), edge_count
        )
