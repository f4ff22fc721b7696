"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each pass, a task merges the nodes connected by its local edges, much like a combiner,
and only edges between the merged groups go on to the next pass. The graph shrinks by a
constant factor per pass, regardless of its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemill.session import checkpoint

# A worker buffers at most this many edges, plus one Arrow batch.
MAX_EDGES_IN_MEMORY = 500_000


def find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each node from 0 to `num_nodes` - 1 to the lowest node in its component, given edges from `a` to `b`."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _merge_locally(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Return the local `root` of each `node`, with one row per chunk of edges that contains the node."""

    def find_chunk_roots(chunk: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(np.concatenate([chunk["a"], chunk["b"]]))
        permutation = np.argsort(pd.util.hash_array(nodes, hash_key=f"{seed:016d}"))
        a, b = np.split(np.argsort(permutation)[codes], 2)
        nodes = nodes[permutation]
        return pd.DataFrame(
            {"node": nodes, "root": nodes[find_component_roots(a, b, len(nodes))]}
        )

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_in_memory:
                yield find_chunk_roots(pd.concat(buffer))
                buffer = []
        if buffer:
            yield find_chunk_roots(pd.concat(buffer))

    symmetric_edges = edges.unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    sorted_edges = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions(
        "a"
    )
    return sorted_edges.mapInPandas(contract_partition, "node string, root string")


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return the `component` of each `node` linked to another node by the string columns `a` and `b`.

    Each component is labelled with the ID of one of its nodes. Convergence is fastest when
    nodes that are close in the graph also have IDs that sort close together.
    """
    remaining = checkpoint(edges.where(F.col("a") != F.col("b")).select("a", "b"))
    labels_by_pass = []
    while not remaining.isEmpty():
        merged = _merge_locally(remaining, len(labels_by_pass), edges_in_memory)
        merged = checkpoint(
            merged.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        labels_by_pass.append(merged.select("node", "component").distinct())
        cross_edges = merged.where(F.col("root") != F.col("component"))
        remaining = checkpoint(
            cross_edges.select(
                F.col("root").alias("a"), F.col("component").alias("b")
            ).distinct()
        )

    components = (
        labels_by_pass.pop() if labels_by_pass else remaining.toDF("node", "component")
    )
    for labels in reversed(labels_by_pass):
        label_mapping = components.toDF("component", "merged_into")
        components = labels.join(label_mapping, "component", "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components
