"""Exact order statistics and percentiles for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task's memory. This module
sorts each group across many tasks, unless a count has shown that the group is small.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.session import checkpoint

# Maps each output column name to a function that computes a zero-based rank from the group size.
Ranks = Mapping[str, Callable[[Column], Column]]


def select_rank_values(values: Column, ranks: Ranks) -> list[Column]:
    """Return columns for the `size` of the sorted array `values` and its value at each rank."""
    size = F.size(values).cast("bigint")
    return [
        size.alias("size"),
        *[
            F.get(values, rank(size).cast("int")).alias(name)
            for name, rank in ranks.items()
        ],
    ]


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], ranks: Ranks, weight: str | None = None
) -> DataFrame:
    """Compute each group's `size` and the `value` at each rank. The grouping `keys` must be non-null.

    Each row counts `weight` times, or once by default. Equal values are aggregated and then range
    partitioned; each partition's offset within a group is the total count of the preceding partitions.
    """
    counts = df.groupBy(*keys, "value").agg(F.sum(weight or F.lit(1)).alias("count"))
    partitioned = checkpoint(
        counts.repartitionByRange(*keys, "value").withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        F.sum("count").alias("_in_slice")
    )
    partition_stats = partition_stats.select(
        *keys,
        "_slice",
        (
            F.sum("_in_slice").over(group_window.orderBy("_slice")) - F.col("_in_slice")
        ).alias("_before"),
        F.sum("_in_slice").over(group_window).alias("size"),
    )
    running_count = F.col("_before") + F.sum("count").over(
        Window.partitionBy(*keys, "_slice").orderBy("value")
    )
    ranked = partitioned.join(partition_stats, [*keys, "_slice"]).withColumn(
        "_through", running_count
    )

    def get_value_at(rank: Column) -> Column:
        return F.max(
            F.when(
                rank.between(F.col("_through") - F.col("count"), F.col("_through") - 1),
                F.col("value"),
            )
        )

    return ranked.groupBy(*keys, "size").agg(
        *[get_value_at(rank(F.col("size"))).alias(n) for n, rank in ranks.items()]
    )


def get_percentile_ranks(fractions: Mapping[str, float]) -> Ranks:
    """Return the lower and upper rank of each percentile, for use with `interpolate_percentiles`."""
    ranks = {}
    for name, fraction in fractions.items():
        ranks[f"_below_{name}"] = lambda size, fraction=fraction: F.floor(
            fraction * (size - 1)
        )
        ranks[f"_above_{name}"] = lambda size, fraction=fraction: F.ceil(
            fraction * (size - 1)
        )
    return ranks


def interpolate_percentiles(fractions: Mapping[str, float]) -> list[Column]:
    """Linearly interpolate each percentile between the values at the ranks from `get_percentile_ranks`."""

    def interpolate(name: str, fraction: float) -> Column:
        position = fraction * (F.col("size") - 1)
        lower = F.col(f"_below_{name}")
        return (
            lower + (position - F.floor(position)) * (F.col(f"_above_{name}") - lower)
        ).alias(name)

    return [interpolate(name, fraction) for name, fraction in fractions.items()]
