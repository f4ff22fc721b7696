"""Check that the code paths for skewed data return the same results as the default paths."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazemill.operators import skew
from hazemill.operators.frames import join_null_safe
from hazemill.operators.graph import connected_components
from hazemill.operators.quantiles import (
    interpolate_percentiles,
    compute_order_statistics,
    get_percentile_ranks,
)
from hazemill.operators.skew import SALT, HotKeys, salted_join
from hazemill.operators.summaries import annual_percentiles, worst_sites_by_month
from hazemill.plans import inputs
from tests.compare import assert_same_rows, run_reference_sql
from tests.rows import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    keys = ["hot"] * 600 + [None] * 300 + [f"key {i % 50}" for i in range(300)]
    return make_df(spark, list(enumerate(keys)), {"id": "bigint", "key": "string"})


def test_hot_keys_are_salted_into_buckets_of_target_size(skewed):
    bucket_counts_df = (
        HotKeys(skewed, ["key"], rows_per_part=100)
        .scatter(skewed, ["id"])
        .groupBy("key", SALT)
        .count()
    )
    assert collect_sorted_rows(
        bucket_counts_df.groupBy("key").count().filter("count > 1")
    ) == [(None, 3), ("hot", 6)]
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 130


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_df(
        spark,
        enumerate(["hot", "hot", None, "key 7", "other"]),
        {"entry": "int", "key": "string"},
    )
    joined_df = salted_join(
        skewed,
        lookup_df,
        ["key"],
        ["id"],
        how,
        HotKeys(skewed, ["key"], rows_per_part=100),
    )
    assert_same_rows(joined_df, join_null_safe(skewed, lookup_df, ["key"], how))


def test_all_keys_are_treated_as_hot_when_hot_key_limit_is_reached(skewed, monkeypatch):
    assert [
        df.count() for df in HotKeys(skewed, ["key"], rows_per_part=100).split(skewed)
    ] == [300, 900]
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert [
        df.count() for df in HotKeys(skewed, ["key"], rows_per_part=100).split(skewed)
    ] == [0, 1200]


def test_distributed_percentiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {"one": [5.0], "tied": [1.0] * 700 + [2.0] * 700, "two": [1.0, 2.0]}
    groups["varied"] = [rng.gauss(0, 1) for _ in range(3001)]
    fractions = {"least": 0.0, "median": 0.5, "high": 0.987, "greatest": 1.0}
    values_df = make_df(
        spark,
        [(key, x) for key, xs in groups.items() for x in xs],
        {"key": "string", "value": "double"},
    )
    order_stats_df = compute_order_statistics(
        values_df, ["key"], get_percentile_ranks(fractions)
    )
    actual = {
        key: percentiles
        for key, *percentiles in collect_sorted_rows(
            order_stats_df.select("key", *interpolate_percentiles(fractions))
        )
    }
    assert actual == {
        key: pytest.approx(list(np.quantile(xs, list(fractions.values()))))
        for key, xs in groups.items()
    }


def test_annual_percentiles_of_large_and_small_sites(spark, awkward):
    percentiles_df = annual_percentiles(
        inputs.read_staged(spark, awkward), readings_in_memory=400
    )
    assert_same_rows(percentiles_df, run_reference_sql("annual_percentiles", awkward))


def test_connected_components_with_chain_star_pair_and_self_loop(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    node_ids = [f"{i:04}" for i in random.Random(3).sample(range(1000), 1000)]
    chain = node_ids[:600]
    star = node_ids[600:997]
    pair = node_ids[997:999]
    isolated = node_ids[999]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(star[0], node) for node in star],
        pair,
        pair[::-1],
        (isolated, isolated),
    ]
    components_df = connected_components(
        make_df(spark, edges, {"a": "string", "b": "string"}), edges_in_memory=100
    )
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert [nodes for (nodes,) in collect_sorted_rows(members_df, "nodes")] == sorted(
        map(sorted, (chain, star, pair))
    )


def test_join_falls_back_to_shuffle_above_broadcast_threshold(
    spark, awkward, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    ranking_df = worst_sites_by_month(inputs.read_daily(spark, awkward))
    ranking_df.explain()
    assert not re.search("Cartesian|Broadcast|SinglePartition", capsys.readouterr().out)
    assert_same_rows(ranking_df, run_reference_sql("worst_sites_by_month", awkward))
