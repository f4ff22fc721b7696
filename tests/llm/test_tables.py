"""Tests for filtering rows against a lookup table that is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from hazemill.llm import tables
from hazemill.operators import skew


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(like_a_cluster, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)


def test_skewed_key_is_spread_across_partitions_with_map_and_variant_columns(spark):
    extra_columns = (
        "struct(map('n', id) AS tags) AS row",
        "parse_json(string(id)) AS meta",
    )
    df = spark.range(60).selectExpr("if(id < 40, NULL, id) AS doc_id", *extra_columns)
    lookup_df = spark.sql("SELECT * FROM VALUES (NULL), (50L) AS lookup(doc_id)")
    matched_df = tables.join_lookup(
        df, lookup_df, ["doc_id"], "left_semi", rows_per_part=5
    )
    rows = matched_df.selectExpr("row.tags.n", "spark_partition_id() AS task").collect()
    assert sorted(row.n for row in rows) == [*range(40), 50]
    assert len({row.task for row in rows if row.n < 40}) > 1


def test_skew_detection_does_not_read_text_when_no_id_is_skewed(spark):
    docs = spark.range(20).selectExpr(
        "id AS doc_id", "string(raise_error('a text was read')) AS text"
    )
    exclusions_df = spark.sql("SELECT 1L AS doc_id, 0L AS text_hash")
    assert (
        tables.drop_matching_rows(
            docs, exclusions_df, text_hash=F.xxhash64("text")
        ).columns
        == docs.columns
    )


def test_rows_with_skewed_id_are_matched_on_all_join_keys(spark):
    df = spark.range(60).selectExpr("7L AS doc_id", "least(id, 20) AS text_hash", "id")
    lookup_df = spark.sql("SELECT 7L AS doc_id, explode(array(3L, 20L)) AS text_hash")
    unmatched_df = tables.join_lookup(
        df, lookup_df, ["doc_id", "text_hash"], "left_anti", rows_per_part=5
    )
    assert sorted(row.id for row in unmatched_df.collect()) == [
        i for i in range(20) if i != 3
    ]
