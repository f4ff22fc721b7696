"""Tests for quality metrics against reference SQL, and for filtering hosts with known failure rates."""

import random
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazemill.llm import jobs, quality
from hazemill.llm.addresses import extract_registered_domain, extract_host
from hazemill.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    make_random_words,
)


def assert_metrics_match_reference(actual_df, documents_table):
    with duckdb.connect() as connection:
        connection.register("documents", documents_table)
        expected = connection.sql(
            (files("hazemill.llm") / "host_quality_measures.sql").read_text()
        ).to_arrow_table()
    assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_job_matches_reference_sql(spark, medium):
    assert_metrics_match_reference(
        jobs.host_quality(spark, medium), pq.read_table(f"{medium}/documents.parquet")
    )


def test_edge_case_and_repetitive_texts_match_reference_sql(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "\n", " \r\n", "#|"], k=size))
        for size in range(150)
    ]
    boundary_text = " ".join(["a b c d e", *make_random_words(rng, 40), "a b c d e"])
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *repetitive_texts,
            "a a a a a",
            "a a a a a a",
            boundary_text,
        ],
    )
    assert_metrics_match_reference(
        quality.judge_documents(docs, F.lit("one host")), docs.toArrow()
    )


def test_rejects_low_quality_domain_but_keeps_domain_with_small_sample(spark):
    rng = random.Random(2)
    host_counts = {f"good{i}.example": (40, 2 + i % 5) for i in range(30)}
    host_counts |= {
        "a.spam.example": (30, 27),
        "b.spam.example": (30, 27),
        "unlucky.example": (3, 2),
        None: (30, 29),
    }
    rows = [
        (
            host and f"https://{host}/",
            "junk" if i < n_failures else " ".join(make_random_words(rng, 20)),
        )
        for host, (n_docs, n_failures) in host_counts.items()
        for i in range(n_docs)
    ]
    schema = {"doc_id": "bigint", "url": "string", "text": "string"}
    docs = create_local_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    results = index_by_id(
        quality.judge_documents(
            docs, extract_registered_domain(extract_host(F.col("url")))
        )
    )
    assert {row.host for row in results.values() if row.host_rejected} == {
        "spam.example"
    }
    for doc_id, (url, text) in enumerate(rows):
        assert results[doc_id].kept == (text != "junk" and "spam" not in (url or ""))


def test_reports_failed_rules_by_name(spark):
    words = make_random_words(random.Random(3), 30)
    texts = [
        " ".join(words),
        "short",
        "a b c d e " * 9,
        "### ".join(words),
        " ".join(words) + "\nx" * 4,
    ]
    results = index_by_id(
        quality.judge_documents(make_documents_df(spark, texts), F.lit(None))
    )
    expected = [
        [],
        ["too_short"],
        ["repetitive"],
        ["symbol_heavy"],
        ["duplicate_lines"],
    ]
    assert [results[doc_id].failed_rules for doc_id in range(5)] == expected


def test_fit_beta_prior_recovers_known_parameters(spark):
    rng = np.random.default_rng(4)
    host_sizes = rng.integers(1, 200, 4000)
    counts = zip(
        host_sizes.tolist(),
        rng.binomial(host_sizes, rng.beta(2, 10, len(host_sizes))).tolist(),
    )
    hosts_df = create_local_df(
        spark, counts, {"documents": "bigint", "failures": "bigint"}
    )
    assert quality.fit_beta_prior(hosts_df) == pytest.approx((2, 10), rel=0.15)
