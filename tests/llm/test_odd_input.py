"""Tests for every operator and stage on nulls, duplicates, very long texts, column name conflicts and empty tables."""

import random
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hazemill.llm import (
    bpe,
    credentials,
    decontamination,
    jobs,
    language,
    licences,
    minhash,
    passages,
    personal_data,
    quality,
    templates,
)
from hazemill.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_words

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
CONFLICTING_COLUMNS = "row host kept spans found words count key batch text_hash secrets entities template rank _salt x".split()

_rng = random.Random(1)
SHORT, OTHER, LONG = (
    " ".join(make_random_words(_rng, count)) for count in (80, 80, 60_000)
)
ROWS = [
    *[(doc_id, text, "en", "a", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    (None, None, None, None, None),
    (None, SHORT, "en", "b", 1),
    *[(20, SHORT, None, None, None)] * 2,
    (21, SHORT, "de", "b", 1),
    (22, OTHER, "de", "b", 1),
    (22, OTHER[::-1], "de", "b", 1),
    (2**63 - 1, LONG, "en", "b", 1),
    (-(2**63), f"{LONG} end", "en", "b", 1),
]
ID_COUNTS = Counter(row[0] for row in ROWS)

# Ids of the input rows that each operator drops or merges, with one entry per missing output row.
EXPECTED_MISSING_IDS = {
    "near_duplicate_groups": [20, 22],
    "benchmark_overlap": [20],
    "quality_rules": [*range(len(EDGE_CASE_TEXTS)), None],
    "near_duplicates": [20, 21, 22, 2**63 - 1],
}


def as_pages(docs):
    return docs.withColumns(
        {"page_id": F.col("doc_id"), "url": F.col("source"), "html": F.col("text")}
    )


def identify(evidence_of, docs):
    model = language.train_text_model(docs)
    return language.fuse_evidence(
        evidence_of(as_pages(docs), model), model.languages
    ).drop("confidence")


def build_operators(spark=None, source_dir=None):
    def compute_overlap(docs):
        return decontamination.benchmark_overlap(
            docs, jobs.read_table(spark, source_dir, "benchmark")
        )

    return {
        "encode": lambda docs: bpe.encode(docs, jobs.load_vocabulary(), decoded=True),
        "remove_repeated_passages": passages.remove_repeated_passages,
        "extract_main_text": lambda docs: templates.extract_main_text(as_pages(docs)),
        "scan_licences": licences.scan_licences,
        "near_duplicate_groups": minhash.near_duplicate_groups,
        "judge_documents": quality.judge_documents,
        "benchmark_overlap": compute_overlap,
        "sanitise": personal_data.sanitise,
        "scan_secrets": credentials.scan_secrets,
        "page_languages": partial(identify, language.page_evidence),
        "document_languages": partial(identify, language.document_evidence),
        **{
            name: partial(stage, spark, sf_dir=source_dir)
            for name, stage in corpus_pipeline.STAGES
        },
    }


@pytest.mark.parametrize("name", build_operators())
def test_handles_edge_case_rows_extra_columns_and_empty_input(spark, small, name):
    operator = build_operators(spark, small)[name]
    docs = create_local_df(spark, ROWS, COLUMNS)
    input_dfs = [
        docs,
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))),
    ]
    input_dfs += [create_local_df(spark, rows, COLUMNS) for rows in (ROWS[:3], [])]
    with ThreadPoolExecutor() as pool:
        baseline, conflict_result, blank_text_result, empty_result = pool.map(
            lambda df: operator(df).toArrow(), input_dfs
        )
    assert Counter(baseline[0].to_pylist()) == ID_COUNTS - Counter(
        EXPECTED_MISSING_IDS.get(name, ())
    )
    assert sorted(map(repr, conflict_result.to_pylist())) == sorted(
        map(repr, baseline.to_pylist())
    )
    assert blank_text_result.num_rows == (0 if name == "quality_rules" else 3)
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        baseline.column_names,
    )


def test_deduplication_operators_handle_null_and_duplicate_ids(spark):
    docs = create_local_df(spark, ROWS, COLUMNS).where(F.length("text") > 600)
    removed_df = (
        passages.remove_repeated_passages(docs)
        .where("n_removed_words > 0")
        .select("doc_id", "n_removed_words")
    )
    assert sorted(removed_df.collect()) == [(21, 80), (2**63 - 1, 60_000)]
    groups = (
        minhash.near_duplicate_groups(docs)
        .select("doc_id", "component_id", "kept", "n_rows")
        .collect()
    )
    assert {
        (None, None, True, 1),
        (20, 20, True, 2),
        (21, 20, False, 1),
        (2**63 - 1, -(2**63), False, 1),
    } < set(groups)


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    pages_df = as_pages(
        spark.sql(
            "SELECT 1L AS doc_id, 'a' AS source, cast(X'61FF62' AS string) AS text"
        )
    )
    assert templates.extract_main_text(pages_df).first().text == "a\ufffdb"


@pytest.mark.parametrize("name", ["scan_licences", "judge_documents", "sanitise"])
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, monkeypatch, capsys, name
):
    docs = create_local_df(spark, ROWS[:5], COLUMNS)
    original_write = type(docs).write
    monkeypatch.setattr(
        type(docs),
        "write",
        property(lambda df: df.explain() or original_write.fget(df)),
    )
    build_operators()[name](docs).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
