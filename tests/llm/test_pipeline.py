"""End-to-end tests for the pipeline and CLI, on a corpus with one synthetic case per stage."""

import random

import pytest

import corpus_pipeline
from hazemill.llm import __main__ as cli
from hazemill.llm.jobs import load_vocabulary, read_table
from hazemill.session import create_local_df
from tests.llm.corpus import (
    index_by_id,
    make_documents_df,
    replace_words,
    make_random_words,
)

_rng = random.Random(1)
CLEAN, ITEM, LEAKING, WITH_SECRET, FROM_SPAMMER = (
    make_random_words(_rng, 200) for _ in range(5)
)

# The API key is a fake test value.
TEXTS = {
    0: FROM_SPAMMER,
    1: CLEAN,
    2: CLEAN,
    3: replace_words(_rng, CLEAN, 2),
    4: LEAKING + ITEM[20:30],
    5: [*WITH_SECRET, "api_key=Zk3mQ9vLx2pT"],
    6: FROM_SPAMMER,
    **{doc_id: ["junk"] for doc_id in range(10, 40)},
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents_df(
        spark, {doc_id: " ".join(words) for doc_id, words in TEXTS.items()}
    )
    source_expr = "if(doc_id BETWEEN 1 AND 9, 'good', 'spam') AS source"
    docs.selectExpr("*", "'en' AS lang", source_expr, "0L AS n_chars").write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    benchmark_df = create_local_df(
        spark, [(0, " ".join(ITEM))], {"item_id": "bigint", "text": "string"}
    )
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, source):
    expected = {1: CLEAN, 5: [*WITH_SECRET, "api_key=[SECRET]"], 6: FROM_SPAMMER}
    tokens = index_by_id(corpus_pipeline.run(spark, source))
    vocabulary = load_vocabulary()
    assert tokens.keys() == expected.keys()
    assert [tokens[doc_id].ids for doc_id in expected] == vocabulary.encode(
        map(" ".join, expected.values())
    ).tolist()


def test_redaction_preserves_schema_and_recomputes_n_chars(spark, source):
    docs = read_table(spark, source, "documents")
    redacted_df = corpus_pipeline.redact_secrets(spark, docs, source)
    assert redacted_df.dtypes == docs.dtypes
    assert all(row.n_chars == len(row.text) for row in redacted_df.collect())


def test_cli_writes_job_output(spark, source, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["host_quality", source, str(tmp_path / "out")])
    assert sorted(
        index_by_id(spark.read.parquet(str(tmp_path / "out")).filter("kept"))
    ) == [1, 2, 3, 4, 5, 6]
