"""Tests for language identification: held-out accuracy and the weighting of each evidence type."""

import pytest
from pyspark.sql import functions as F

from hazemill.llm import jobs, language
from tests.llm.corpus import index_by_id, make_web_pages_df


@pytest.fixture(scope="module")
def halves(spark, medium):
    """Split documents into training and held-out sets by text hash, so duplicates stay in the same split."""
    docs = jobs.read_table(spark, medium, "documents")
    return [docs.filter(F.pmod(F.xxhash64("text"), 2) == split) for split in (0, 1)]


@pytest.fixture(scope="module")
def model(halves):
    return language.train_text_model(halves[0])


def identify_page_languages(spark, model, pages):
    evidence_df = language.page_evidence(make_web_pages_df(spark, pages), model)
    rows = index_by_id(language.fuse_evidence(evidence_df, model.languages), "page_id")
    return [rows[page_id] for page_id in range(len(pages))]


def test_accuracy_on_held_out_documents(halves, model):
    predictions_df = language.fuse_evidence(
        language.document_evidence(halves[1], model), model.languages
    )
    scored_df = predictions_df.join(halves[1], "doc_id").select(
        (F.col("language") == F.col("lang")).cast("int").alias("right")
    )
    assert scored_df.agg(F.avg("right")).first()[0] > 0.98


def test_fusion_outperforms_text_only_model_on_short_pages(spark, halves, model):
    held_out = (
        halves[1].select("lang", F.substring("text", 20, 5).alias("text")).collect()
    )
    pages = [
        (f"https://{row.lang}{i % 3}.example.com/", f"<p>{row.text}")
        for i, row in enumerate(held_out)
    ]
    rows = identify_page_languages(spark, model, pages)
    fused_accuracy, text_accuracy = (
        sum(row[column] == expected.lang for row, expected in zip(rows, held_out))
        / len(rows)
        for column in ("language", "text_language")
    )
    assert fused_accuracy > 0.95 and fused_accuracy > text_accuracy + 0.03


def test_each_evidence_type_determines_language_of_empty_page(spark, halves, model):
    french, english = (
        halves[1].filter(f"lang = '{lang}' AND n_chars > 999").first().text
        for lang in ("fr", "en")
    )
    cases = {
        ("https://a.one.example/", ""): "fr",
        ("https://new.one.example/", None): "fr",
        ("https://b.one.example/", ""): "en",
        ("https://example.at/", ""): "de",
        (None, '<html lang="ES-mx">'): "es",
        (None, '<meta http-equiv="Content-Language" content="de">'): "de",
        ("https://example.de/", f'<html lang="it"><p>{french}'): "fr",
    }
    known_pages = [("https://a.one.example/", french)] * 40 + [
        ("https://b.one.example/", english)
    ] * 12
    rows = identify_page_languages(
        spark, model, [*cases, *known_pages, *[("https://two.example/", english)] * 60]
    )
    assert [row.language for row in rows[: len(cases)]] == list(cases.values())
    assert rows[0].text_language == "und" and rows[0].confidence < rows[6].confidence


def test_unreliable_language_tag_is_downweighted(spark, halves, model):
    german = halves[1].filter("lang = 'de' AND n_chars > 999").first().text
    pages = [(None, '<html lang="en">'), *[(None, f'<html lang="en">{german}')] * 40]
    assert identify_page_languages(spark, model, pages)[0].language == "de"


def test_language_is_undetermined_without_training_labels(spark, halves):
    untrained_model = language.train_text_model(halves[0].limit(0))
    assert (
        identify_page_languages(
            spark, untrained_model, [("https://example.de/", "<p>Hallo")]
        )[0].language
        == "und"
    )
