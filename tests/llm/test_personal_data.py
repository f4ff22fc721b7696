"""Tests for PII detection against reference regexes, and for disclosure risk on a corpus with known co-occurrences.

All names, addresses and numbers here are synthetic test data.
"""

import hashlib
import math
import random
import re

import pytest

from hazemill.llm import jobs, personal_data
from hazemill.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    make_random_words,
    read_texts,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_matches_reference_regexes(spark, medium):
    rows = index_by_id(jobs.personal_data_spans(spark, medium))
    for doc_id, text in read_texts(medium).items():
        spans = find_reference_spans(text)
        serialised_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert rows[doc_id][:6] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(serialised_spans).encode()).hexdigest(),
        )
        assert set(serialised_spans) <= set(rows[doc_id].spans.split(","))
        assert not find_reference_spans(rows[doc_id].sanitised_text)
        assert spans or rows[doc_id].sanitised_text == text


def test_handles_adjacent_overlapping_and_invalid_matches(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "25",
        "256",
        "0" * 12,
        "1.2.3",
        "😀",
        "(",
        "\n",
    ]
    fragments.append("4111 1111 1111 1111")
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=25)) for _ in range(400)],
    ]
    rows = index_by_id(personal_data.sanitise(make_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            span for span in rows[doc_id].spans if span.kind != "term"
        ] == find_reference_spans(text), text


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "x" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "é 10.0.0.1 " * 20_000,
    ]
    rows = index_by_id(personal_data.sanitise(make_documents_df(spark, texts)))
    assert [len(rows[doc_id].spans) for doc_id in range(5)] == [0, 0, 0, 1, 20_000]
    assert rows[4].text == "é [IP] " * 20_000


@pytest.fixture
def linked_corpus(spark):
    """Build a corpus with a name that nearly always co-occurs with an email, a town that always does, and a common word."""
    rng = random.Random(2)

    def make_filler():
        return " ".join(make_random_words(rng, 12))

    texts = [
        f"{make_filler()} write Zorvath of Quillby at z@mail.example {make_filler()}"
        for _ in range(9)
    ]
    texts += [
        "ZORVATH left.",
        *[f"{make_filler()} write {make_filler()}" for _ in range(190)],
    ]
    return make_documents_df(
        spark, texts + [f"{make_filler()} copied@mail.example {make_filler()}"] * 20
    )


def test_risk_is_mutual_information_over_information_content(linked_corpus):
    risks = dict(personal_data.find_disclosing_terms(linked_corpus).collect())
    assert risks == pytest.approx(
        {"quillby": 1, "zorvath": math.log(220 * 9 / (9 * 10)) / math.log(220 / 9)}
    )
    max_risk_terms_df = personal_data.find_disclosing_terms(
        linked_corpus, personal_data.DisclosureConfig(alpha=1)
    )
    assert [row.term for row in max_risk_terms_df.collect()] == ["quillby"]


def test_disclosing_terms_are_generalised_or_redacted_in_all_documents(
    linked_corpus, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    generalisations = {"quillby": "Zorvath", "zorvath": "somewhere"}
    rows = index_by_id(
        personal_data.sanitise(
            linked_corpus, personal_data.DisclosureConfig(broader=generalisations)
        )
    )
    assert " write somewhere of somewhere at [EMAIL] " in rows[0].text
    rows = index_by_id(personal_data.sanitise(linked_corpus))
    assert (rows[9].text, rows[9].spans) == ("[REMOVED] left.", [("term", 0, 7)])
    assert not any(rows[doc_id].spans for doc_id in range(10, 200))
    assert [span.kind for span in rows[200].spans] == ["term"] * 12 + ["email"] + [
        "term"
    ] * 12


@pytest.mark.parametrize("openings", [["write"], ["write", "ask"], ["write"] * 4])
def test_redacts_name_cooccurring_with_rare_email(spark, openings):
    texts = [f"{opening} Zorvath at z@mail.example" for opening in openings] + [
        "write and ask"
    ] * 50
    rows = index_by_id(personal_data.sanitise(make_documents_df(spark, texts)))
    expected = [f"{opening} [REMOVED] at [EMAIL]" for opening in openings] + [
        "write and ask"
    ] * 50
    assert [rows[doc_id].text for doc_id in range(len(texts))] == expected


def test_low_support_term_is_redacted_only_in_documents_containing_the_entity(spark):
    texts = ["ask Zorvath at z@mail.example", "Zorvath left", *["ask who left"] * 50]
    rows = index_by_id(
        personal_data.sanitise(
            make_documents_df(spark, texts), personal_data.DisclosureConfig(alpha=1.5)
        )
    )
    assert [rows[doc_id].text for doc_id in range(len(texts))] == [
        "ask [REMOVED] at [EMAIL]",
        *texts[1:],
    ]


def test_redacts_name_regardless_of_distance_from_address(spark):
    body = "some plain words " * 20
    texts = [f"Dear Zorvath, {body}z@mail.example 192.0.2.1", *[body + "dear"] * 50]
    texts += [f"Quillby {body * (i % 2)}q@mail.example" for i in range(10)]
    rows = index_by_id(personal_data.sanitise(make_documents_df(spark, texts)))
    assert rows[0].text == f"Dear [REMOVED], {body}[EMAIL] [IP]"
    assert not any(rows[doc_id].spans for doc_id in range(1, 51))
    assert all(rows[doc_id].spans[0] == ("term", 0, 7) for doc_id in range(51, 61))
