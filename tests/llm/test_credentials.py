"""Test secret detection against reference regexes, and guess costs against exhaustive segmentation.

All passwords, keys and tokens here are made up for the tests.
"""

import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st

from hazemill.llm import credentials, guesses, jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, make_documents_df, read_texts

REFERENCE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_secret_spans_job_matches_reference_regexes(spark, medium):
    rows = index_by_id(jobs.secret_spans(spark, medium))
    for doc_id, text in read_texts(medium).items():
        spans = find_reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert rows[doc_id][:6] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_scan_handles_adjacent_overlapping_and_partial_matches(spark):
    rng = random.Random(1)
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "X7" * 4,
        "0f" * 9,
        "abc",
        "😀",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=25)) for _ in range(400)],
    ]
    rows = index_by_id(credentials.scan_secrets(make_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in rows[doc_id].secrets if span.kind != "credential"
        ] == find_reference_spans(text), text


def test_redacts_hard_to_guess_values(spark):
    expected_redactions = {
        "The password is x7#Qm!v2Lp.": "The password is [SECRET].",
        "postgres://app:k9Zt4wQx1b@db.example/main": "postgres://app:[SECRET]@db.example/main",
        "run --password 'Vq8$zK3@mW' now": "run --password '[SECRET]' now",
        "password = Zk3mQ9vLx2!rest": "password = [SECRET]",
        "password = changeme": "password = [SECRET]",
        f"😀 token: {'ab12' * 10} end": "😀 token: [SECRET] end",
    }
    unchanged_texts = [
        "The password is required.",
        "pwd: qwerty123",
        "The key: photosynthesis",
        "pass: xxxxxxxxxxxx",
        None,
    ]
    texts = [*expected_redactions, *unchanged_texts, "plants need photosynthesis"]
    rows = index_by_id(credentials.redact_secrets(make_documents_df(spark, texts)))
    assert [rows[doc_id].text for doc_id in range(len(texts))] == [
        expected_redactions.get(text, text) for text in texts
    ]


def test_rare_word_guess_cost_uses_full_corpus_rank(spark, like_a_cluster):
    values = [
        "photosynthesis",
        "Chlorophyll",
        "sisehtnysotohp",
        "chl0r0phyll",
        "x7#" * 83 + "photosynthesis",
    ]
    texts = [
        *[f"the key: {value}" for value in values],
        "the summer plants need chlorophyll for photosynthesis",
    ]
    docs_df = make_documents_df(spark, texts)
    full_corpus_model = guesses.GuessModel(credentials.build_corpus_dictionary(docs_df))
    rows = index_by_id(
        credentials.scan_secrets(docs_df, min_cost=0, dictionary_words=1)
    )
    costs = [rows[doc_id].secrets[0].log10_guesses for doc_id in range(len(values))]
    assert costs == pytest.approx(
        [full_corpus_model.cheapest(value)[0] for value in values]
    )
    assert max(costs[:4]) < credentials.MIN_GUESS_COST


def test_dictionary_excludes_frequently_leaked_password(spark):
    docs_df = make_documents_df(spark, ["the password is vkqzjxwmpt"] * 5 + ["the end"])
    assert credentials.build_corpus_dictionary(docs_df) == ["the", "end"]


def test_dictionary_size_limit_does_not_split_frequency_ties(spark):
    docs_df = make_documents_df(spark, ["the old mill", "the new mill", "the end"])
    assert [credentials.build_corpus_dictionary(docs_df, size) for size in (0, 4)] == [
        [],
        ["the", "mill"],
    ]


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("nogard", ["word"]),
        ("17.03.1987", ["date"]),
        ("zxcvfdsa", ["keyboard_walk"]),
        ("lmnopqrs", ["sequence"]),
        ("x9!x9!x9!x9!", ["brute_force", "repeat"]),
        ("Harbour1999k#Zq", ["word", "date", "brute_force"]),
    ],
)
def test_detects_password_patterns(value, patterns):
    assert guesses.GuessModel(["harbour"]).cheapest(value)[1] == patterns


@limits(deadline=None)
@given(
    st.lists(
        st.sampled_from(["key", "1999", "asd", "aa", "Z", "7", "cde"]), max_size=3
    ).map("".join)
)
def test_finds_minimum_cost_segmentation(value):
    model = guesses.GuessModel()

    def enumerate_costs(start):
        if start == len(value):
            return [0.0]
        brute_force_segments = [
            (end, (end - start) * guesses.BRUTE_FORCE_COST)
            for end in range(start + 1, len(value) + 1)
        ]
        segments = brute_force_segments + [
            match[:2] for match in model.matches(value, start)
        ]
        return [
            cost + bool(start) * guesses.SEGMENT_COST + suffix_cost
            for end, cost in segments
            for suffix_cost in enumerate_costs(end)
        ]

    assert model.cheapest(value)[0] == pytest.approx(min(enumerate_costs(0)))


def test_scores_long_values_without_truncation():
    assert guesses.GuessModel().cheapest("ab" * 10_000)[0] < 8
    assert guesses.GuessModel().cheapest("ab" * 10_000 + "x7#Qm!v2Lp")[0] > 15
