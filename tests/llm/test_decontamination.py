"""Test benchmark overlap detection against a brute-force n-gram search."""

import gc
import hashlib
import random
import re
import weakref
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hazemill.llm import decontamination, jobs
from hazemill.llm.suffix_array import build_suffix_array
from hazemill.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    make_random_words,
    read_texts,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_reference_overlap(texts, items):
    """Return the word count, matched word count and sorted matching item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(str(item_id))
    results = {}
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        results[doc_id] = len(words), len(matched_positions), sorted(matched_item_ids)
    return results


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, {"item_id": "bigint", "text": "string"})


@given(st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 2, 3]), max_size=80))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 0]
    suffix_array = build_suffix_array(np.array(tokens)).tolist()
    suffixes = [tokens[start : tokens.index(0, start)] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    assert sorted(suffix_array) == [
        position for position, token in enumerate(tokens) if token
    ]


def test_benchmark_overlap_job_matches_brute_force_search(spark, medium):
    rows = index_by_id(jobs.benchmark_overlap(spark, medium))
    expected = find_reference_overlap(
        read_texts(medium), read_texts(medium, "benchmark").items()
    )
    for doc_id, (n_words, n_hit, item_ids) in expected.items():
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert rows[doc_id][:6] == (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )
    assert any(row.contaminated for row in rows.values())


@pytest.mark.parametrize("block_bytes", [300, decontamination.BLOCK_BYTES])
def test_handles_repetitive_short_and_edge_case_items(spark, block_bytes):
    rng = random.Random(4)

    def make_random_text(length):
        return " ".join(rng.choices(["a", "A,", "b_", "é"], [4, 4, 4, 1], k=length))

    items = [
        *[(item_id, make_random_text(rng.randint(6, 40))) for item_id in range(14)],
        (3, "a " * 40),
        (20, "Two-WORDS"),
    ]
    items += [(21, None), (22, "..."), (23, "two words")]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *[make_random_text(rng.randint(0, 90)) for _ in range(60)],
            ]
        )
    )
    docs_df = make_documents_df(spark, texts)
    overlap_df = decontamination.benchmark_overlap(
        docs_df, make_benchmark_df(spark, items), block_bytes=block_bytes
    )
    expected = find_reference_overlap(texts, items)
    assert {
        doc_id: row[1:4] for doc_id, row in index_by_id(overlap_df).items()
    } == expected
    clean_df = decontamination.drop_contaminated(
        docs_df, make_benchmark_df(spark, items), block_bytes=block_bytes
    )
    assert index_by_id(clean_df) == {
        doc_id: (doc_id, texts[doc_id])
        for doc_id, (_, n_hit, _) in expected.items()
        if not n_hit
    }


def test_drop_contaminated_scans_once_for_single_block_with_many_shards(
    spark, medium, like_a_cluster, monkeypatch, capsys
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 100_000)
    docs_df, benchmark_df = (
        jobs.read_table(spark, medium, name) for name in ("documents", "benchmark")
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    clean_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan"),
        plan.count("EvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    expected = find_reference_overlap(
        read_texts(medium), read_texts(medium, "benchmark").items()
    )
    assert index_by_id(clean_df).keys() == {
        doc_id for doc_id, (_, n_hit, _) in expected.items() if not n_hit
    }


def test_large_benchmark_is_never_fully_held_in_memory(spark, monkeypatch):
    original_blocks = decontamination._blocks
    live_blocks = weakref.WeakSet()
    live_counts = []

    def track_blocks(*args):
        for block in original_blocks(*args):
            live_blocks.add(block)
            gc.collect()
            live_counts.append(len(live_blocks))
            yield block

    monkeypatch.setattr(decontamination, "_blocks", track_blocks)
    words = make_random_words(random.Random(5), 6)
    docs_df = make_documents_df(spark, [" ".join(words)])
    benchmark_df = make_benchmark_df(spark, enumerate(words))
    overlap_df = decontamination.benchmark_overlap(docs_df, benchmark_df, block_bytes=1)
    assert len(live_counts) == 6 and max(live_counts) <= 3
    assert len({path.rpartition("/")[0] for path in overlap_df.inputFiles()}) == 5
    assert overlap_df.first().n_hit == 6


def test_locates_longest_match_and_drops_contaminated_document(spark):
    item_words = make_random_words(random.Random(1), 40)
    filler_words = make_random_words(random.Random(2), 7)
    docs_df = make_documents_df(
        spark,
        map(
            " ".join,
            [
                filler_words + item_words[5:30] + filler_words,
                item_words[:9],
                item_words[9:18],
                filler_words,
            ],
        ),
    )
    benchmark_df = make_benchmark_df(spark, [(8, " ".join(item_words))])
    row = index_by_id(decontamination.benchmark_overlap(docs_df, benchmark_df))[0]
    assert (row.longest_match, row.matches) == (25, [(7, 32, "8", 5)])
    assert sorted(
        index_by_id(decontamination.drop_contaminated(docs_df, benchmark_df))
    ) == [1, 2, 3]


def test_handles_empty_benchmark_and_null_item_ids(spark):
    docs_df = make_documents_df(spark, ["some text"])
    assert decontamination.benchmark_overlap(
        docs_df, make_benchmark_df(spark, [])
    ).first()[1:5] == (2, 0, [], False)
    assert decontamination.benchmark_overlap(
        docs_df, make_benchmark_df(spark, [(None, "text")])
    ).first()[1:5] == (2, 1, [], True)
