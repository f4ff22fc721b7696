"""Tests for passage deduplication against a reference index of every 50-word window."""

import random
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hazemill.llm import jobs, passages
from hazemill.operators import skew
from hazemill.session import SHUFFLE_CLEANUP_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    replace_words,
    make_random_words,
    read_texts,
)


def assert_complete_and_sound(texts, rows):
    """Assert that all verbatim repeats are removed, each removal is similar to its source, and other text is kept."""
    words_by_id = {
        doc_id: (text or "").encode().lower().split()
        for doc_id, text in sorted(texts.items())
    }

    def get_shingles(doc_id, start, end):
        return {tuple(words_by_id[doc_id][i : i + 5]) for i in range(start, end - 4)}

    assert rows.keys() == texts.keys()
    first_doc_by_hash = {}
    for doc_id, words in words_by_id.items():
        removed_positions = {
            i
            for passage in rows[doc_id].passages
            for i in range(passage.start, passage.end)
        }
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                assert removed_positions >= set(range(start, start + 50)), (
                    doc_id,
                    start,
                )
        for start, end, source_id, source_start, source_end, _ in rows[doc_id].passages:
            target = get_shingles(doc_id, start, end)
            source = get_shingles(source_id, source_start, source_end)
            assert (
                source_id < doc_id
                and end - start >= 50
                and 5 * len(target & source) >= 4 * len(target | source)
            )
        assert rows[doc_id].n_removed_words == len(removed_positions)
        assert rows[doc_id].text.encode().lower().split() == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert removed_positions or rows[doc_id].text == (texts[doc_id] or "")


@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 6))
def test_each_long_subsequence_maps_to_one_window_with_its_minimum(values, width):
    hashes = np.array(values, np.uint64) << np.uint64(32)
    windows = passages.compact_windows(
        hashes, np.array([0]), np.array([len(values)]), width
    ).T
    for start in range(len(values)):
        for end in range(start + width, len(values) + 1):
            minima = [
                values[centre]
                for left, centre, right in windows
                if left <= start <= centre < end <= right
            ]
            assert minima == [min(values[start:end])]


def test_job_removes_repeated_passages(spark, medium):
    rows = index_by_id(jobs.repeated_passages(spark, medium))
    assert_complete_and_sound(read_texts(medium), rows)
    assert 0 < sum(row.n_passages > 0 for row in rows.values()) < len(rows) / 2


def test_removes_frequent_fragmented_and_periodic_passages_with_broadcast_disabled(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(passages, "SLICE_BYTES", 5000)
    monkeypatch.setattr(passages, "EXCERPTS_PER_PART", 10)
    rng = random.Random(6)
    frequent = make_random_words(rng, 50)
    fragmented = make_random_words(rng, 70)
    period = make_random_words(rng, 7)
    # Every shingle of the fragmented passage first occurs in a fragment that is too short to be its source.
    texts = [
        fragmented[i : i + 12] + make_random_words(rng, 60) for i in range(0, 66, 2)
    ]
    for passage in (
        [frequent] * 60 + [fragmented] * 3 + [period * 30, period * 12, ["a"] * 80]
    ):
        texts.append(
            make_random_words(rng, rng.randint(0, 90))
            + passage
            + make_random_words(rng, rng.randint(0, 90))
        )
    texts = dict(enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS]))
    assert_complete_and_sound(
        texts,
        index_by_id(
            passages.remove_repeated_passages(
                make_documents_df(spark, texts).repartition(3)
            )
        ),
    )


def test_removes_near_duplicate_passages_and_keeps_short_quotes(spark):
    rng = random.Random(7)
    sources = [make_random_words(rng, 300) for _ in range(40)]
    near_duplicates = [
        [*source[50:95], "changed", *source[96:140], "added", *source[140:185]]
        for source in sources
    ]
    non_duplicates = [source[:35] for source in sources] + [
        replace_words(rng, source, 75) for source in sources
    ]
    padded = [
        make_random_words(rng, 40) + words + make_random_words(rng, 40)
        for words in near_duplicates + non_duplicates
    ]
    texts = dict(enumerate(map(" ".join, sources + padded)))
    rows = index_by_id(
        passages.remove_repeated_passages(make_documents_df(spark, texts))
    )
    assert_complete_and_sound(texts, rows)
    assert all(rows[doc_id].n_removed_words >= 130 for doc_id in range(40, 80))
    assert not any(rows[doc_id].passages for doc_id in [*range(40), *range(80, 160)])


def test_revision_chains_match_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_SHINGLES", 150)
    rng, versions = random.Random(8), []
    for _ in range(100):
        words = make_random_words(rng, 60)
        for i in rng.sample(range(5, 55, 6), 4):
            words = [*words[:i], *make_random_words(rng, 1), *words[i + 1 :]]
            versions.append(words)
    shingles = [{tuple(words[i : i + 5]) for i in range(56)} for words in versions]
    duplicate_ids = {
        doc_id
        for doc_id, target in enumerate(shingles)
        if any(
            5 * len(target & source) >= 4 * len(target | source)
            for source in shingles[:doc_id]
        )
    }
    texts = dict(
        enumerate(
            " ".join(make_random_words(rng, 30) + words + make_random_words(rng, 30))
            for words in versions
        )
    )
    rows = index_by_id(
        passages.remove_repeated_passages(make_documents_df(spark, texts))
    )
    assert_complete_and_sound(texts, rows)
    deduplicated_ids = {
        doc_id for doc_id, row in rows.items() if row.n_removed_words == 60
    }
    assert (
        len(deduplicated_ids) == len(duplicate_ids) == 300
        and deduplicated_ids == duplicate_ids
    )


def test_pruning_sources_in_a_tile_misses_no_duplicate_words():
    rng = np.random.default_rng(9)
    config = passages.RepetitionConfig()
    for vocabulary_size in (40, 300, 1 << 40):
        base_shingles, regions = rng.integers(vocabulary_size, size=160), []
        for doc_id in range(25):
            shingles = np.roll(base_shingles, rng.integers(20))
            for i in rng.integers(155, size=rng.integers(1, 7)):
                shingles[i : i + 5] = rng.integers(1 << 40, size=5)
            region = {
                "doc_id": doc_id,
                "start": 0,
                "text_hash": 0,
                "shingles": shingles,
            }
            regions += [region | {"wanted": None}, region | {"wanted": [True] * 164}]
        expected = {
            (target["doc_id"], position)
            for target in regions[::2]
            for source in regions[: 2 * target["doc_id"] : 2]
            for start, end, *_ in passages.similar_stretches(
                target["shingles"], source["shingles"], config
            )
            for position in range(start, end)
        }
        matches = passages._compare_tile(pa.array(regions), config)
        assert (
            expected
            and {
                (doc_id, position)
                for doc_id, _, match in matches
                for position in range(*match[:2])
            }
            == expected
        )


def test_tile_verifies_only_sources_that_yield_a_match(monkeypatch):
    rng, regions, results, similar_stretches = (
        np.random.default_rng(11),
        [],
        [],
        passages.similar_stretches,
    )
    base_shingles = rng.integers(1 << 40, size=300)
    for doc_id in range(60):
        shingles = base_shingles.copy()
        for i in rng.integers(295, size=8):
            shingles[i : i + 5] = rng.integers(1 << 40, size=5)
        region = {"doc_id": doc_id, "start": 0, "text_hash": 0, "shingles": shingles}
        regions += [region | {"wanted": None}, region | {"wanted": [True] * 304}]

    def similar_stretches_spy(*args):
        results.append(list(similar_stretches(*args)))
        return results[-1]

    monkeypatch.setattr(passages, "similar_stretches", similar_stretches_spy)
    matches = list(
        passages._compare_tile(pa.array(regions), passages.RepetitionConfig())
    )
    assert results and all(results)
    assert {
        (doc_id, position)
        for doc_id, _, match in matches
        for position in range(*match[:2])
    } == {
        (target["doc_id"], position)
        for source, target in combinations(regions[::2], 2)
        for start, end, *_ in similar_stretches(
            target["shingles"], source["shingles"], passages.RepetitionConfig()
        )
        for position in range(start, end)
    }


def test_passage_with_frequent_line_is_tiled_only_with_documents_sharing_its_rare_words(
    spark, monkeypatch
):
    monkeypatch.setattr(passages, "BLOCK_SHINGLES", 5000)
    rng = random.Random(12)
    # The words are synthetic test data.
    frequent_line = make_random_words(rng, 30)
    texts = [frequent_line + make_random_words(rng, 40) for _ in range(300)]
    texts += [texts[100], texts[100]]
    rows = [
        (doc_id, 0, 0, [0], 66, " ".join(words).encode(), [True] * 70)
        for doc_id, words in enumerate(texts)
    ]
    regions_df = spark.createDataFrame(
        rows, f"{passages._REGION_SCHEMA}, kept array<boolean>"
    )
    (tile,) = passages._build_tiles(regions_df, passages.RepetitionConfig()).collect()
    assert [(region.doc_id, region.offers) for region in tile.regions] == [
        (100, True),
        (300, False),
        (301, False),
    ]


def test_shuffle_cleanup_is_enabled_for_each_materialised_step(spark, monkeypatch):
    cleanup_settings, store = [], passages.store

    def store_spy(*args):
        cleanup_settings.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        return store(*args)

    monkeypatch.setattr(passages, "store", store_spy)
    texts = dict.fromkeys((1, 2), " ".join(make_random_words(random.Random(13), 60)))
    assert_complete_and_sound(
        texts,
        index_by_id(passages.remove_repeated_passages(make_documents_df(spark, texts))),
    )
    assert (
        set(cleanup_settings) == {"true"}
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    )


def test_intermediate_storage_is_smaller_than_input_for_small_near_duplicate_groups(
    spark, monkeypatch
):
    rng = random.Random(10)
    versions = []
    stored_dfs = []
    # The words are synthetic test data.
    vocabulary = make_random_words(rng, 2000)
    for _ in range(40):
        words = rng.choices(vocabulary, k=1000)
        for step in range(3):
            words = [
                rng.choice(vocabulary) if i % 60 == 20 * step else word
                for i, word in enumerate(words)
            ]
            versions.append(" ".join(words))
    texts = dict(enumerate(versions))
    store = passages.store
    monkeypatch.setattr(
        passages,
        "store",
        lambda *args: stored_dfs.append(store(*args)) or stored_dfs[-1],
    )
    rows = index_by_id(
        passages.remove_repeated_passages(make_documents_df(spark, texts))
    )
    assert_complete_and_sound(texts, rows)
    assert all(row.n_removed_words > 900 for doc_id, row in rows.items() if doc_id % 3)
    assert not any({"shingle", "shingles"} & set(df.columns) for df in stored_dfs)
    files = [Path(urlparse(uri).path) for df in stored_dfs for uri in df.inputFiles()]
    assert sum(path.stat().st_size for path in files) < sum(map(len, versions))


@given(
    st.lists(st.integers(0, 9), max_size=60), st.lists(st.integers(0, 9), max_size=60)
)
def test_similarity_counts_repeated_shingles_once(target, source):
    config = passages.RepetitionConfig(min_words=3, shingle_words=1, percent=50)
    matches = passages.similar_stretches(
        np.array(target, np.int64), np.array(source, np.int64), config
    )
    for start, end, source_start, source_end, similarity in matches:
        target_set = set(target[start:end])
        source_set = set(source[source_start:source_end])
        assert (
            similarity
            == len(target_set & source_set) / len(target_set | source_set)
            >= 0.5
        )
