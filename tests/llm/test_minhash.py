"""Tests for MinHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from hazemill.llm import jobs, minhash
from hazemill.llm.components import connected_components
from hazemill.operators import skew
from hazemill.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    replace_words,
    make_random_words,
    read_texts,
)


def find_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def compare_all_pairs(texts, shingle_size, threshold_percent):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    component_ids = find_reference_components(texts, edges)
    return {
        doc_id: (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    }


def make_near_duplicate_corpus():
    """Build a corpus with shuffled ids: near-threshold clusters, a long revision chain and a shared passage."""
    rng = random.Random(5)
    revision, passage = make_random_words(rng, 120), make_random_words(rng, 60)
    texts = [passage + make_random_words(rng, rng.randint(3, 20)) for _ in range(60)]
    texts += [revision := replace_words(rng, revision, 2) for _ in range(40)]
    for _ in range(5):
        base_words = make_random_words(rng, 100)
        texts += [replace_words(rng, base_words, rng.randint(0, 4)) for _ in range(25)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "ünï çode",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_job_matches_all_pairs_reference(spark, small):
    assert index_by_id(jobs.near_duplicates(spark, small)) == compare_all_pairs(
        read_texts(small), 3, 85
    )


def test_groups_match_reference_with_tiling_and_broadcast_disabled(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 1000)
    monkeypatch.setattr(minhash, "SEATS_PER_PART", 3)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    texts = make_near_duplicate_corpus()
    groups_df = minhash.near_duplicate_groups(
        make_documents_df(spark, texts), minhash.SimilarityConfig(3, 85)
    )
    assert index_by_id(groups_df.drop("n_rows")) == compare_all_pairs(texts, 3, 85)


def test_texts_sharing_only_a_passage_are_not_tiled_together(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 1000)
    rng = random.Random(8)
    candidate_counts = []
    check_signatures = minhash._check_signatures
    passage = make_random_words(rng, 100)

    def check_signatures_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return check_signatures(candidates_df, *args)

    monkeypatch.setattr(minhash, "_check_signatures", check_signatures_spy)
    docs = make_documents_df(
        spark, [" ".join(passage + make_random_words(rng, 30)) for _ in range(300)]
    )
    assert minhash.near_duplicate_groups(docs).filter("kept").count() == 300
    assert candidate_counts[1] < 300 < candidate_counts[0]


def test_similarity_threshold_is_inclusive(spark):
    words = make_random_words(random.Random(1), 208)
    texts = [
        " ".join(part)
        for part in (words[:104], words[:84], words[104:], words[104:187])
    ]
    deduplicated_df = minhash.drop_near_duplicates(make_documents_df(spark, texts))
    assert sorted(index_by_id(deduplicated_df)) == [0, 2, 3]


def test_signatures_estimate_jaccard_similarity(spark):
    words = make_random_words(random.Random(2), 904)
    rows = minhash.sketch(
        make_documents_df(spark, [" ".join(words[:604]), " ".join(words[300:])])
    ).collect()
    signature_a, signature_b = (np.frombuffer(row.signature, np.uint32) for row in rows)
    assert (signature_a == signature_b).mean() == pytest.approx(1 / 3, abs=0.12)


def test_config_rejects_too_few_hashes():
    with pytest.raises(ValueError, match="enough hashes"):
        minhash.SimilarityConfig(percent=50, hashes=4)


def test_connected_components_handles_chains_hubs_and_self_loops(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(700, 800)],
        (5000, 5000),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] * 2
    expected = find_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_local_df(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    assert dict(components_df.collect()) == {
        node: component for node, component in expected.items() if node != component
    }
