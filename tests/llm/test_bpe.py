"""Test byte-pair encoding against the tokenizers library, and the transducer against whole-input merging."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazemill.llm import bpe, jobs
from hazemill.llm.transducer import MergeTransducer, IncrementalTextDecoder
from hazemill.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, make_documents_df, read_texts

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's 12 o'clock, ISN'T it?  \n\n ΟΔΟΣ Straße 漢字かな  x\u0085y  z ́ \x1c﻿",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext| >  <|endoftext|>  </w>",
    "".join(random.Random(1).choices("etaoinshr", k=6000)),
    "".join(
        map(
            chr,
            random.Random(2).choices(
                [*range(0xD800), *range(0x1F000, 0x1FB00), *[32] * 9000], k=3000
            ),
        )
    ),
    "".join(
        map(
            chr,
            random.Random(3).choices(
                [*range(0x530), *range(0x2000, 0x2070), *[32] * 300], k=30_000
            ),
        )
    ),
    "!" * 5001 + "ha" * 2900,
    "Some  words.\n\n" * 12_000,
]


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def run_transducer_steps(transducer, symbols):
    steps = transducer.steps(np.array(symbols), np.array([0]), np.array([len(symbols)]))
    return (tokens.tolist() for _, tokens in steps)


def apply_merges_sequentially(merges, tokens):
    for left, right, merged in merges:
        result = []
        for token in tokens:
            if result[-1:] == [left] and token == right:
                result[-1] = merged
            else:
                result.append(token)
        tokens = result
    return tokens


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    reference_tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))
    rows = index_by_id(
        bpe.encode(
            make_documents_df(spark, TEXTS),
            bpe.Vocabulary(get_vocabulary_path(name)),
            decoded=True,
        )
    )
    for doc_id, text in enumerate(TEXTS):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[doc_id].ids == ids
        assert rows[doc_id].decoded == reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )


def test_bpe_tokens_job_hashes_every_document(spark, small):
    reference_tokenizer = Tokenizer.from_file(
        str(get_vocabulary_path(jobs.TOKENIZER_FILE))
    )
    rows = index_by_id(jobs.bpe_tokens(spark, small))
    for doc_id, text in read_texts(small).items():
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert rows[doc_id] == (
            doc_id,
            len(ids),
            *[hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs],
        )


def test_byte_level_round_trip(spark):
    vocabulary = bpe.Vocabulary(get_vocabulary_path("byte_bpe_50k.json"))
    texts = [*TEXTS, "😀漢" * bpe.TOKENS_PER_STEP]
    rows = index_by_id(
        bpe.decode(bpe.encode(make_documents_df(spark, texts), vocabulary), vocabulary)
    )
    assert [rows[doc_id].text for doc_id in range(len(texts))] == [
        text or "" for text in texts
    ]


def test_decoding_random_ids_matches_reference_tokenizer():
    path = get_vocabulary_path("byte_bpe_50k.json")
    ids = np.random.default_rng(3).integers(0, 300, 4000)
    assert "".join(bpe.Vocabulary(path).decode(ids)) == Tokenizer.from_file(
        str(path)
    ).decode(ids.tolist())


def test_readable_decoding_skips_null_and_unknown_ids(spark):
    vocabulary = jobs.load_vocabulary()
    rows = [
        (0, [-5, None, *vocabulary.encode(["Grüße, World"])[0].as_py(), 10**6]),
        (1, None),
        (2, []),
    ]
    tokens_df = create_local_df(
        spark, rows, {"doc_id": "bigint", "ids": "array<bigint>"}
    )
    assert dict(bpe.decode(tokens_df, vocabulary, readable=True).collect()) == {
        0: "grüße , world ",
        1: "",
        2: "",
    }


@limits(max_examples=300, deadline=None)
@given(st.integers(0, 10**9))
def test_lookahead_is_sufficient_for_any_merge_list(seed):
    rng, pair_to_id = random.Random(seed), {}
    for _ in range(rng.randint(0, 14)):
        pair_to_id.setdefault(
            (rng.randrange(len(pair_to_id) + 2), rng.randrange(len(pair_to_id) + 2)),
            len(pair_to_id) + 2,
        )
    merges = [(*pair, token) for pair, token in pair_to_id.items()]
    symbols = rng.choices([0, 1], k=400)
    min_window_transducer = MergeTransducer(merges, n_ids=16, lookaheads=1)
    assert sum(
        run_transducer_steps(min_window_transducer, symbols), []
    ) == apply_merges_sequentially(merges, symbols)


def test_merge_chain_requires_full_length_lookahead():
    transducer = MergeTransducer(
        [(left, left + 1, 100 + left) for left in reversed(range(20))], n_ids=120
    )
    assert transducer.lookahead == 20
    assert (
        next(run_transducer_steps(transducer, range(20)))[0]
        != next(run_transducer_steps(transducer, range(21)))[0]
    )


def test_emits_tokens_incrementally_for_unbounded_input():
    transducer = MergeTransducer([(0, 0, 1), (1, 1, 2)], n_ids=3)
    unbounded_input = np.broadcast_to(0, 10**15)
    _, tokens = next(
        transducer.steps(
            unbounded_input, np.array([0]), np.array([len(unbounded_input)])
        )
    )
    assert tokens.tolist() == [2] * ((transducer.window - transducer.lookahead) // 4)


def test_rejects_out_of_order_merge_list():
    with pytest.raises(ValueError, match="lookahead"):
        MergeTransducer([(2, 0, 3), (0, 1, 2)], n_ids=4)


@given(
    st.lists(
        st.binary(max_size=4) | st.just("😀".encode()[:2]) | st.just("😀".encode()[2:])
    )
)
def test_incremental_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = IncrementalTextDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")
