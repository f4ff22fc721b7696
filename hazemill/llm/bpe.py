"""Byte-pair encoding (BPE) and decoding of documents. Neither requires a shuffle.

Each task pre-tokenizes its texts into pieces, streams the distinct pieces through the merge transducer
in lockstep, and gathers each text's tokens with Arrow.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazemill.llm.batches import counts_to_offsets, map_batches, to_utf8_buffer
from hazemill.llm.pieces import CHAR_TO_BYTE, PreTokenizer
from hazemill.llm.tables import select_id_and_text
from hazemill.llm.transducer import MergeTransducer, IncrementalTextDecoder

# Cap the vocabulary size, since it is shipped to every executor.
MAX_VOCABULARY_BYTES = 100 << 20
SLICE_BYTES = 2 << 20
TOKENS_PER_STEP = 1 << 14

# This byte never occurs in valid UTF-8, so it distinguishes an added token from a piece with the same text.
_ADDED_TOKEN_MARKER = b"\xff"


class Vocabulary:
    """A byte-level BPE vocabulary, loaded from a JSON file in the Hugging Face tokenizers format."""

    def __init__(self, path: str | Path):
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(f"{path} is not a plain BPE vocabulary")
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(f"{path} has added tokens that are not matched literally")

        token_to_id = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._added_ids = {token["content"]: token["id"] for token in added_tokens}
        self._added = regex.compile(
            r"(\L<names>)" if added_tokens else "(?!)",
            names=self._added_ids,
            ignore_unused=True,
        )
        id_to_token = {
            token_id: token
            for token, token_id in (token_to_id | self._added_ids).items()
        }
        tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]

        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in merge_pairs
        ]
        self.transducer = MergeTransducer(merges, len(tokens))
        self._splitter = PreTokenizer(config, Tokenizer.from_file(str(path)))
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._inner_ids = np.array([token_to_id[char] for char in alphabet], np.int32)
        self._last_ids = np.array(
            [token_to_id[char + self._word_end] for char in alphabet], np.int32
        )

        self._has_decoder = config["decoder"] is not None
        self._spellings = pa.array(
            [token and f" {token}".encode() for token in tokens], pa.large_binary()
        )
        self._contents = pa.array(
            [token and self._content(token) for token in tokens], pa.large_binary()
        )

    def _content(self, token: str) -> bytes:
        if token in self._added_ids:
            return token.encode()
        chars = token.removesuffix(self._word_end)
        return bytes(map(CHAR_TO_BYTE.__getitem__, chars)) + b" " * (chars != token)

    def _pieces(self, text: str) -> Iterator[list[str | bytes]]:
        for segment in self._added.splititer(text):
            if segment in self._added_ids:
                yield [_ADDED_TOKEN_MARKER + segment.encode()]
            else:
                yield from self._splitter.pieces(segment)

    def _tokens_by_piece(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffer(pieces)
        starts, ends = offsets[:-1], offsets[1:].copy()
        symbols = self._inner_ids[data]
        symbols[ends - 1] = self._last_ids[data[ends - 1]]
        for i in np.flatnonzero(data[starts] == _ADDED_TOKEN_MARKER[0]):
            symbols[starts[i]], ends[i] = (
                self._added_ids[pieces[i].as_py()[1:].decode()],
                starts[i] + 1,
            )
        piece_idx, token_ids = np.hstack(
            [np.empty((2, 0), np.int64), *self.transducer.steps(symbols, starts, ends)]
        )
        ordered_ids = token_ids[np.argsort(piece_idx, kind="stable")].astype(np.int32)
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(piece_idx)), ordered_ids
        )

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Encode each text to token ids. Added tokens in the text are recognized, but no special tokens are inserted."""
        chunks = [pa.array([], pa.binary())]
        piece_counts = []
        for text in texts:
            text_chunks = [
                pa.array(pieces, pa.binary()) for pieces in self._pieces(text)
            ]
            chunks += text_chunks
            piece_counts.append(sum(map(len, text_chunks)))
        pieces = pa.concat_arrays(chunks).dictionary_encode()
        ids_by_piece = self._tokens_by_piece(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(counts_to_offsets(piece_counts)),
            ids_by_piece.values,
        )

    def decode(self, ids: np.ndarray, readable: bool = False) -> Iterator[str]:
        """Decode `ids`, yielding the text in chunks. Unknown ids are skipped.

        If the vocabulary declares no decoder, the output is the raw token strings joined by spaces.
        Set `readable` to decode them to text instead.
        """
        use_raw_tokens = not (readable or self._has_decoder)
        lookup_table = self._spellings if use_raw_tokens else self._contents
        decoder = IncrementalTextDecoder()
        leading_space = int(use_raw_tokens)
        for start in range(0, len(ids), TOKENS_PER_STEP):
            chunk = ids[start : start + TOKENS_PER_STEP]
            data, _ = to_utf8_buffer(
                lookup_table.take(chunk[(chunk >= 0) & (chunk < len(lookup_table))])
            )
            if len(data):
                yield decoder.feed(data[leading_space:].tobytes())
                leading_space = 0
        yield decoder.finish()


def _decode_batch(
    ids: pa.ListArray, vocabulary: Vocabulary, readable: bool
) -> list[str]:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    return [
        "".join(vocabulary.decode(flat_ids[start:end], readable))
        for start, end in pairwise([0, *ends])
    ]


def encode(docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """Tokenize each row into `doc_id` and token `ids`. Set `decoded` to add the round-tripped text as a `decoded` column.

    Null or empty text yields no tokens. Rows are processed independently, so null and duplicate doc ids pass through.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        columns = {
            "doc_id": batch["doc_id"],
            "ids": vocabulary.encode(batch["text"].to_pylist()),
        }
        if decoded:
            columns["decoded"] = _decode_batch(
                columns["ids"], vocabulary, readable=False
            )
        return columns

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return map_batches(select_id_and_text(docs), encode_batch, schema, SLICE_BYTES)


def decode(
    tokens_df: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Decode each row's `ids` with `Vocabulary.decode`, returning `doc_id` and `text`. Null ids decode to empty text."""

    def decode_rows(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "text": _decode_batch(batch["ids"], vocabulary, readable),
        }

    typed_df = tokens_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return map_batches(typed_df, decode_rows, "doc_id long, text string")
