"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds suffix arrays over shards of its documents and binary-searches them for every suffix of every
benchmark item. The benchmark is sent to the executors in size-bounded blocks to avoid shuffling the corpus.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.llm.batches import (
    TokenizedTexts,
    apply_batch_predicate,
    map_batches,
    counts_to_group_indices,
)
from hazemill.llm.spans import covered_length
from hazemill.llm.suffix_array import build_suffix_array, iter_matching_ranges
from hazemill.llm.tables import (
    select_id_and_text,
    store,
    sanitise_text,
    drop_matching_rows,
)

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

# Every ASCII character that is not a letter or a digit.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_MATCHES_SCHEMA = (
    "array<struct<start: int, end: int, item_id: string, item_start: int>>"
)


class _BenchmarkBlock:
    """Benchmark items encoded as a single sequence of token ids, with each item terminated by 0."""

    def __init__(self, item_ids: list[str | None], texts: list[str], window: int):
        words = TokenizedTexts(pa.array(texts, pa.large_string()), SEPARATORS)
        encoded = words.spellings().dictionary_encode()
        lengths = np.diff(words.bounds)
        self.item_ids = pa.array(item_ids, pa.string())
        self.vocabulary = encoded.dictionary
        self.tokens = np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], 0)
        self.item_at, self.word_at = counts_to_group_indices(lengths + 1)
        self.window_at = np.minimum(lengths, window)[self.item_at]


def _blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield the benchmark items in one or more blocks, buffering only one block's texts at a time."""
    item_ids, texts, size_bytes = [], [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), sanitise_text()
    ).toLocalIterator():
        if size_bytes >= block_bytes:
            yield _BenchmarkBlock(item_ids, texts, window)
            item_ids, texts, size_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        size_bytes += len(text.encode()) + 1
    yield _BenchmarkBlock(item_ids, texts, window)


def _find_longest_matches(
    tokens: np.ndarray, block: _BenchmarkBlock
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the length and block offset of the longest match of at least one window at each token position.

    Also return every (position, item) pair where a window of that item occurs.
    """
    suffix_array = build_suffix_array(tokens)
    match_lengths = np.zeros(len(tokens), np.int64)
    block_offsets = np.zeros(len(tokens), np.int64)
    occurrences = [np.empty((0, 2), np.int64)]
    for length, suffixes, low, high in iter_matching_ranges(
        tokens, suffix_array, block.tokens
    ):
        eligible = np.flatnonzero(block.window_at[suffixes] <= length)
        eligible = eligible[np.unique(low[eligible], return_index=True)[1]]
        range_idx, range_offsets = counts_to_group_indices(
            high[eligible] - low[eligible]
        )
        positions = suffix_array[low[eligible][range_idx] + range_offsets]
        match_lengths[positions], block_offsets[positions] = (
            length,
            suffixes[eligible][range_idx],
        )

        ranges = np.column_stack([block.item_at[suffixes], low, high])[
            block.window_at[suffixes] == length
        ]
        if len(ranges):
            items, low, high = np.unique(ranges, axis=0).T
            range_idx, range_offsets = counts_to_group_indices(high - low)
            occurrences.append(
                np.column_stack(
                    [suffix_array[low[range_idx] + range_offsets], items[range_idx]]
                )
            )
    return match_lengths, block_offsets, np.concatenate(occurrences)


def _compute_shard_overlap(texts: pa.Array, block: _BenchmarkBlock) -> dict:
    words = TokenizedTexts(texts, SEPARATORS)
    # Out-of-vocabulary words cannot be part of a match, so they map to 0, the end-of-text sentinel.
    token_ids = (
        pc.index_in(words.spellings(), block.vocabulary).fill_null(-1).to_numpy() + 1
    )
    match_lengths, block_offsets, occurrences = _find_longest_matches(
        np.insert(token_ids, words.bounds[1:], 0), block
    )

    rows = np.arange(len(texts) + 1)
    row_offsets = words.bounds + rows
    occurrences[:, 0] = np.searchsorted(row_offsets, occurrences[:, 0], "right") - 1
    hit_rows, hit_items = np.unique(occurrences, axis=0).T

    starts = np.flatnonzero(match_lengths)
    starts = starts[
        np.diff(np.maximum.accumulate(starts + match_lengths[starts]), prepend=0) > 0
    ]
    match_rows = np.searchsorted(row_offsets, starts, "right") - 1
    doc_pos = starts - row_offsets[match_rows]
    block_pos = block_offsets[starts]
    matches = pa.StructArray.from_arrays(
        [
            doc_pos,
            doc_pos + match_lengths[starts],
            block.item_ids.take(block.item_at[block_pos]),
            block.word_at[block_pos],
        ],
        ["start", "end", "item_id", "item_start"],
    )
    return {
        "n_words": np.diff(words.bounds),
        "items": pa.ListArray.from_arrays(
            np.searchsorted(hit_rows, rows), block.item_ids.take(hit_items)
        ),
        "matches": pa.ListArray.from_arrays(np.searchsorted(match_rows, rows), matches),
    }


def _scan_for_overlap(docs: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    def scan_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            **_compute_shard_overlap(batch["text"], block),
        }

    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    schema = f"doc_id long, text_hash long, n_words long, items array<string>, matches {_MATCHES_SCHEMA}"
    return map_batches(texts, scan_batch, schema, SHARD_BYTES)


def _materialise_block_matches(
    docs: DataFrame, blocks: Iterator[_BenchmarkBlock]
) -> list[DataFrame]:
    """Materialise each block's matching documents before reading the next, so no query plan holds all the blocks."""
    return [
        store(
            _scan_for_overlap(docs, block).filter(F.size("matches") > 0),
            "benchmark_hits",
        )
        for block in blocks
    ]


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute each document's overlap with the benchmark items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An overlap
    is `window` consecutive words of an item, or the entire item if it is shorter. The result contains
    `n_words`, `n_hit` (the number of overlapping words), `items` (sorted matching item ids, as strings),
    a `contaminated` flag, `longest_match` (in words) and `matches` (full-length exact matches, with word
    offsets into the document and into one item that contains them).

    Null or empty texts have no words, in either input. Duplicate rows and duplicate item ids count
    once; `text_hash` distinguishes different texts with a null or shared id. An item with a null id
    counts towards `n_hit` but is omitted from `items`. An empty benchmark produces no matches, and
    empty `docs` produces an empty result.
    """
    blocks = _blocks(benchmark, window, block_bytes)
    first_block_overlap = _scan_for_overlap(docs, next(blocks))
    block_overlaps = reduce(
        DataFrame.union, _materialise_block_matches(docs, blocks), first_block_overlap
    )
    merged = block_overlaps.groupBy("doc_id", "text_hash", "n_words").agg(
        F.sort_array(
            F.array_compact(F.array_distinct(F.flatten(F.collect_set("items"))))
        ).alias("items"),
        F.sort_array(F.flatten(F.collect_set("matches"))).alias("matches"),
    )
    longest_match = F.array_max(
        F.transform("matches", lambda match: match["end"] - match["start"])
    )
    return merged.select(
        "doc_id",
        "n_words",
        covered_length(F.col("matches")).alias("n_hit"),
        "items",
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(longest_match, F.lit(0)).cast("long").alias("longest_match"),
        "matches",
        "text_hash",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` that overlap a benchmark item (see `benchmark_overlap`), preserving all columns.

    The first block is applied as a filter during the scan, which needs no shuffle however many rows are
    dropped. Rows matching later blocks are removed by a join. Null and empty texts are kept, and
    duplicate rows are either all kept or all dropped.
    """
    blocks = _blocks(benchmark, window, block_bytes)
    first_block = next(blocks)

    def is_clean(texts: pa.Array) -> pa.Array:
        return pc.equal(
            _compute_shard_overlap(texts, first_block)["matches"].value_lengths(), 0
        )

    if block_matches := _materialise_block_matches(docs, blocks):
        docs = drop_matching_rows(
            docs,
            reduce(DataFrame.union, block_matches),
            text_hash=F.xxhash64(sanitise_text()),
        )
    return docs.filter(apply_batch_predicate(sanitise_text(), is_clean, SHARD_BYTES))
