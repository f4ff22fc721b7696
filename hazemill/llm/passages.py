"""Remove exact and near-duplicate passages across documents (based on Peng, Wang and Deng, 2023).

1. For each hash function, build the Cartesian tree of a text's shingles to get its compact windows: all
   subsequences of a node's subtree that contain the node have the same min-hash.
2. Match every window to the first occurrence of its min-hash in the corpus. A passage that appears in a
   million documents therefore produces a million matches rather than one per pair of documents.
3. Chain matched windows into candidate passages where those of enough hash functions overlap.
4. Verify each candidate against the shingles of both texts.
5. Look up a span by its exact fingerprint if all its min-hashes occurred earlier but no single source
   contains it. This guarantees that every exact duplicate is found.
6. Compare a span that has enough votes and still retains words against all other earlier documents with
   its min-hashes, because the first occurrence may be a fragment or an older version. This finds near
   duplicates with high probability, regardless of which documents precede their source.

Positions are zero-based word offsets, and ends are exclusive.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.llm.batches import (
    TokenizedTexts,
    counts_to_offsets,
    map_batches,
    counts_to_group_indices,
    mix64,
    find_true_runs,
    window_fingerprints,
)
from hazemill.llm.spans import (
    WORD_PATTERN,
    covered_length,
    running_max_end,
    let,
    extract_matches,
)
from hazemill.llm.tables import select_id_and_text, join_lookup, store, get_texts_by_id
from hazemill.session import short_lived_shuffles

SLICE_BYTES = 4 << 20

# For join sizing, this many excerpt characters count as one narrow row. Excerpts are joined in small partitions.
CHARS_PER_ENTRY, EXCERPTS_PER_PART = 64, 200

# Regions that share a frequent min-hash are compared in blocks of roughly this many shingles.
BLOCK_SHINGLES = 200_000

# Multiplying by an odd number permutes 32-bit positions, and its modular inverse restores them.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))

_NOT_FOUND = pa.scalar(-1, pa.int32())

_REGION_KEY = ("doc_id", "start", "text_hash")
_REGION_SCHEMA = "doc_id long, text_hash long, start int, buckets array<long>, size int, words binary"
_PASSAGE_SCHEMA = "struct<start: int, end: int, source_id: long, source_start: int, source_end: int, similarity: double>"


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for detecting duplicate passages.

    A duplicate has at least `min_words` words and `percent` Jaccard similarity to its source over word shingles.
    A passage becomes a candidate if at least `min_votes` of its `hashes` min-hashes occurred earlier.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 6
    min_votes: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words < self.min_words < 1 << 16
            and 0 < self.min_votes <= self.hashes
        ):
            raise ValueError(
                f"{self} needs shingles shorter than a passage, and no more votes than hashes"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def max_gap(self) -> int:
        """The maximum distance between consecutive shared shingles within a passage."""
        return 3 * self.shingle_words


def compact_windows(
    hashes: np.ndarray, lefts: np.ndarray, rights: np.ndarray, width: int
) -> np.ndarray:
    """Return the left end, position and right end of Cartesian tree nodes spanning at least `width`, as three rows.

    The trees for all the given ranges are built together, level by level. Ties between equal hashes are
    broken pseudo-randomly, which keeps the tree of a repetitive text shallow.
    """
    ranks = np.append(hashes >> np.uint64(32) << np.uint64(32), np.uint64(0))
    ranks |= np.arange(len(ranks), dtype=np.uint32) * _HASH_MULTIPLIER
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide_enough := rights - lefts >= width).any():
        lefts = lefts[is_wide_enough]
        rights = rights[is_wide_enough]
        minima = np.minimum.reduceat(
            ranks[: rights[-1] + 1], np.column_stack([lefts, rights]).ravel()
        )[::2]
        centres = (minima.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE).astype(np.int64)
        levels.append(np.array([lefts, centres, rights]))
        lefts = np.column_stack([lefts, centres + 1]).ravel()
        rights = np.column_stack([centres, rights]).ravel()
    return np.concatenate(levels, axis=1)


def _pack_window(
    left: np.ndarray, centre: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Pack each window into one integer that sorts by position, clipped to its minimum-length subsequences."""
    return (
        centre << 32
        | np.minimum(centre - left, width - 1) << 16
        | np.minimum(right - centre, width)
    )


def _unpack_window(place: np.ndarray) -> np.ndarray:
    centre = place >> 32
    return np.array(
        [centre - (place >> 16 & 0xFFFF), centre, centre + (place & 0xFFFF)]
    )


def _build_minhash_windows(docs: DataFrame, repetition: RepetitionConfig) -> DataFrame:
    """Return one row per window, with its min-hash (`key`), `doc_id` and packed position (`place`).

    If a key repeats within a slice of documents, `batch` identifies that slice and is negated for the
    key's first occurrence. Otherwise `batch` is 0.
    """

    def process_batch(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"])
        width = repetition.width
        shingles = window_fingerprints(words.fingerprints(), repetition.shingle_words)
        starts = words.bounds[:-1]
        ends = words.bounds[1:] - repetition.shingle_words + 1
        windows_per_seed = []
        for seed in mix64(np.arange(1, repetition.hashes + 1, dtype=np.uint64)):
            hashes = mix64(shingles ^ seed)
            windows = compact_windows(hashes, starts, ends, width)
            rows = np.searchsorted(words.bounds, windows[1], "right") - 1
            windows_per_seed.append(
                [
                    hashes[windows[1]].view(np.int64),
                    rows,
                    _pack_window(*(windows - starts[rows]), width),
                ]
            )
        keys, rows, packed_windows = np.concatenate(windows_per_seed, axis=1)
        ids = batch["doc_id"].to_numpy()
        order = np.lexsort([packed_windows, ids[rows]])
        _, first_indices, key_codes, counts = np.unique_all(keys[order])
        batch_ids = np.where(counts[key_codes] > 1, 1 + ids[0] % (1 << 30), 0)
        batch_ids[first_indices] *= -1
        return {
            "key": keys[order],
            "doc_id": ids[rows[order]],
            "place": packed_windows[order],
            "batch": batch_ids,
        }

    return map_batches(
        docs, process_batch, "key long, doc_id long, place long, batch int", SLICE_BYTES
    )


def _match_to_first_occurrence(windows: DataFrame) -> DataFrame:
    """Return every window but the first per key, with that first occurrence as `source_id` and `source_place`.

    Only one window per key and slice is ranked globally; the result is then propagated to the rest of its slice.
    This keeps the windows of a hot key from landing in a single task, and most windows are shuffled only once.
    """

    def first_occurrence_columns(
        group: Column, id_col: str, position_col: str
    ) -> dict[str, Column]:
        window_spec = (
            Window.partitionBy("key", group)
            .orderBy(id_col, position_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            "source_id": F.first(id_col).over(window_spec),
            "source_place": F.first(position_col).over(window_spec),
        }

    is_duplicate = (F.col("doc_id") != F.col("source_id")) | (
        F.col("place") != F.col("source_place")
    )
    with_sources = windows.withColumns(
        first_occurrence_columns(F.greatest("batch", F.lit(0)), "doc_id", "place")
    )
    repeated = with_sources.filter(is_duplicate | (F.col("batch") != 0))
    return repeated.withColumns(
        first_occurrence_columns(F.abs("batch"), "source_id", "source_place")
    ).filter(is_duplicate)


def _group_matches_by_document(matches: DataFrame) -> DataFrame:
    match_structs = matches.select(
        "doc_id", F.struct("place", "source_id", "source_place").alias("match")
    )
    return match_structs.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("match")).alias("matches")
    )


def _find_candidate_passages(
    doc_matches: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    """Count each document's overlapping matched windows as votes, and chain those with enough votes by source.

    Rows with a null source mark the spans in which every minimum-length passage has all the votes.
    """
    width = repetition.width
    shingle_overlap = repetition.shingle_words - 1

    def process_batch(batch: pa.RecordBatch) -> dict:
        place, source_id, source_place = (
            column.to_numpy() for column in batch["matches"].flatten().flatten()
        )
        # Offset each document into its own position range, so a single sweep line handles the whole batch.
        left, centre, right = _unpack_window(place) + (
            counts_to_group_indices(batch["matches"].value_lengths().to_numpy())[0]
            << 32
        )
        source_left, source_centre, source_right = _unpack_window(source_place)

        interval_starts = np.sort(left)
        interval_ends = np.sort(right - width + 1)
        points = np.unique(interval_starts)
        n_closed = np.searchsorted(interval_ends, points, "right")
        votes = np.searchsorted(interval_starts, points, "right") - n_closed
        candidate_points = points[votes >= repetition.min_votes]
        has_enough_votes = np.searchsorted(candidate_points, left) < np.searchsorted(
            candidate_points, right - width + 1
        )

        selected = np.flatnonzero(
            has_enough_votes & (source_id != batch["doc_id"].to_numpy()[centre >> 32])
        )
        selected = selected[np.lexsort([centre[selected], source_id[selected]])]
        gaps = np.abs(
            np.diff([centre[selected], source_centre[selected]], prepend=-3 * width)
        )
        chain_offsets = np.flatnonzero(
            (gaps > 2 * width).any(axis=0)
            | (source_id[selected] != np.roll(source_id[selected], 1))
        )

        has_all_votes = votes >= repetition.hashes
        span_starts = points[has_all_votes]
        span_ends = interval_ends[n_closed[has_all_votes]]
        span_offsets = np.flatnonzero(span_starts > np.append(-1, span_ends)[:-1])
        starts = np.append(
            np.minimum.reduceat(left[selected], chain_offsets),
            span_starts[span_offsets],
        )
        ends = np.append(
            np.maximum.reduceat(right[selected], chain_offsets),
            np.maximum.reduceat(span_ends, span_offsets) + width - 1,
        )

        def pad_with_nulls(values: np.ndarray) -> pa.Array:
            return pa.concat_arrays(
                [pa.array(values), pa.nulls(len(span_offsets), pa.int64())]
            )

        return {
            "doc_id": batch["doc_id"].take(starts >> 32),
            "start": starts & 0xFFFFFFFF,
            "end": (ends & 0xFFFFFFFF) + shingle_overlap,
            "source_id": pad_with_nulls(source_id[selected][chain_offsets]),
            "source_start": pad_with_nulls(
                np.minimum.reduceat(source_left[selected], chain_offsets)
            ),
            "source_end": pad_with_nulls(
                np.maximum.reduceat(source_right[selected], chain_offsets)
                + shingle_overlap
            ),
        }

    schema = "doc_id long, start int, end int, source_id long, source_start int, source_end int"
    return map_batches(doc_matches, process_batch, schema)


def _with_source_excerpts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the source's words as `excerpt`. Each source is tokenized once, and only the excerpts are joined back."""
    keys = ["source_id", "source_start", "source_end"]
    has_source = F.col("source_id").isNotNull()
    source_ranges = candidates.filter(has_source).select(
        F.col("source_id").alias("doc_id"), F.struct(*keys).alias("range")
    )
    ranges_by_doc = source_ranges.groupBy("doc_id").agg(
        F.collect_set("range").alias("ranges")
    )

    def extract_excerpts(words: Column) -> Column:
        def with_excerpt(span: Column) -> Column:
            excerpt = F.slice(
                words,
                span["source_start"] + 1,
                span["source_end"] - span["source_start"],
            )
            return span.withField("excerpt", F.array_join(excerpt, " "))

        return F.transform("ranges", with_excerpt)

    sources = ranges_by_doc.join(get_texts_by_id(docs, source_ranges), "doc_id")
    excerpts = store(
        sources.select(
            F.inline(
                let(extract_matches(F.col("text"), WORD_PATTERN), extract_excerpts)
            )
        ),
        "excerpts",
    )
    entries_per_row = 1 + F.length("excerpt") / CHARS_PER_ENTRY
    with_excerpts = join_lookup(
        candidates.filter(has_source),
        excerpts,
        keys,
        entries=entries_per_row,
        rows_per_part=EXCERPTS_PER_PART,
    )
    return with_excerpts.unionByName(
        candidates.filter(~has_source), allowMissingColumns=True
    )


def _find_first_positions(theirs: np.ndarray, ours: np.ndarray) -> np.ndarray:
    """Return the first index in `theirs` of each value in `ours`, or -1 if it is absent."""
    return (
        pc.index_in(pa.array(ours), pa.array(theirs)).fill_null(_NOT_FOUND).to_numpy()
    )


def _find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none.

    The distinct count of a span is the number of its entries that point before its start.
    """
    order = values.argsort()
    previous = np.full(len(values), -1)
    sorted_values = values[order]
    pair_starts = (sorted_values[1:] == sorted_values[:-1]).nonzero()[0]
    if len(pair_starts):
        ties = np.union1d(pair_starts, pair_starts + 1)
        order[ties] = order[ties][np.lexsort([order[ties], sorted_values[ties]])]
        previous[order[pair_starts + 1]] = order[pair_starts]
    return previous


def similar_stretches(
    ours: np.ndarray,
    theirs: np.ndarray,
    repetition: RepetitionConfig,
    wanted: np.ndarray | None = None,
) -> Iterator[tuple]:
    """Yield (start, end, source start, source end, similarity) for similar passages in two shingle sequences.

    `ours` is the query and `theirs` is the source. A span between shared shingles that falls below the
    similarity threshold is split at its widest gap. If the word mask `wanted` is given, spans that
    contain none of the selected query words are skipped.
    """
    source_positions = _find_first_positions(theirs, ours)
    shingle_overlap = repetition.shingle_words - 1
    shared = np.flatnonzero(source_positions >= 0)
    if not len(shared) or shared[-1] - shared[0] + 1 < repetition.width:
        return
    query_previous = _find_previous_occurrences(ours)
    source_previous = _find_previous_occurrences(theirs)
    source_positions = source_positions[shared]
    shared_previous = query_previous[shared]
    all_gaps = np.diff(shared)
    stack = [(0, len(shared))]
    while stack:
        first, stop = stack.pop()
        start = shared.item(first)
        end = shared.item(stop - 1) + 1
        if end - start < repetition.width or not (
            wanted is None or np.count_nonzero(wanted[start : end + shingle_overlap])
        ):
            continue
        gaps = all_gaps[first : stop - 1]
        match_positions = source_positions[first:stop]
        widest_gap = gaps.item(gaps.argmax())
        if widest_gap <= repetition.max_gap:
            source_start = match_positions.item(match_positions.argmin())
            source_end = match_positions.item(match_positions.argmax()) + 1
            n_common = np.count_nonzero(shared_previous[first:stop] < start)
            n_query_only = (
                np.count_nonzero(query_previous[start:end] < start) - n_common
            )
            n_union = n_query_only + np.count_nonzero(
                source_previous[source_start:source_end] < source_start
            )
            if 100 * n_common >= repetition.percent * n_union:
                yield start, end + shingle_overlap, source_start, source_end + shingle_overlap, n_common / n_union
                continue
        if widest_gap > 1:
            ties = (gaps == widest_gap).nonzero()[0]
            split_index = first + 1 + ties.item(np.abs(ties - len(gaps) // 2).argmin())
            stack += [(split_index, stop), (first, split_index)]


class _Fingerprints(NamedTuple):
    """Fingerprints of a text's `shingles` and minimum-length passages (`stretches`), indexed by start word."""

    shingles: np.ndarray
    stretches: np.ndarray


def _compute_text_fingerprints(
    texts: pa.Array, repetition: RepetitionConfig
) -> list[_Fingerprints]:
    words = TokenizedTexts(texts)
    fingerprints = words.fingerprints()
    bounds = words.bounds.tolist()

    def hash_ngrams(width: int) -> list[np.ndarray]:
        ngram_hashes = window_fingerprints(fingerprints, width)
        return [
            ngram_hashes[start : max(start, end - width + 1)]
            for start, end in pairwise(bounds)
        ]

    return list(
        map(
            _Fingerprints,
            hash_ngrams(repetition.shingle_words),
            hash_ngrams(repetition.min_words),
        )
    )


def _verify_document(
    text: _Fingerprints, candidates: list[tuple], repetition: RepetitionConfig
) -> tuple[list, np.ndarray]:
    """Return a document's verified passages, and the start and fingerprint of each unresolved span.

    A span is unresolved if it has all the votes but no exact match in any candidate source.
    """
    shingle_words = repetition.shingle_words
    min_words = repetition.min_words
    shingles, span_hashes = text
    is_covered, has_all_votes, has_exact_match = np.zeros(
        len(shingles) + shingle_words - 1, bool
    ), *np.zeros((2, len(span_hashes)), bool)
    passages = []
    for start, end, source_id, source_start, excerpt in sorted(
        candidates, key=lambda candidate: candidate[0] - candidate[1]
    ):
        if source_id is None:
            has_all_votes[start : end - min_words + 1] = True
            continue
        positions = _find_first_positions(
            excerpt.stretches, span_hashes[start : end - min_words + 1]
        )
        has_exact_match[start : end - min_words + 1] |= positions >= 0
        all_exact = (positions >= 0).all()
        near_matches = (
            ()
            if all_exact
            else similar_stretches(
                shingles[start : end - shingle_words + 1], excerpt.shingles, repetition
            )
        )
        exact_matches = (
            (
                first,
                stop + min_words - 1,
                positions[first:stop].min(),
                positions[first:stop].max() + min_words,
                1.0,
            )
            for first, stop in find_true_runs(positions >= 0)
        )
        for first, stop, excerpt_start, excerpt_end, similarity in (
            *near_matches,
            *exact_matches,
        ):
            if not is_covered[start + first : start + stop].all():
                is_covered[start + first : start + stop] = True
                source_range = source_start + excerpt_start, source_start + excerpt_end
                passages.append(
                    (start + first, start + stop, source_id, *source_range, similarity)
                )
    unresolved = np.flatnonzero(has_all_votes & ~has_exact_match)
    return passages, np.array([unresolved, span_hashes[unresolved].view(np.int64)])


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    fields = ("start", "end", "source_id", "source_start")

    def process_batch(batch: pa.RecordBatch) -> dict:
        flattened = batch["candidates"].flatten()
        offsets = batch["candidates"].offsets.to_numpy()
        texts, excerpts = (
            _compute_text_fingerprints(column, repetition)
            for column in (batch["text"], flattened.field("excerpt"))
        )
        rows = list(
            zip(*[flattened.field(name).to_pylist() for name in fields], excerpts)
        )
        results = [
            _verify_document(text, rows[first:stop], repetition)
            for text, (first, stop) in zip(texts, pairwise(offsets - offsets[0]))
        ]
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "passages": [passages for passages, _ in results],
            "start": [unresolved[0] for _, unresolved in results],
            "fingerprint": [unresolved[1] for _, unresolved in results],
        }

    candidates_agg = F.sort_array(F.collect_list(F.struct(*fields, "excerpt"))).alias(
        "candidates"
    )
    by_document = (
        _with_source_excerpts(candidates, docs)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(candidates_agg)
    )
    with_texts = by_document.join(
        get_texts_by_id(docs, candidates), "doc_id"
    ).withColumn("text_hash", F.xxhash64("text"))
    schema = f"doc_id long, text_hash long, passages array<{_PASSAGE_SCHEMA}>, start array<int>, fingerprint array<long>"
    return map_batches(with_texts, process_batch, schema)


def _find_exact_repeats(verified: DataFrame, min_words: int) -> DataFrame:
    """Match unresolved spans to earlier documents by fingerprint, and merge consecutive matches into passages."""
    spans = verified.select(
        "doc_id", "text_hash", F.inline(F.arrays_zip("start", "fingerprint"))
    )
    first_occurrences = spans.groupBy("fingerprint").agg(
        F.min(F.struct("doc_id", "start")).alias("first"),
        F.max("doc_id").alias("last_id"),
    )
    first_occurrences = store(
        first_occurrences.filter(F.col("first.doc_id") < F.col("last_id")),
        "first_stretches",
    )
    duplicates = join_lookup(spans, first_occurrences, ["fingerprint"]).filter(
        F.col("doc_id") > F.col("first.doc_id")
    )
    run_id = F.col("start") - F.row_number().over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    runs = duplicates.withColumns({"run": run_id, "source_id": F.col("first.doc_id")})
    passage_range, source_range = (
        (F.min(start_col), F.max(start_col) + min_words)
        for start_col in ("start", "first.start")
    )
    passage = (
        F.struct(*passage_range, "source_id", *source_range, F.lit(1.0))
        .cast(_PASSAGE_SCHEMA)
        .alias("passage")
    )
    return (
        runs.groupBy("doc_id", "text_hash", "source_id", "run")
        .agg(passage)
        .drop("source_id", "run")
    )


def _build_retained_word_mask(passages: list[dict] | None, length: int) -> np.ndarray:
    is_retained = np.ones(length, bool)
    for passage in passages or ():
        is_retained[passage["start"] : passage["end"]] = False
    return is_retained


def _to_numpy_arrays(column: pa.Array) -> list[np.ndarray]:
    values = column.flatten().to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    return [values[start:end] for start, end in pairwise(offsets - offsets[0])]


def _find_unresolved_keys(
    doc_matches: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    """Return the min-hashes of spans that have enough votes and still retain words, each keyed by its first window."""
    width = repetition.width
    min_words = repetition.min_words

    def process_batch(batch: pa.RecordBatch) -> dict:
        place, source_id, source_place = (
            column.to_numpy() for column in batch["matches"].flatten().flatten()
        )
        counts = batch["matches"].value_lengths().to_numpy()
        is_unresolved = source_id != np.repeat(batch["doc_id"].to_numpy(), counts)
        for (first, stop), passages in zip(
            pairwise(counts_to_offsets(counts)), batch["passages"].to_pylist()
        ):
            if is_unresolved[first:stop].any():
                left, _, right = _unpack_window(place[first:stop])
                interval_ends = right - width + 1
                vote_deltas = np.bincount(
                    left, minlength=interval_ends.max() + 1
                ) - np.bincount(interval_ends)
                retained_cumsum = counts_to_offsets(
                    _build_retained_word_mask(
                        passages, len(vote_deltas) + min_words - 1
                    )
                )
                unresolved_cumsum = counts_to_offsets(
                    (np.cumsum(vote_deltas) >= repetition.min_votes)
                    & (retained_cumsum[min_words:] > retained_cumsum[:-min_words])
                )
                is_unresolved[first:stop] &= (
                    unresolved_cumsum[interval_ends] > unresolved_cumsum[left]
                )
        return {
            "source_id": source_id[is_unresolved],
            "source_place": source_place[is_unresolved],
        }

    return map_batches(
        doc_matches, process_batch, "source_id long, source_place long"
    ).distinct()


def _compute_region_shingles(
    region_texts: pa.Array, repetition: RepetitionConfig
) -> pa.ListArray:
    """Compute each region's shingles. Only the words are stored and shuffled, because fingerprints do not compress."""
    words = TokenizedTexts(region_texts)
    shingles = window_fingerprints(words.fingerprints(), repetition.shingle_words).view(
        np.int64
    )
    counts = np.diff(words.bounds) - repetition.shingle_words + 1
    region_indices, positions = counts_to_group_indices(counts)
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32),
        shingles[words.bounds[region_indices] + positions],
    )


def _extract_regions(
    doc_matches: DataFrame,
    keys: DataFrame,
    docs: DataFrame,
    repetition: RepetitionConfig,
) -> DataFrame:
    """Extract the document regions around every window whose min-hash is in `keys`.

    Each region has a `start`, a `size` in shingles, its `words` and a mask of retained words (`kept`).
    Its `buckets` are the ids of the first documents with those min-hashes, so regions that share a
    min-hash share a bucket.
    """
    shingle_overlap = repetition.shingle_words - 1
    radius = -(-100 * repetition.width // max(repetition.percent, 1))
    column_names = ("doc_id", "text_hash", "start", "buckets", "size", "words", "kept")

    def process_batch(batch: pa.RecordBatch) -> dict:
        regions = []
        for row, text in zip(
            batch.drop_columns("text").to_pylist(),
            batch["text"].cast(pa.binary()).to_pylist(),
        ):
            words = text.lower().split()
            is_retained = _build_retained_word_mask(row["passages"], len(words))
            centres, buckets = np.array(
                [
                    (window["place"] >> 32, window["source_id"])
                    for window in row["windows"]
                ]
            ).T
            breaks = np.flatnonzero(np.diff(centres) > 2 * radius) + 1
            for first, stop in pairwise([0, *breaks, len(centres)]):
                start = max(centres[first] - radius, 0)
                end = min(centres[stop - 1] + radius, len(words) - shingle_overlap)
                if start < end:
                    word_slice = slice(start, end + shingle_overlap)
                    contents = (
                        np.unique(buckets[first:stop]),
                        end - start,
                        b" ".join(words[word_slice]),
                        is_retained[word_slice],
                    )
                    regions.append((row["doc_id"], row["text_hash"], start, *contents))
        return {
            name: [region[index] for region in regions]
            for index, name in enumerate(column_names)
        }

    duplicate_windows = join_lookup(
        doc_matches.select("doc_id", F.inline("matches")),
        keys,
        ["source_id", "source_place"],
        "left_semi",
    )
    windows = duplicate_windows.select("doc_id", "place", "source_id").union(
        keys.select("source_id", "source_place", "source_id")
    )
    windows = windows.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("place", "source_id"))).alias("windows")
    )
    windows = store(
        windows.join(doc_matches.select("doc_id", "passages"), "doc_id", "left"),
        "held_windows",
    )
    with_texts = windows.join(get_texts_by_id(docs, windows), "doc_id").withColumn(
        "text_hash", F.xxhash64("text")
    )
    return map_batches(
        with_texts, process_batch, f"{_REGION_SCHEMA}, kept array<boolean>"
    )


def _compute_max_passage_ends(
    is_new: np.ndarray,
    shared: np.ndarray,
    sources: np.ndarray,
    ranks: np.ndarray,
    repetition: RepetitionConfig,
) -> np.ndarray:
    """Return the maximum end of a passage starting at each `shared` position, or that position if none is possible.

    Positions ascend within each of `sources`, and `ranks` numbers a source's distinct shingles in order.
    A passage starts and ends with shingles shared with one source and has no gap over `max_gap`. The shared
    shingles must make up `percent` of the union, which includes at least the query's unshared shingles and the
    source's shingles between the two ranks. `is_new` marks the first occurrence of a shingle in its region.
    """
    percent = repetition.percent
    scores = counts_to_offsets(100 + percent * is_new[shared])
    penalties = percent * counts_to_offsets(is_new)
    # Offset each run's scores far enough below the previous run's that no passage can cross the boundary.
    breaks = (np.diff(shared, prepend=0) > repetition.max_gap) | (
        np.diff(sources, prepend=0) != 0
    )
    run_offsets = np.cumsum(breaks) * 400 * (len(is_new) + ranks.max(initial=0))
    start_scores = scores[:-1] - penalties[shared] - percent * ranks - run_offsets
    end_scores = (
        scores[1:] - penalties[shared + 1] - percent * (ranks + 1) - run_offsets
    )
    last_positions = shared[::-1][
        np.searchsorted(np.maximum.accumulate(end_scores[::-1]), start_scores)
    ]
    return np.where(
        last_positions - shared + 1 >= repetition.width,
        last_positions + repetition.shingle_words,
        shared,
    )


def _build_removable_word_mask(
    is_new: np.ndarray,
    is_shared: np.ndarray,
    sizes: np.ndarray,
    repetition: RepetitionConfig,
) -> np.ndarray:
    """Mark the words of concatenated regions that a passage could cover if its source had only the shared shingles."""
    shingle_overlap = repetition.shingle_words - 1
    shared = np.flatnonzero(is_shared)
    region_indices = np.repeat(np.arange(len(sizes)), sizes)[shared]
    ends = np.zeros(len(is_new) + shingle_overlap * len(sizes), np.int64)
    shifts = shingle_overlap * region_indices
    ends[shared + shifts] = (
        _compute_max_passage_ends(
            is_new, shared, region_indices, np.arange(len(shared)), repetition
        )
        + shifts
    )
    return np.maximum.accumulate(ends) > np.arange(len(ends))


def _select_probe_buckets(
    is_new: np.ndarray,
    buckets: np.ndarray,
    counts: np.ndarray,
    wanted: np.ndarray,
    repetition: RepetitionConfig,
) -> list[int]:
    """Select a subset of the shingles' `buckets` that covers every source of a passage with `wanted` words.

    `counts` holds each shingle's frequency, or 0 if no earlier text contains it. Rare shingles are removed until
    the rest cannot form such a passage, so a frequent line is probed only where it could be enough to match.
    """
    shared = np.flatnonzero(counts)
    wanted_cumsum = counts_to_offsets(wanted)
    probes = []
    while True:
        ends = _compute_max_passage_ends(
            is_new, shared, np.zeros_like(shared), np.arange(len(shared)), repetition
        )
        ends = np.maximum.accumulate(
            np.where(wanted_cumsum[ends] > wanted_cumsum[shared], ends, 0)
        )
        shared = shared[shared + repetition.shingle_words <= ends]
        if not len(shared):
            return probes
        unique_buckets, bucket_codes = np.unique_inverse(buckets[shared])
        probes.append(
            unique_buckets.item(np.bincount(bucket_codes, 1 / counts[shared]).argmax())
        )
        shared = shared[buckets[shared] != probes[-1]]


def _build_index_keys(
    regions: pa.StructArray, repetition: RepetitionConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index keys (all shingles, then one fingerprint per whole region) and the `doc_id` of each key."""
    ids = regions.field("doc_id").to_numpy()
    sizes = regions.field("size").to_numpy()
    shingles, (region_indices, positions) = _compute_region_shingles(
        regions.field("words"), repetition
    ).flatten().to_numpy(), counts_to_group_indices(sizes)
    region_hashes = np.add.reduceat(
        mix64((shingles + positions).view(np.uint64)), counts_to_offsets(sizes)[:-1]
    )
    return np.append(shingles, region_hashes.view(np.int64)), np.append(
        ids[region_indices], ids
    )


def _pack_by_key(key_col: str, key_values: np.ndarray, **columns: np.ndarray) -> dict:
    """Group `columns` by `key_values` into one row per key, with the key in `key_col` and a list for each column."""
    order, (unique_keys, counts) = np.argsort(key_values, kind="stable"), np.unique(
        key_values, return_counts=True
    )
    offsets = pa.array(counts_to_offsets(counts), pa.int32())
    return {key_col: unique_keys} | {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }


def _collect_by_key(packed_rows: DataFrame, key_col: str) -> DataFrame:
    return (
        packed_rows.repartition(key_col)
        .groupBy(key_col)
        .agg(F.collect_list(F.struct("*")).alias("parcels"))
    )


def _contents(packed_rows: pa.StructArray) -> list[np.ndarray]:
    return [
        packed_rows.field(name).flatten().to_numpy()
        for name in ("keys", "firsts", "counts")
    ]


def _find_repeated_shingles(
    blocks: DataFrame, n_partitions: int, repetition: RepetitionConfig
) -> DataFrame:
    """Return each `block`'s globally repeated keys, with their first document ids and counts, packed in `parcels`.

    Keys come from `_build_index_keys` and are partitioned by value for counting. Each block pre-aggregates
    its keys across regions and shuffles them as arrays, which is smaller and faster than one row per key.
    """

    def count_block_keys(block: pa.RecordBatch) -> dict:
        keys, ids = _build_index_keys(block["regions"].flatten(), repetition)
        _, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        first_indices, counts = np.sort(first_indices), counts[first_indices.argsort()]
        packed_rows = _pack_by_key(
            "part",
            keys[first_indices] % n_partitions,
            keys=keys[first_indices],
            firsts=ids[first_indices],
            counts=counts,
        )
        return packed_rows | {
            "block": block["block"].to_numpy().repeat(len(packed_rows["part"]))
        }

    def merge_key_counts(partition: pa.RecordBatch) -> dict:
        packed_rows = partition["parcels"].flatten()
        block_ids = np.repeat(
            packed_rows.field("block").to_numpy(),
            packed_rows.field("keys").value_lengths().to_numpy(),
        )
        keys, first_ids, counts = _contents(packed_rows)
        key_codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        min_ids = np.full(len(keys), first_ids.max())
        np.minimum.at(min_ids, key_codes, first_ids)
        first_ids = min_ids[key_codes]
        counts = np.bincount(key_codes, counts).astype(np.int64)[key_codes]
        repeated = np.flatnonzero(counts > 1)
        repeated = repeated[np.lexsort([counts[repeated], first_ids[repeated]])]
        return _pack_by_key(
            "block",
            block_ids[repeated],
            keys=keys[repeated],
            firsts=first_ids[repeated],
            counts=counts[repeated],
        )

    schema = "block long, keys array<long>, firsts array<long>, counts array<long>"
    by_partition = _collect_by_key(
        map_batches(blocks, count_block_keys, f"part long, {schema}", max_bytes=0),
        "part",
    )
    return _collect_by_key(
        map_batches(by_partition, merge_key_counts, schema, max_bytes=0), "block"
    )


def _rebucket_regions(
    skewed_regions: DataFrame, n_blocks: int, repetition: RepetitionConfig
) -> DataFrame:
    """Assign regions new `buckets`, keyed by each shingle's first document and the magnitude of its frequency.

    `wanted` marks the retained words that all earlier regions combined could cover, and `probes` lists the
    buckets to search for them. This prunes, without a comparison, the many texts that share only a line or
    an already removed passage. Among identical regions, only the first is assigned to any bucket.
    """
    shingle_overlap = repetition.shingle_words - 1

    def process_block(block: pa.RecordBatch) -> dict:
        regions, (repeated_keys, *key_stats) = block["regions"].flatten(), _contents(
            block["parcels"].flatten()
        )
        (keys, ids), sizes = (
            _build_index_keys(regions, repetition),
            regions.field("size").to_numpy(),
        )
        key_indices = _find_first_positions(repeated_keys, keys)
        bounds = counts_to_offsets(sizes)
        first_ids, counts = (np.append(values, 0)[key_indices] for values in key_stats)
        buckets = (
            mix64(first_ids.view(np.uint64)).view(np.int64) ^ np.frexp(counts)[1] // 2
        )
        counts[first_ids >= ids] = 0
        is_shared, is_duplicate = np.split(counts > 0, bounds[-1:])
        is_new = _find_previous_occurrences(keys[: bounds[-1]]) < np.repeat(
            bounds[:-1], sizes
        )
        wanted = np.asarray(
            regions.field("kept").flatten()
        ) & _build_removable_word_mask(is_new, is_shared, sizes, repetition)
        result = {"buckets": [], "probes": [], "wanted": []}
        for region_index, (first, stop) in enumerate(pairwise(bounds.tolist())):
            span = slice(first, stop)
            word_mask = wanted[
                first
                + shingle_overlap * region_index : stop
                + shingle_overlap * (region_index + 1)
            ]
            probes = (
                _select_probe_buckets(
                    is_new[span], buckets[span], counts[span], word_mask, repetition
                )
                if word_mask.any()
                else []
            )
            result["buckets"].append(
                []
                if is_duplicate[region_index]
                else np.unique(buckets[span][key_indices[span] >= 0])
            )
            result["probes"].append(probes)
            result["wanted"].append(word_mask if probes else None)
        return {
            name: regions.field(name) for name in (*_REGION_KEY, "size", "words")
        } | result

    regions_agg = F.sort_array(
        F.collect_list(F.struct(*_REGION_KEY, "size", "words", "kept"))
    ).alias("regions")
    with_blocks = skewed_regions.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_blocks))
    )
    blocks = with_blocks.repartition("block").groupBy("block").agg(regions_agg)
    indexed = blocks.join(
        _find_repeated_shingles(blocks, n_blocks, repetition), "block", "left"
    )
    return map_batches(
        indexed,
        process_block,
        f"{_REGION_SCHEMA}, probes array<long>, wanted array<boolean>",
        max_bytes=0,
    )


def _group_regions_by_tile(regions: DataFrame, *tile: str) -> DataFrame:
    """Collect the `regions` of each tile. Those with `offers` set are sources, and those with `wanted` words are queries."""
    regions_agg = F.sort_array(
        F.collect_list(F.struct(*_REGION_KEY, "offers", "words", "wanted"))
    ).alias("regions")
    return regions.repartition(*tile).groupBy(*tile).agg(regions_agg).select("regions")


def _build_skewed_bucket_tiles(regions: DataFrame) -> DataFrame:
    """Build tiles of one query block and one source block, pairing each region with all regions in its `probes`."""
    queries = regions.select(
        F.explode("probes").alias("bucket"), *_REGION_KEY, "size", "words", "wanted"
    )
    probed_buckets = store(queries.select("bucket").distinct(), "asked_buckets")
    all_sources = regions.select(
        F.explode("buckets").alias("bucket"), *_REGION_KEY, "size", "words"
    )
    sources = join_lookup(all_sources, probed_buckets, ["bucket"], "left_semi")
    members = queries.unionByName(sources, allowMissingColumns=True)
    is_query = F.col("wanted").isNotNull()

    def count_blocks(side_filter: Column) -> Column:
        return F.ceil(F.sum(F.when(side_filter, F.col("size"))) / BLOCK_SHINGLES)

    def assign_blocks(count_col: str, side_filter: Column) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("doc_id", "start"), F.col(count_col)))
        return F.explode(
            F.when(side_filter, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    layouts = members.groupBy("bucket").agg(
        count_blocks(is_query).alias("rows"), count_blocks(~is_query).alias("columns")
    )
    tiled = join_lookup(members, store(layouts, "passage_layouts"), ["bucket"])
    tiled = tiled.withColumn("row", assign_blocks("rows", is_query)).withColumn(
        "column", assign_blocks("columns", ~is_query)
    )
    return _group_regions_by_tile(
        tiled.withColumn("offers", ~is_query), "bucket", "row", "column"
    )


def _build_tiles(regions: DataFrame, repetition: RepetitionConfig) -> DataFrame:
    """Group `regions` into tiles, pairing each with every region in its buckets that could cover its retained words.

    A bucket that fits in one block becomes a single tile, so its regions are shuffled once. Only regions in
    skewed buckets are indexed by shingle, and rebucketed by their rare shingles before blocks are paired.
    """
    exploded = regions.withColumn("bucket", F.explode("buckets")).drop("buckets")
    bucket_sizes = exploded.groupBy("bucket").agg(F.sum("size").alias("size"))
    skewed_buckets = store(
        bucket_sizes.filter(F.col("size") > BLOCK_SHINGLES).select("bucket"),
        "crowded_buckets",
    )
    role_columns = {
        "offers": F.lit(True),
        "wanted": F.when(F.array_contains("kept", True), F.col("kept")),
    }
    tiles = _group_regions_by_tile(
        join_lookup(exploded, skewed_buckets, ["bucket"], "left_anti").withColumns(
            role_columns
        ),
        "bucket",
    )
    if skewed_buckets.isEmpty():
        return tiles
    members = join_lookup(
        exploded.select("bucket", "doc_id", "start", "size"),
        skewed_buckets,
        ["bucket"],
        "left_semi",
    )
    members = store(members.drop("bucket").distinct(), "crowded_regions")
    n_blocks = members.agg(F.ceil(F.sum("size") / BLOCK_SHINGLES)).first()[0]
    skewed_regions = join_lookup(regions, members, ["doc_id", "start"], "left_semi")
    return _build_skewed_bucket_tiles(
        store(
            _rebucket_regions(skewed_regions, n_blocks, repetition), "regrouped_regions"
        )
    ).union(tiles)


def _iter_tile_members(
    tiles: pa.ListArray, repetition: RepetitionConfig
) -> Iterator[pa.StructArray]:
    """Iterate over each tile's queries and deduplicated sources, with their `shingles`. `wanted` is null for sources."""
    regions = tiles.flatten()
    counts = tiles.value_lengths().to_numpy()
    ids = regions.field("doc_id").to_numpy()
    tile = counts_to_group_indices(counts)[0]
    bounds = counts_to_offsets(counts)
    is_query = np.asarray(regions.field("wanted").is_valid()) & (
        ids > ids[bounds[tile]]
    )
    all_sources = np.flatnonzero(
        np.asarray(regions.field("offers")) & (ids < ids[bounds[tile + 1] - 1])
    )
    dedup_keys = (
        tile * len(regions)
        + regions.field("words").dictionary_encode().indices.to_numpy()
    )
    sources = all_sources[np.unique(dedup_keys[all_sources], return_index=True)[1]]
    rows, query_flags = np.divmod(
        np.sort(np.append(2 * sources, 2 * np.flatnonzero(is_query) + 1)), 2
    )
    columns = {name: regions.field(name).take(rows) for name in _REGION_KEY}
    columns["shingles"] = _compute_region_shingles(
        regions.field("words"), repetition
    ).take(rows)
    columns["wanted"] = regions.field("wanted").take(
        pa.array(rows, mask=query_flags == 0)
    )
    members = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return (
        members[first:stop]
        for first, stop in pairwise(np.searchsorted(rows, bounds))
        if query_flags[first:stop].any()
    )


class _Postings(NamedTuple):
    """Inverted index from each shingle in a tile to the sources with a lower document id that contain it.

    `is_new` marks a shingle's first occurrence within its tile member. Its postings list is the `counts` entries
    starting at `lows` in `holders` (the source's member index) and `ranks` (the shingle's rank among that
    source's distinct shingles).
    """

    is_new: np.ndarray
    lows: np.ndarray
    counts: np.ndarray
    holders: np.ndarray
    ranks: np.ndarray


def _build_postings(
    shingles: pa.ListArray, ids: np.ndarray, is_query: np.ndarray
) -> _Postings:
    codes = shingles.flatten().dictionary_encode().indices.to_numpy()
    sizes = shingles.value_lengths().to_numpy()
    # Members are sorted by document id, so each shingle's earlier sources come first.
    packed = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    order = packed & 0xFFFFFFFF
    members = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_group_start = np.diff(packed >> 32, prepend=-1) != 0
    is_first_in_member, is_first_in_doc = (
        is_group_start | (np.diff(owner_ids, prepend=0) != 0)
        for owner_ids in (members, ids[members])
    )
    is_posting = is_first_in_member & ~is_query[members]
    posting_offsets = counts_to_offsets(is_posting)[:-1]
    is_new, (starts, ends) = np.empty(len(order), bool), np.empty(
        (2, len(order)), np.int64
    )
    is_new[order] = is_first_in_member
    starts[order], ends[order] = np.maximum.accumulate(
        posting_offsets * is_group_start
    ), np.maximum.accumulate(posting_offsets * is_first_in_doc)
    sources = members[is_posting]
    distinct_cumsum = counts_to_offsets(is_new)
    ranks = (
        distinct_cumsum[order[is_posting]]
        - distinct_cumsum[counts_to_offsets(sizes)][sources]
    )
    # Downcast the source indices, because NumPy sorts small integer types in linear time.
    return _Postings(
        is_new,
        starts,
        ends - starts,
        sources.astype(np.min_scalar_type(len(sizes))),
        ranks,
    )


def _find_candidate_ranges(
    is_new: np.ndarray,
    shared: np.ndarray,
    sources: np.ndarray,
    ranks: np.ndarray,
    wanted: np.ndarray,
    repetition: RepetitionConfig,
) -> np.ndarray:
    """Return the source, start and end, as three rows, of spans that contain all passages with `wanted` words.

    The spans of all sources are split together, level by level, at the same points as in `similar_stretches`,
    until the bound used by `_compute_max_passage_ends` allows a passage. Runs of consecutive shared shingles
    are never split, so each is treated as a single unit.
    """
    run_starts = np.flatnonzero(
        np.append(True, (shared[1:] != shared[:-1] + 1) | (sources[1:] != sources[:-1]))
    )
    run_stops = np.append(run_starts[1:], len(shared))
    sources = sources[run_starts]
    starts = shared[run_starts]
    ends = shared[run_stops - 1] + repetition.shingle_words
    rank_starts = np.minimum.reduceat(ranks, run_starts)
    rank_ends = np.maximum.reduceat(ranks, run_starts) + 1
    unshared_cumsum = (
        counts_to_offsets(is_new)[starts]
        - counts_to_offsets(np.add.reduceat(is_new[shared], run_starts))[:-1]
    )
    gaps = starts - shared[run_starts - 1]
    wanted_cumsum = counts_to_offsets(wanted)
    candidates = []
    runs = np.arange(len(run_starts))
    is_span_start = np.append(True, sources[1:] != sources[:-1]) | (
        gaps > repetition.max_gap
    )
    while len(runs):
        span_offsets = is_span_start.nonzero()[0]
        span_ids = is_span_start.cumsum() - 1
        first = runs[span_offsets]
        last = np.maximum.reduceat(runs, span_offsets)
        start = starts[first]
        end = ends[last]
        n_common = run_stops[last] - run_starts[first]
        source_sizes = np.maximum.reduceat(
            rank_ends[runs], span_offsets
        ) - np.minimum.reduceat(rank_starts[runs], span_offsets)
        is_similar = 100 * n_common >= repetition.percent * (
            unshared_cumsum[last] - unshared_cumsum[first] + source_sizes
        )
        is_eligible = (end - start >= repetition.min_words) & (
            wanted_cumsum[end] > wanted_cumsum[start]
        )
        candidates.append(
            np.array([sources[first], start, end])[:, is_eligible & is_similar]
        )
        centre_offsets = (
            run_starts[runs] - (run_starts[first] + (n_common + 1) // 2)[span_ids]
        )
        split_scores = np.where(
            is_span_start, 0, (gaps[runs] << 32) - np.abs(4 * centre_offsets + 1)
        )
        needs_split = (is_eligible & ~is_similar & (first < last))[span_ids]
        runs = runs[needs_split]
        is_span_start = (
            is_span_start
            | (
                split_scores
                == np.maximum.reduceat(split_scores, span_offsets)[span_ids]
            )
        )[needs_split]
    return np.concatenate(candidates, axis=1)


def _compare_tile(
    members: pa.StructArray, repetition: RepetitionConfig
) -> Iterator[tuple]:
    """Yield the `doc_id`, `text_hash` and `passage` of each duplicate found in a tile.

    Sources are tried in descending order of shared shingles, until none can cover any remaining words.
    """
    ids, starts, hashes = (
        members.field(name).to_numpy() for name in ("doc_id", "start", "text_hash")
    )
    is_query = np.asarray(members.field("wanted").is_valid())
    sizes = members.field("shingles").value_lengths().to_numpy()
    postings = _build_postings(members.field("shingles"), ids, is_query)
    is_query_shingle = np.repeat(is_query, sizes)
    is_removable = _build_removable_word_mask(
        postings.is_new[is_query_shingle],
        postings.counts[is_query_shingle] > 0,
        sizes[is_query],
        repetition,
    )
    is_removable &= np.asarray(members.field("wanted").flatten())
    if not is_removable.any():
        return
    shingles = _to_numpy_arrays(members.field("shingles"))
    bounds = counts_to_offsets(sizes)
    queries = np.flatnonzero(is_query)
    word_bounds = counts_to_offsets(sizes[is_query] + repetition.shingle_words - 1)
    for query_index in np.flatnonzero(
        np.logical_or.reduceat(is_removable, word_bounds[:-1])
    ):
        member = queries[query_index]
        wanted = is_removable[word_bounds[query_index] : word_bounds[query_index + 1]]
        query_shingles = shingles[member]
        query_slice = slice(bounds[member], bounds[member + 1])
        positions, offsets = counts_to_group_indices(postings.counts[query_slice])
        posting_indices = postings.lows[query_slice][positions] + offsets
        sources = postings.holders[posting_indices]
        shared_counts = np.bincount(sources)
        source_order = np.argsort(sources, kind="stable")
        shingle_matches = (
            positions[source_order],
            sources[source_order],
            postings.ranks[posting_indices[source_order]],
        )
        sources, positions, ends = _find_candidate_ranges(
            postings.is_new[query_slice], *shingle_matches, wanted, repetition
        )
        while len(sources):
            wanted_cumsum = counts_to_offsets(wanted)
            sources, positions, ends = np.array([sources, positions, ends])[
                :, wanted_cumsum[ends] > wanted_cumsum[positions]
            ]
            candidate_sources = np.flatnonzero(np.bincount(sources))
            is_unvisited = np.ones(len(members), bool)
            for source in candidate_sources[
                np.argsort(-shared_counts[candidate_sources], kind="stable")
            ]:
                is_unvisited[source] = False
                for start, end, *source_bounds, similarity in similar_stretches(
                    query_shingles, shingles[source], repetition, wanted
                ):
                    wanted[start:end] = False
                    passage_range = starts[member] + start, starts[member] + end
                    source_range = (starts[source] + bound for bound in source_bounds)
                    yield ids[member], hashes[member], (
                        *passage_range,
                        ids[source],
                        *source_range,
                        similarity,
                    )
                if np.count_nonzero(wanted) < wanted_cumsum[-1]:
                    break
            sources, positions, ends = np.array([sources, positions, ends])[
                :, is_unvisited[sources]
            ]


def _find_additional_repeats(
    doc_matches: DataFrame,
    known_passages: DataFrame,
    docs: DataFrame,
    repetition: RepetitionConfig,
) -> DataFrame:
    """Find duplicates beyond `known_passages`, from sources that are not the first occurrence of their min-hashes."""
    covered_spans = known_passages.groupBy("doc_id").agg(
        F.collect_list(F.struct("passage.start", "passage.end")).alias("passages")
    )
    covered_spans = store(covered_spans, "covered_stretches")
    doc_matches = join_lookup(
        doc_matches, covered_spans, ["doc_id"], "left", entries=F.size("passages")
    )
    keys = store(_find_unresolved_keys(doc_matches, repetition), "open_min_hashes")
    regions = store(
        _extract_regions(doc_matches, keys, docs, repetition), "passage_regions"
    )

    def process_batch(batch: pa.RecordBatch) -> dict:
        rows = [
            row
            for members in _iter_tile_members(batch["regions"], repetition)
            for row in _compare_tile(members, repetition)
        ]
        return {
            name: [row[index] for row in rows]
            for index, name in enumerate(("doc_id", "text_hash", "passage"))
        }

    duplicates = map_batches(
        _build_tiles(regions, repetition),
        process_batch,
        f"doc_id long, text_hash long, passage {_PASSAGE_SCHEMA}",
    )
    by_span = duplicates.groupBy("doc_id", "text_hash", "passage.start", "passage.end")
    return by_span.agg(F.min("passage").alias("passage")).select(
        *known_passages.columns
    )


def remove_repeated_passages(
    docs: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Remove passages that already appear, exactly or nearly, in a document with a lower id.

    Returns each row's `doc_id`, deduplicated `text`, `n_removed_words` and removed `passages`. Each passage has
    its `start` and `end`, the `source_id`, `source_start` and `source_end` of the earlier passage, and their
    `similarity`. Words are split on ASCII whitespace and compared with ASCII letters lowercased. Duplicates
    within a single document are kept.

    A null or empty text is returned as an empty string. A row with a null id is neither changed nor used as a
    source. Duplicate rows all produce the same output; if different texts share an id, only the one with the
    greatest hash is processed.
    """
    docs = select_id_and_text(docs)
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    with short_lived_shuffles(docs.sparkSession):
        doc_matches = store(
            _group_matches_by_document(
                _match_to_first_occurrence(
                    _build_minhash_windows(docs_with_id, repetition)
                )
            ),
            "matched_windows",
        )
        candidates = store(
            _find_candidate_passages(doc_matches, repetition), "candidate_passages"
        )
        verified = store(
            _verify_candidates(candidates, docs_with_id, repetition),
            "verified_passages",
        )
        duplicates = verified.select(
            "doc_id", "text_hash", F.explode("passages").alias("passage")
        )
        duplicates = store(
            duplicates.union(_find_exact_repeats(verified, repetition.min_words)),
            "first_passages",
        )
        duplicates = duplicates.union(
            _find_additional_repeats(doc_matches, duplicates, docs_with_id, repetition)
        ).groupBy("doc_id", "text_hash")
        duplicates = store(
            duplicates.agg(F.sort_array(F.collect_list("passage")).alias("passages")),
            "repeated_passages",
        )

    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    joined = join_lookup(
        hashed, duplicates, ["doc_id", "text_hash"], "left", entries=F.size("passages")
    )

    def join_retained_words(words: Column) -> Column:
        def get_text_before(passage: Column, previous_end: Column) -> Column:
            count = F.greatest(
                F.coalesce(passage["start"], F.size(words)) - previous_end, F.lit(0)
            )
            return F.array_join(F.slice(words, previous_end + 1, count), "")

        return F.array_join(
            F.zip_with("passages", running_max_end(F.col("passages")), get_text_before),
            "",
        )

    passages = F.coalesce("passages", F.array())
    deduplicated_text = let(
        extract_matches(F.col("text"), rf"\s*+{WORD_PATTERN}\s*+"), join_retained_words
    )
    return joined.select(
        "doc_id",
        F.when(F.isnull("passages"), F.col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        covered_length(passages).alias("n_removed_words"),
        passages.alias("passages"),
    )
