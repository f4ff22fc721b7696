"""Near-duplicate detection using MinHash LSH, two-stage candidate verification and connected components.

1. Compute a MinHash signature for each text using universal hash functions, and deduplicate identical shingle sets.
2. Bucket documents that match on an entire band. Compare each only with its bucket's representative (lowest ID),
   which connects a cluster of near-duplicates in linear time.
3. Split buckets that still span multiple components into bounded-size tiles, and compare the remaining
   pairs within tasks without materialising them. Buckets are never capped, so no candidates are lost.

Candidates are filtered by signature and then verified on their full shingle sets, so every edge is exact.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm.batches import (
    TokenizedTexts,
    counts_to_offsets,
    map_batches,
    counts_to_group_indices,
    mix64,
    window_fingerprints,
)
from hazemill.llm.components import connected_components
from hazemill.llm.tables import (
    select_id_and_text,
    join_lookup,
    store,
    get_texts_by_id,
    sanitise_text,
    drop_matching_rows,
)
from hazemill.operators.skew import HotKeys, salted_join

# Maximum probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
MISS_PROBABILITY = 1e-5

# Reject a pair by signature only if its estimated similarity is this many standard deviations below the threshold.
SIGNATURE_SLACK = 5

# Target shingles per block (a tile holds two blocks), and the minimum weight of a document, in shingles.
BLOCK_SHINGLES, MIN_DOCUMENT_WEIGHT = 100_000, 200
SEATS_PER_PART = 2_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 160

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self._missed(1) > MISS_PROBABILITY
        ):
            raise ValueError(
                f"{self} needs a positive shingle size, a percentage and enough hashes for it"
            )

    def _missed(self, rows: int) -> float:
        return (1 - (self.percent / 100) ** rows) ** (self.hashes // rows)

    @property
    def band_shape(self) -> tuple[int, int]:
        """The most selective (bands, rows per band) whose false-negative rate is within `MISS_PROBABILITY`."""
        rows = max(
            rows
            for rows in range(1, self.hashes + 1)
            if self._missed(rows) <= MISS_PROBABILITY
        )
        return self.hashes // rows, rows

    @property
    def min_agreement(self) -> int:
        """The minimum number of signature positions on which a candidate pair must match."""
        threshold = self.percent / 100
        return math.floor(
            self.hashes * threshold
            - SIGNATURE_SLACK * math.sqrt(self.hashes * threshold * (1 - threshold))
        )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle fingerprints. Texts under `shingle_size` words form one shingle."""
    words = TokenizedTexts(texts)
    fingerprints = words.fingerprints()
    shingles = window_fingerprints(fingerprints, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            shingle_sets.append(
                window_fingerprints(fingerprints[start:end], end - start)
            )
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            shingle_sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
    return shingle_sets


def _compute_signatures(shingle_sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """Compute MinHash signatures using multiply-add-shift hashing, which is strongly universal on 32-bit keys."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = counts_to_offsets(sizes)[:-1][sizes > 0]
    keys = np.concatenate(shingle_sets) >> np.uint64(32)
    min_hashes = np.zeros((hashes, len(starts)), np.uint64)
    hashed_keys = np.empty_like(keys)
    for row, (factor, addend) in zip(
        min_hashes, mix64(np.arange(1, 2 * hashes + 1, dtype=np.uint64)).reshape(-1, 2)
    ):
        np.add(np.multiply(keys, factor, out=hashed_keys), addend, out=hashed_keys)
        np.minimum.reduceat(hashed_keys, starts, out=row)
    signatures = np.zeros((len(shingle_sets), hashes), np.uint32)
    signatures[sizes > 0] = min_hashes.T >> np.uint64(32)
    return signatures


def sketch(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Compute each row's `n_shingles`, 128-bit shingle set `digest` and `signature` of 32-bit MinHash values."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "signature": [
                signature.tobytes()
                for signature in _compute_signatures(shingle_sets, similarity.hashes)
            ],
        }

    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    return map_batches(
        texts,
        sketch_batch,
        "doc_id long, text_hash long, n_shingles long, digest binary, signature binary",
    )


def _deduplicate_by_id(sketches: DataFrame) -> DataFrame:
    """Keep the row with the highest text hash for each non-null ID, recording the original row count as `n_rows`."""
    id_counts = sketches.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = id_counts.filter(F.col("count") > 1).select("doc_id")
    if duplicate_ids.isEmpty():
        return sketches.withColumn("n_rows", F.lit(1).cast("long"))
    duplicate_ids = store(duplicate_ids, "repeated_ids")
    unique_rows = join_lookup(
        sketches, duplicate_ids, ["doc_id"], "left_anti"
    ).withColumn("n_rows", F.lit(1))
    by_id = join_lookup(sketches, duplicate_ids, ["doc_id"], "left_semi").groupBy(
        "doc_id"
    )
    deduplicated = by_id.agg(
        F.max_by(F.struct("*"), "text_hash").alias("row"), F.count("*").alias("n_rows")
    )
    return store(
        unique_rows.unionByName(deduplicated.select("row.*", "n_rows")), "sketches"
    )


def _document_weight() -> Column:
    return F.least(
        F.greatest("n_shingles", F.lit(MIN_DOCUMENT_WEIGHT)), F.lit(BLOCK_SHINGLES)
    )


def _required_block_count(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_SHINGLES)


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_col))


def _get_bucket_members(
    distinct_sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of multi-document LSH buckets, with each bucket's `band`, `size` and lowest ID (`first`)."""
    bands, rows = similarity.band_shape
    bucket_keys = [
        F.xxhash64(F.lit(band), F.substring("signature", 4 * rows * band + 1, 4 * rows))
        for band in range(bands)
    ]
    banded = distinct_sketches.select(
        "doc_id",
        _document_weight().alias("weight"),
        F.posexplode(F.array(*bucket_keys)).alias("band", "bucket"),
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    return store(
        join_lookup(
            banded, store(buckets.filter(F.col("size") > 1), "buckets"), ["bucket"]
        ),
        "bucket_members",
    )


def _build_star_tiles(bucket_members: DataFrame) -> DataFrame:
    """Build tiles that each compare a bucket representative with a block of the other documents in its buckets."""
    candidates = (
        bucket_members.filter(F.col("doc_id") != F.col("first"))
        .select("first", "doc_id", "weight")
        .distinct()
    )
    candidates = store(candidates, "followers")
    block_counts = candidates.groupBy("first").agg(
        _required_block_count(F.sum("weight")).alias("blocks")
    )
    with_block_counts = join_lookup(
        candidates,
        store(block_counts.filter(F.col("blocks") > 1), "large_stars"),
        ["first"],
        "left",
    )
    pair_members = F.posexplode(F.array("first", "doc_id")).alias("side", "doc_id")
    tile_members = with_block_counts.select(
        F.xxhash64("first", _assign_block("blocks")).alias("tile"), pair_members
    ).distinct()
    return tile_members.select(
        "tile",
        F.lit(None).cast("int").alias("band"),
        "doc_id",
        F.col("doc_id").alias("component"),
        (F.col("side") == 0).alias("asks"),
        (F.col("side") == 1).alias("answers"),
    )


def _find_unresolved_buckets(labelled_members: DataFrame) -> DataFrame:
    """Return multi-component buckets with their highest-weight component (`main`) and block counts for it and the rest."""
    component_weights = labelled_members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        _required_block_count(F.max("weight")).alias("main_blocks"),
        _required_block_count(F.sum("weight") - F.max("weight")).alias("loose_blocks"),
    )
    return store(layouts.filter(F.col("loose_blocks") > 0), "open_buckets")


def _find_unmatchable_docs(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the IDs of documents with too many unshared shingles to match any other document in `texts`."""

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        rows, _ = counts_to_group_indices(sizes)
        return {
            "id": batch["doc_id"].take(rows),
            "n": sizes[rows],
            "shingle": np.concatenate(shingle_sets).view(np.int64),
        }

    by_shingle = map_batches(
        texts, explode_shingles, "id long, n long, shingle long"
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(
        F.min("id").alias("doc_id"),
        F.min("n").alias("n"),
        F.count("*").alias("holders"),
    )
    unshared_counts = (
        by_shingle.filter(F.col("holders") == 1).groupBy("doc_id", "n").count()
    )
    return unshared_counts.filter(
        100 * (F.col("n") - F.col("count")) < similarity.percent * F.col("n")
    ).select("doc_id")


def _build_remaining_tiles(
    bucket_members: DataFrame,
    components: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build tiles covering every candidate pair in a bucket that has not yet been compared or connected.

    Two optimisations avoid a quadratic tile count for typical large buckets. The highest-weight
    component gets its own blocks, which are never compared with each other. Documents that land in
    a large bucket only because of a shared passage are pruned first by counting their unshared shingles.
    """
    unchecked = bucket_members.filter(
        (F.col("size") > 2) & (F.col("doc_id") != F.col("first"))
    )
    labelled_members = _with_component(
        unchecked.select("bucket", "band", "doc_id", "weight"), components, "doc_id"
    )
    layouts = _find_unresolved_buckets(labelled_members)
    large_buckets = layouts.filter(F.col("loose_blocks") > 1).select("bucket")
    if not large_buckets.isEmpty():
        large_bucket_docs = join_lookup(
            unchecked.select("bucket", "doc_id"), large_buckets, ["bucket"], "left_semi"
        )
        unmatchable = large_bucket_docs.join(
            _find_unmatchable_docs(
                get_texts_by_id(docs, large_bucket_docs), similarity
            ),
            "doc_id",
            "left_semi",
        )
        labelled_members = join_lookup(
            labelled_members,
            store(unmatchable, "ruled_out"),
            ["bucket", "doc_id"],
            "left_anti",
        )
        layouts = _find_unresolved_buckets(labelled_members)
    with_layouts = join_lookup(labelled_members, layouts, ["bucket"])

    in_main = F.col("component") == F.col("main")
    non_main_blocks = F.col("loose_blocks")
    block_id = F.when(
        in_main, non_main_blocks + _assign_block("main_blocks")
    ).otherwise(_assign_block("loose_blocks"))
    paired_block_ids = F.sequence(
        F.lit(0),
        non_main_blocks + F.when(in_main, 0).otherwise(F.col("main_blocks")) - 1,
    )
    return with_layouts.select(
        "*", block_id.alias("own"), F.explode(paired_block_ids).alias("faced")
    ).select(
        F.xxhash64("bucket", F.least("own", "faced"), F.greatest("own", "faced")).alias(
            "tile"
        ),
        "band",
        "doc_id",
        "component",
        (F.col("own") <= F.col("faced")).alias("asks"),
        (F.col("own") >= F.col("faced")).alias("answers"),
    )


def _group_by_tile(seats: DataFrame, *columns: str) -> DataFrame:
    """Return one row per tile, collecting its members into a `seats` array sorted by document ID."""
    by_tile = seats.repartition("tile").groupBy("tile")
    return by_tile.agg(
        F.sort_array(F.collect_list(F.struct("doc_id", *columns))).alias("seats")
    )


def _check_signatures(
    seats: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the tile members (`seats`) in pairs that pass the signature filter, with the IDs to verify as `partners`.

    A pair that shares multiple bands is handled only by the tile for its first matching band.
    """
    (bands, rows), min_agreement, percent = (
        similarity.band_shape,
        similarity.min_agreement,
        similarity.percent,
    )

    def filter_candidates(batch: pa.RecordBatch) -> dict:
        members = batch["seats"].flatten()
        ids, band, component, is_query, is_target, sizes, signature_bytes = (
            c.to_numpy(zero_copy_only=False) for c in members.flatten()
        )
        signatures = np.frombuffer(b"".join(signature_bytes), np.uint32).reshape(
            len(ids), -1
        )
        tile_sizes = batch["seats"].value_lengths().to_numpy()
        offsets, (tile_indices, _) = counts_to_offsets(
            tile_sizes
        ), counts_to_group_indices(tile_sizes)
        candidate_ids = {}
        in_candidate_pair = np.zeros(len(ids), bool)
        for i in np.flatnonzero(is_query):
            candidates = np.arange(
                i if is_target[i] else offsets[tile_indices[i]],
                offsets[tile_indices[i] + 1],
            )
            similar_size = 100 * np.minimum(
                sizes[candidates], sizes[i]
            ) >= percent * np.maximum(sizes[candidates], sizes[i])
            candidates = candidates[
                similar_size
                & is_target[candidates]
                & (component[candidates] != component[i])
            ]
            candidates = candidates[
                (signatures[candidates] == signatures[i]).sum(axis=1) >= min_agreement
            ]
            if len(candidates) and not np.isnan(band[i]):
                hash_matches = (signatures[candidates] == signatures[i])[
                    :, : bands * rows
                ].reshape(-1, bands, rows)
                candidates = candidates[
                    hash_matches.all(axis=2).argmax(axis=1) == band[i]
                ]
            if len(candidates):
                candidate_ids[i] = ids[candidates]
                in_candidate_pair[candidates] = in_candidate_pair[i] = True
        selected_indices = np.flatnonzero(in_candidate_pair)
        return {
            "tile": batch["tile"].take(tile_indices[selected_indices]),
            "doc_id": ids[selected_indices],
            "component": component[selected_indices],
            "partners": [candidate_ids.get(i, ids[:0]) for i in selected_indices],
        }

    with_signatures = seats.join(
        sketches.select("doc_id", "n_shingles", "signature"), "doc_id"
    )
    tiles = _group_by_tile(
        with_signatures,
        "band",
        "component",
        "asks",
        "answers",
        "n_shingles",
        "signature",
    )
    return map_batches(
        tiles,
        filter_candidates,
        "tile long, doc_id long, component long, partners array<long>",
    )


def _meets_jaccard_threshold(
    shingles: np.ndarray, candidate_sets: list[np.ndarray], percent: int
) -> np.ndarray:
    sizes = np.array([len(candidate) for candidate in candidate_sets])
    candidate_shingles = np.concatenate(candidate_sets)
    is_shared = (
        shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    intersection_sizes = np.add.reduceat(
        is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return 100 * intersection_sizes >= percent * (
        len(shingles) + sizes - intersection_sizes
    )


def _verify_candidate_pairs(
    seats: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return component edges (`a`, `b`), a spanning forest per tile."""

    def verify_batch(batch: pa.RecordBatch) -> dict:
        members = batch["seats"].flatten()
        ids = members.field("doc_id").to_numpy()
        labels = members.field("component").to_numpy().copy()
        candidate_ids = members.field("partners").to_numpy(zero_copy_only=False)
        shingle_sets = compute_shingle_sets(
            members.field("text"), similarity.shingle_words
        )
        edges = {"a": [], "b": []}
        for start, end in pairwise(
            counts_to_offsets(batch["seats"].value_lengths().to_numpy())
        ):
            for i in range(start, end):
                candidates = start + np.searchsorted(ids[start:end], candidate_ids[i])
                candidates = candidates[labels[candidates] != labels[i]]
                if len(candidates):
                    is_match = _meets_jaccard_threshold(
                        shingle_sets[i],
                        [shingle_sets[j] for j in candidates],
                        similarity.percent,
                    )
                    matched_labels = np.unique(labels[candidates[is_match]])
                    edges["a"] += [labels[i]] * len(matched_labels)
                    edges["b"] += matched_labels.tolist()
                    labels[start:end][np.isin(labels[start:end], matched_labels)] = (
                        labels[i]
                    )
        return edges

    seats = store(seats, "plausible_pairs")
    # A large cluster's representative appears in all of its tiles, so salt hot keys to avoid join skew.
    texts = get_texts_by_id(docs, seats)
    hot_keys = HotKeys(seats, ["doc_id"], SEATS_PER_PART)
    with_texts = (
        salted_join(seats, texts, ["doc_id"], ["tile"], hot=hot_keys)
        if hot_keys
        else seats.join(texts, "doc_id")
    )
    return map_batches(
        _group_by_tile(with_texts, "component", "partners", "text"),
        verify_batch,
        "a long, b long",
    )


def _with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    joined = join_lookup(
        rows, components.withColumnRenamed("node", node), [node], "left"
    )
    return joined.withColumn("component", F.coalesce("component", node))


def _find_duplicate_components(
    distinct_sketches: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_edges(seats: DataFrame) -> DataFrame:
        return _verify_candidate_pairs(
            _check_signatures(seats, distinct_sketches, similarity), docs, similarity
        )

    bucket_members = _get_bucket_members(distinct_sketches, similarity)
    star_components = connected_components(
        find_edges(_build_star_tiles(bucket_members))
    )
    cross_component_edges = find_edges(
        _build_remaining_tiles(bucket_members, star_components, docs, similarity)
    )
    return connected_components(
        star_components.toDF("a", "b").union(cross_component_edges)
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (its cluster's lowest ID) and `kept` (true for that ID).

    Texts are split on ASCII whitespace, with A-Z lowercased. Rows with a null ID, null text or no words
    are never matched and are always kept. Rows that share an ID are counted in `n_rows` and treated as
    one document, using the text with the highest hash. Empty input produces an empty result.
    """
    docs = select_id_and_text(docs)
    sketches = _deduplicate_by_id(store(sketch(docs, similarity), "sketches"))
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    duplicate_digests = (
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("n"))
    )
    duplicate_digests = store(
        duplicate_digests.filter(F.col("n") > 1).drop("n"), "equal_sets"
    )
    canonical_id = F.coalesce(F.when(is_matchable, F.col("original")), "doc_id")
    with_canonical_ids = join_lookup(
        sketches, duplicate_digests, ["digest"], "left"
    ).withColumn("original", canonical_id)

    components = _find_duplicate_components(
        with_canonical_ids.filter(
            is_matchable & (F.col("doc_id") == F.col("original"))
        ),
        docs,
        similarity,
    )
    labelled_docs = _with_component(
        with_canonical_ids.select("doc_id", "n_shingles", "n_rows", "original"),
        components,
        "original",
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component"))
    return labelled_docs.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        is_representative.alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs` using `near_duplicate_groups`, preserving all columns and at most one row per non-null ID."""
    groups = near_duplicate_groups(docs, similarity)
    duplicates = store(
        groups.filter(~F.col("kept") | (F.col("n_rows") > 1)).select("doc_id", "kept"),
        "duplicates",
    )
    unique_rows = drop_matching_rows(docs, duplicates)
    duplicate_ids = duplicates.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_rows
    sort_key = F.struct(F.xxhash64(sanitise_text()), F.to_json(F.struct("*")))
    duplicate_rows = join_lookup(
        docs.select("doc_id", F.struct("*").alias("row"), sort_key.alias("rank")),
        duplicate_ids,
        ["doc_id"],
    )
    return unique_rows.union(
        duplicate_rows.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
