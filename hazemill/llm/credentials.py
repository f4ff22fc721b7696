"""Secret detection and redaction for documents.

Matches of the three high-confidence patterns are always secrets. Values in other credential contexts, such as
"the password is ..." or a URL's user info, are secrets only if they are hard to guess, which filters out prose
and placeholders. The guess model's dictionary is the corpus vocabulary ranked by frequency: the most frequent
words are shipped to every task, and the rest are joined to the values that may contain them. Only candidate
values, not whole documents, are sent to Python workers.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm.batches import map_batches
from hazemill.llm.guesses import (
    COMMON_PASSWORDS,
    MAX_PATTERN_LENGTH,
    GuessModel,
    get_candidate_words,
)
from hazemill.llm.spans import find_spans, let, extract_matches, replace_spans
from hazemill.llm.tables import join_lookup, store, sanitise_text
from hazemill.operators.frames import with_column_computed_once
from hazemill.session import create_local_df

DICTIONARY_WORDS = 50_000
MIN_GUESS_COST = 6.0

# Each character starts dozens of candidate words, so values are processed in overlapping chunks and small batches.
PIECE_CHARS, SLICE_BYTES = 256, 8 << 10

# Maps each kind to (regex, minimum secret length). Capture group 1 is the secret value.
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,}+)", 32),
}
CREDENTIAL = "credential"
SECRET_KINDS = (*HIGH_CONFIDENCE_PATTERNS, CREDENTIAL)

_CREDENTIAL_NAME_PATTERN = (
    r"pass(?:word|wort|wd|phrase|code|e)?|pwd|secret|token|credentials?|contraseña|key"
)
_CONTEXT_PATTERNS = (
    rf"""(?:{_CREDENTIAL_NAME_PATTERN})["']?[ \t]*+(?::=|=>|[:=])[ \t]*+""",
    r"pass(?:word|phrase|code) (?:is|was):? ",
    r"--(?:password|token|secret) ",
    r"authorization: *+(?:basic|bearer|token) ",
    r"://[^\s:/@]*+:(?=[^\s/@]++@)",
)
_VALUE_CHAR_PATTERN = r"""[^\s"'`,;<>(){}\[\]]"""
CREDENTIAL_PATTERN = rf"""(?i:{"|".join(_CONTEXT_PATTERNS)})["'`]?({_VALUE_CHAR_PATTERN}+?)(?=@[\w.-]++[:/]|@[\w-]++\.\w|\.?(?!{_VALUE_CHAR_PATTERN}))"""

# Cheap prefilter: text that does not match this cannot contain a credential context.
_CONTEXT_PREFILTER_PATTERN = r"[:=]|--|[pP](?i:ass)"


def _compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """Return each `word` with its document frequency as `count`, excluding values in credential contexts."""
    text = sanitise_text()
    prose = F.when(
        text.rlike(_CONTEXT_PREFILTER_PATTERN),
        F.regexp_replace(text, CREDENTIAL_PATTERN, " "),
    ).otherwise(text)
    words = extract_matches(
        prose, rf"(?<!\S)\p{{Ll}}{{2,{MAX_PATTERN_LENGTH}}}+(?![^\s.,])"
    )
    counts_df = (
        docs.select(F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    return store(counts_df, "word_frequencies")


def _collect_top_words(counts_df: DataFrame, max_words: int) -> dict[str, int]:
    """Collect up to `max_words` of the most frequent words, with their counts.

    The frequency cutoff is computed first to avoid every task sending its own top `max_words` to the driver.
    """
    histogram = (
        counts_df.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .take(max_words)
    )
    top_counts = [
        count
        for (count, _), total in zip(histogram, accumulate(n for _, n in histogram))
        if total <= max_words
    ]
    top_words = (
        counts_df.filter(F.col("count") >= top_counts[-1]).collect()
        if top_counts
        else []
    )
    return dict(sorted(top_words, key=lambda row: (-row["count"], row["word"])))


def build_corpus_dictionary(
    docs: DataFrame, max_words: int = DICTIONARY_WORDS
) -> list[str]:
    """Return up to `max_words` words by descending document frequency. Ties are included or excluded together."""
    return list(_collect_top_words(_compute_document_frequencies(docs), max_words))


def _rank_words(counts_df: DataFrame) -> DataFrame:
    """Return each `word` with its 1-based rank by descending frequency as `place`.

    Rows are numbered within each sorted partition, then shifted by a per-partition offset to get the global rank.
    """
    sorted_df = counts_df.orderBy(F.desc("count"), "word")
    sorted_df = sorted_df.select(
        "word",
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("id"),
    )
    sorted_df = store(sorted_df, "rarer_words")
    partition_stats = sorted(
        sorted_df.groupBy("part").agg(F.min("id"), F.count("*")).collect()
    )
    start_ranks = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = [
        (partition_id, rank - min_id)
        for (partition_id, min_id, _), rank in zip(partition_stats, start_ranks)
    ]
    offsets = create_local_df(
        counts_df.sparkSession, offsets, {"part": "bigint", "shift": "bigint"}
    )
    return sorted_df.join(F.broadcast(offsets), "part").select(
        "word", (F.col("id") + F.col("shift")).alias("place")
    )


def _find_candidate_spans(text: Column) -> Column:
    """Find all candidate secret spans with their `value`, sorted by start position and then kind."""

    def match_pattern(kind: str, pattern: str, min_length: int) -> Column:
        def build_candidate(span: Column, value: Column) -> Column:
            return F.struct(
                span["start"],
                F.lit(SECRET_KINDS.index(kind)),
                span["end"],
                F.lit(kind),
                value,
            )

        def with_values(spans: Column) -> Column:
            zipped = F.zip_with(
                spans, F.regexp_extract_all(text, F.lit(pattern), 1), build_candidate
            )
            return F.when(F.size(spans) > 0, zipped).otherwise(F.array())

        candidates = let(find_spans(text, pattern), with_values)
        candidates = candidates.cast(
            "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"
        )
        return F.filter(candidates, lambda span: F.length(span["value"]) >= min_length)

    high_confidence = [
        match_pattern(kind, *rule) for kind, rule in HIGH_CONFIDENCE_PATTERNS.items()
    ]
    contextual = F.when(
        text.rlike(_CONTEXT_PREFILTER_PATTERN),
        match_pattern(CREDENTIAL, CREDENTIAL_PATTERN, 1),
    ).otherwise(F.array())
    return F.sort_array(F.concat(*high_confidence, contextual))


def _get_rare_words_by_text(docs: DataFrame, rare_words_df: DataFrame) -> DataFrame:
    """Return, per `text_hash`, the rare words (`word`, `place`) that may occur in that text's candidate values."""

    def extract_candidate_words(batch: pa.RecordBatch) -> dict:
        words = [
            list(get_candidate_words(chunk)) for chunk in batch["piece"].to_pylist()
        ]
        return {"text_hash": batch["text_hash"], "words": words}

    spans_df = with_column_computed_once(
        docs.select(sanitise_text().alias("text")),
        "found",
        _find_candidate_spans(F.col("text")),
    )
    values_df = spans_df.select(
        F.xxhash64("text").alias("text_hash"), F.explode("found.value").alias("value")
    )
    chunk_pattern = F.lit(
        rf"(?s)(?=(.{{1,{PIECE_CHARS + MAX_PATTERN_LENGTH}}})).{{1,{PIECE_CHARS}}}"
    )
    chunks_df = values_df.select(
        "text_hash",
        F.explode(F.regexp_extract_all("value", chunk_pattern, 1)).alias("piece"),
    )
    candidates_df = map_batches(
        chunks_df.distinct(),
        extract_candidate_words,
        "text_hash long, words array<string>",
        SLICE_BYTES,
    )
    candidates_df = store(candidates_df, "possible_words").select(
        "text_hash", F.explode("words").alias("word")
    )
    matched_df = join_lookup(candidates_df, rare_words_df, ["word"])
    return matched_df.groupBy("text_hash").agg(
        F.collect_set(F.struct("word", "place")).alias("rarer")
    )


def _scan_for_secrets(
    docs: DataFrame, passthrough_col: Column, min_cost: float, dictionary_words: int
) -> DataFrame:
    """Return `passthrough_col` and the detected `secrets` for each row."""
    counts_df = _compute_document_frequencies(docs)
    top_words = _collect_top_words(counts_df, dictionary_words)
    rare_words_df = (
        counts_df.filter(F.col("count") < min(top_words.values()))
        if top_words
        else counts_df
    )
    rare_words_df = _rank_words(
        rare_words_df.filter(~F.col("word").isin(COMMON_PASSWORDS))
    )
    words_by_text_df = store(
        _get_rare_words_by_text(docs, rare_words_df), "needed_words"
    )
    model = GuessModel(top_words)
    score_type = pa.struct(
        [("cost", pa.float64()), ("patterns", pa.list_(pa.string()))]
    )

    def score_values(values: list[str], rare_words: list[dict] | None) -> list[tuple]:
        extended_model = (
            model.with_rarer({entry["word"]: entry["place"] for entry in rare_words})
            if rare_words
            else model
        )
        score_by_value = {
            value: extended_model.cheapest(value) for value in set(values)
        }
        return [score_by_value[value] for value in values]

    @F.arrow_udf("array<struct<cost: double, patterns: array<string>>>")
    def score_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for values, rare_words in batches:
            yield pa.array(
                list(map(score_values, values.to_pylist(), rare_words.to_pylist())),
                pa.list_(score_type),
            )

    def with_score(span: Column, score: Column) -> Column:
        return F.struct(
            span["kind"].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (span["end"] - F.length(span["value"])).alias("value_start"),
            score["cost"].alias("log10_guesses"),
            score["patterns"].alias("patterns"),
        )

    def filter_secrets(spans: Column) -> Column:
        def is_secret(span: Column, i: Column) -> Column:
            is_duplicate = F.get(spans, i - 1)["end"].eqNullSafe(span["end"])
            return (span["kind"] != CREDENTIAL) | (
                span["log10_guesses"] >= min_cost
            ) & ~is_duplicate

        return F.filter(spans, is_secret)

    texts_df = docs.select(passthrough_col, sanitise_text().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    texts_df = join_lookup(
        texts_df, words_by_text_df, ["text_hash"], "left", entries=F.size("rarer")
    )
    spans_df = with_column_computed_once(
        texts_df, "found", _find_candidate_spans(F.col("text"))
    )
    secrets = let(
        F.zip_with("found", score_udf("found.value", "rarer"), with_score),
        filter_secrets,
    )
    return spans_df.withColumn("secrets", secrets).drop(
        "text", "text_hash", "rarer", "found"
    )


def scan_secrets(
    docs: DataFrame,
    min_cost: float = MIN_GUESS_COST,
    dictionary_words: int = DICTIONARY_WORDS,
) -> DataFrame:
    """Return each row's `doc_id` and its `secrets`, sorted by start position and then in `SECRET_KINDS` order.

    Each secret has its `kind`, the `start` and `end` of the match, the `value_start` position, and the
    `log10_guesses` and `patterns` of the value's lowest-cost segmentation. The value itself is omitted.
    Matches of kind `credential` require a cost of at least `min_cost`; other kinds are reported regardless of cost.
    Up to `dictionary_words` words are shipped to each task and the rest are joined in, so it does not affect results.

    Null or empty text yields no secrets. All rows are returned, including those with null or duplicate ids.
    """
    return _scan_for_secrets(docs, F.col("doc_id"), min_cost, dictionary_words)


def redact_secrets(
    docs: DataFrame,
    min_cost: float = MIN_GUESS_COST,
    dictionary_words: int = DICTIONARY_WORDS,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret value with `placeholder`, preserving all rows and columns of `docs`. Null text stays null."""
    scanned_df = _scan_for_secrets(
        docs, F.struct("*").alias("row"), min_cost, dictionary_words
    )
    value_spans = F.transform(
        "secrets",
        lambda span: F.struct(
            span["value_start"].alias("start"), span["end"].alias("end")
        ),
    )
    redacted_text = replace_spans(
        F.col("row.text"), F.sort_array(value_spans), lambda _: F.lit(placeholder)
    )
    return scanned_df.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
