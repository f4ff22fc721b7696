"""Jobs that take a Spark session and a source folder and apply the corpus operators to its tables.

Long values are also reported as SHA-256 digests so that runs can be compared cheaply.
"""

import os
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.llm import (
    bpe,
    credentials,
    decontamination,
    language,
    licences,
    minhash,
    passages,
    personal_data,
    quality,
    templates,
)

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table from a source folder."""
    return spark.read.parquet(f"{str(source).rstrip('/')}/{table_name}.parquet")


def load_vocabulary(tokenizer: str | Path | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from the `tokenizer` file, defaulting to `TOKENIZER_FILE` in $TOKENIZER_DIR."""
    return bpe.Vocabulary(
        tokenizer or Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def _build_span_report_columns(
    spans: Column, pattern_kinds: Iterable[str]
) -> list[Column]:
    """Build a count for each kind detected by pattern alone, a digest of those spans, and a list of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialise(selected: Column) -> Column:
        parts = F.transform(
            selected,
            lambda span: F.format_string(
                "%s:%s:%s", span["kind"], span["start"], span["end"]
            ),
        )
        return F.array_join(parts, ",")

    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in pattern_kinds
    ]
    return [
        *counts,
        F.sha2(serialise(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        serialise(spans).alias("spans"),
    ]


def bpe_tokens(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokens = bpe.encode(
        read_table(spark, source, "documents"), load_vocabulary(tokenizer), decoded=True
    )
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduplicated = passages.remove_repeated_passages(
        read_table(spark, source, "documents")
    )
    return deduplicated.withColumns(
        {
            "n_passages": F.size("passages").cast("long"),
            "source_doc_ids": F.array_distinct("passages.source_id"),
        }
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page, removing site template boilerplate."""
    return templates.extract_main_text(read_table(spark, source, "pages"))


def document_licences(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return licences.scan_licences(read_table(spark, source, "documents"))


def near_duplicates(
    spark: SparkSession, source: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    docs = read_table(spark, source, "documents")
    return minhash.near_duplicate_groups(
        docs, minhash.SimilarityConfig(shingle_words, percent)
    ).drop("n_rows")


def host_quality(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's quality metrics, along with document-level and source-level verdicts."""
    return quality.judge_documents(read_table(spark, source, "documents")).drop(
        "text_hash"
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report which benchmark items each document overlaps, with the size and position of the matches."""
    docs = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")
    return decontamination.benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "matches",
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report the spans that contain or disclose personal data in each document, along with the sanitised text."""
    sanitised = personal_data.sanitise(read_table(spark, source, "documents"))
    report_columns = _build_span_report_columns(
        F.col("spans"), personal_data.ENTITY_RULES
    )
    return sanitised.select(
        "doc_id", *report_columns, F.col("text").alias("sanitised_text")
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report the spans of secrets in each document and how hard each secret is to guess."""
    scanned = credentials.scan_secrets(read_table(spark, source, "documents"))
    return scanned.select(
        "doc_id",
        *_build_span_report_columns(
            F.col("secrets"), credentials.HIGH_CONFIDENCE_PATTERNS
        ),
        "secrets",
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify the language of each web page and document, using a model trained on the document labels.

    Each row has either a `page_id` or a `doc_id`.
    """
    docs = read_table(spark, source, "documents")
    model = language.train_text_model(docs)
    page_evidence = language.page_evidence(read_table(spark, source, "pages"), model)
    evidence = page_evidence.unionByName(
        language.document_evidence(docs, model), allowMissingColumns=True
    )
    predictions = language.fuse_evidence(evidence, model.languages)
    return predictions.select(
        "page_id",
        "doc_id",
        "language",
        "confidence",
        "text_language",
        "declared",
        "host",
    )
