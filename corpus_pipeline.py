"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage consumes the previous stage's output, and all but the last return the `documents` schema.
Extra columns are dropped. Null text is treated as empty and rejected by the first stage; nulls in other
columns pass through. Rows with a null `doc_id` are never considered duplicates. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.llm import bpe, credentials, decontamination, minhash, quality
from hazemill.llm.jobs import load_vocabulary, read_table
from hazemill.llm.tables import store

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source. Duplicates are kept or dropped together."""
    return quality.drop_rejected(docs.select(*DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (linked by 80% similarity on five-word shingles)."""
    return minhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. No rows are dropped."""
    redacted_df = credentials.redact_secrets(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, token `ids`, `n_tokens` and the SHA-256 of the decoded text."""
    return bpe.encode(docs, load_vocabulary(), decoded=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each stage's output as Parquet to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
