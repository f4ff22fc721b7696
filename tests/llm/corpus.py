"""Helpers for building small synthetic corpora."""

import random
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hazemill.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "two words",
    "Ünï ÇODE İ 😀 \x00 é",
    "a " * 300,
    "x" * 5000,
]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None] | dict
) -> DataFrame:
    """Create a documents DataFrame. IDs are the keys if `texts` is a dict, otherwise sequential from 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_df(spark, rows, {"doc_id": "bigint", "text": "string"})


def make_web_pages_df(
    spark: SparkSession, pages: Iterable[tuple[str | None, str | None]]
) -> DataFrame:
    """Create a web pages DataFrame from (url, html) pairs, with sequential IDs from 0."""
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return create_local_df(
        spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
    )


def make_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unlikely to occur anywhere else."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(6, 12)))
        for _ in range(count)
    ]


def replace_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    """Return a copy of `words` with `count` of them replaced by random words."""
    replacements = dict(
        zip(rng.sample(range(len(words)), count), make_random_words(rng, count))
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def read_texts(source_dir: str, table_name: str = "documents") -> dict:
    """Read a shared table's texts into a dict keyed by ID."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by the `key` column, asserting that its values are unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
