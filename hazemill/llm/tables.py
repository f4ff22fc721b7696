"""Intermediate tables in the shared directory, and skew-aware joins against them."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.operators.frames import join_null_safe
from hazemill.operators.skew import (
    ROWS_PER_SALT_BUCKET,
    HotKeys,
    fits_broadcast,
    salted_join,
)
from hazemill.session import store


def _find_hot_keys(df: DataFrame, keys: Sequence[str], rows_per_part: int) -> HotKeys:
    """Find hot keys, counting ids first to avoid reading text: a composite key can be hot only if its id is."""
    if (
        "doc_id" in keys
        and len(keys) > 1
        and not (hot_ids := HotKeys(df, ["doc_id"], rows_per_part))
    ):
        return hot_ids
    return HotKeys(df, keys, rows_per_part)


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, casting those containing maps or variants to strings because Spark cannot hash them."""
    unhashable = {name for name, dtype in df.dtypes if re.search("map<|variant", dtype)}
    return [
        F.col(name).cast("string") if name in unhashable else F.col(name)
        for name in df.columns
    ]


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    lookup_size: int,
    rows_per_part: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup` with one row per key. The join is null-safe.

    `lookup_size` is a guaranteed upper bound, in narrow rows. A small lookup is broadcast; otherwise hot keys are salted.
    """
    if fits_broadcast(lookup_size):
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    return salted_join(
        df,
        lookup,
        keys,
        _hashable_columns(df),
        how,
        _find_hot_keys(df, keys, rows_per_part),
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    entries: Column | None = None,
    rows_per_part: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute the size of a materialised `lookup`, then join to it with `join_skewed`.

    The size is the row count, or the sum of `entries`, which weights rows holding arrays or text in narrow rows.
    """
    lookup_size = (
        lookup.count()
        if entries is None
        else lookup.agg(F.sum(entries)).first()[0] or 0
    )
    return join_skewed(df, lookup, keys, how, lookup_size, rows_per_part)


def drop_matching_rows(
    docs: DataFrame, rows_to_drop: DataFrame, **key_columns: Column
) -> DataFrame:
    """Anti-join `docs` with `rows_to_drop` on `doc_id` and `key_columns`, leaving the remaining rows unchanged."""
    keys = ["doc_id", *key_columns]
    packed = docs.select(
        "doc_id",
        *[value.alias(name) for name, value in key_columns.items()],
        F.struct("*").alias("row"),
    )
    return join_lookup(
        packed,
        store(rows_to_drop.select(*keys).distinct(), "unwanted"),
        keys,
        "left_anti",
    ).select("row.*")


def get_texts_by_id(docs: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return one `text` per `doc_id` in `requested_ids`. For duplicate ids, keep the text with the largest hash."""
    ids = requested_ids.select("doc_id")
    if not fits_broadcast(ids.count()):
        ids = store(ids.distinct(), "wanted_ids")
    matched_docs = join_lookup(
        docs.select("doc_id", "text"), ids, ["doc_id"], "left_semi"
    )
    return matched_docs.groupBy("doc_id").agg(
        F.max_by("text", F.xxhash64("text")).alias("text")
    )


def sanitise_text(column_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`."""
    return docs.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
