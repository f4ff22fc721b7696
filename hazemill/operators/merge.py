"""Merge, upsert and compaction operations for partitioned Parquet tables.

A key never moves to another partition, so only the affected partitions are read and
written. Every function is idempotent and safe to rerun after an interruption.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.conditions import is_in_null_safe
from hazemill.operators.frames import join_null_safe
from hazemill.operators.skew import fits_broadcast
from hazemill.session import cached, store
from hazemill.sources.warehouse import Partition, Table

# Takes the existing and incoming rows for a key, both as structs, and returns the row to store.
ConflictResolver = Callable[[Column, Column], Column]

# Spark includes the same UUID in the name of every file produced by a single write.
_WRITE_ID_PATTERN = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def _select_join_keys(df: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    return (
        F.broadcast(df.select(*key)) if fits_broadcast(row_count) else df.select(*key)
    )


def _find_overlapping_partitions(
    table: Table,
    delta: DataFrame,
    key: Sequence[str],
    partitions: Collection[Partition],
) -> set[Partition]:
    """Return the `partitions` where `delta` may contain an existing key. Hash collisions can cause false positives."""
    key_hash = F.xxhash64(*key).alias("_hash")
    delta_hashes = delta.select(table.spec.partition_by, key_hash)
    return table.partitions_of(
        delta_hashes.join(table.read(partitions).select(key_hash), "_hash", "left_semi")
    )


def _compute_changes(
    target: DataFrame,
    delta: DataFrame,
    key: Sequence[str],
    resolve: ConflictResolver,
    delta_count: int,
) -> DataFrame:
    """Return the rows to write when merging `delta_count` rows, with `_replaces` marking updates to existing rows."""
    row = F.struct(*delta.columns)
    matched = join_null_safe(
        target, _select_join_keys(delta, key, delta_count), key, "left_semi"
    )
    combined = matched.withColumn("_new", F.lit(False)).unionByName(
        delta.withColumn("_new", F.lit(True))
    )
    existing, incoming = (
        F.max(F.when(F.col("_new") == is_new, row)) for is_new in (False, True)
    )
    paired = combined.groupBy(*key).agg(
        existing.alias("_stored"), incoming.alias("_delta")
    )
    existing = F.col("_stored")
    incoming = F.col("_delta")
    resolved = paired.withColumn(
        "_row",
        F.when(existing.isNull(), incoming).otherwise(resolve(existing, incoming)),
    )
    changed = resolved.filter(~F.col("_row").eqNullSafe(existing))
    return store(
        changed.select("_row.*", existing.isNotNull().alias("_replaces")), "changes"
    )


def merge_into(
    table: Table,
    delta: DataFrame,
    key: Sequence[str],
    resolve: ConflictResolver,
    arranged: bool = False,
) -> None:
    """Merge `delta`, which must have one row per key, inserting new keys and applying `resolve` to existing ones.

    No-op updates are dropped first, so only actual changes cause writes. Partitions with only
    inserts are appended to; a partition is rewritten only if one of its rows is updated.
    If all incoming keys for a partition are new, an `arranged` delta is written without a shuffle.
    """
    table.finish_pending()
    if table.is_new():
        table.replace_partitions(delta, arranged)
        return
    partition_column = table.spec.partition_by
    with cached(table.conformed(delta).select(*table.spec.columns)) as delta:
        sizes = dict(delta.groupBy(partition_column or F.lit(None)).count().collect())
        overlapping = (
            _find_overlapping_partitions(table, delta, key, sizes)
            if partition_column
            else set(sizes)
        )
        if len(overlapping) < len(sizes):
            table.append(
                delta.filter(
                    is_in_null_safe(partition_column, sizes.keys() - overlapping)
                ),
                arranged,
            )
            delta = delta.filter(is_in_null_safe(partition_column, overlapping))
        if not overlapping:
            return
        target = table.read(overlapping if partition_column else None)
        changes = _compute_changes(
            target, delta, key, resolve, sum(map(sizes.get, overlapping))
        )
    update_counts = dict(
        changes.groupBy(partition_column or F.lit(None))
        .agg(F.count_if("_replaces"))
        .collect()
    )
    to_rewrite = {
        partition
        for partition, count in update_counts.items()
        if count or not partition_column
    }
    if len(to_rewrite) < len(update_counts):
        table.append(
            changes.filter(
                is_in_null_safe(partition_column, update_counts.keys() - to_rewrite)
            )
        )
        changes = changes.filter(is_in_null_safe(partition_column, to_rewrite))
    if to_rewrite:
        updated_keys = _select_join_keys(
            changes.filter("_replaces"), key, sum(update_counts.values())
        )
        unchanged = join_null_safe(
            table.read(to_rewrite if partition_column else None),
            updated_keys,
            key,
            "left_anti",
        )
        table.rewrite(unchanged.unionByName(changes.drop("_replaces")))


def upsert_by_key(
    table: Table,
    delta: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str] = (),
    arranged: bool = False,
) -> None:
    """Upsert `delta` by inserting new keys and replacing the rows of existing keys. Nothing is deleted.

    With `precedence`, an existing row is replaced only by one that is greater on those columns,
    which makes the result independent of upsert order.
    """

    def resolve_conflict(existing: Column, incoming: Column) -> Column:
        old_rank, new_rank = (
            F.struct(*[row[name].alias(name) for name in precedence])
            for row in (existing, incoming)
        )
        return (
            F.when(new_rank > old_rank, incoming).otherwise(existing)
            if precedence
            else incoming
        )

    merge_into(table, delta, key, resolve_conflict, arranged)


def rewrite_partitions(
    table: Table,
    affected_rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    arranged: bool = False,
) -> None:
    """Rewrite the partitions of `affected_rows` by applying `transform` to their existing rows. Some may end up empty.

    A `transform` that only filters preserves the layout, so the rows remain `arranged`.
    """
    table.finish_pending()
    partitions = table.partitions_of(affected_rows)
    if partitions:
        table.rewrite(transform(table.read(partitions)), partitions, arranged)


def compact(table: Table, max_writes: int = 1) -> set[Partition]:
    """Compact and return the partitions with files from more than `max_writes` writes. The data is unchanged.

    Each insert-only merge leaves small files behind. Writes are counted instead of files,
    because a large partition needs many files even when it has just been rewritten.
    """
    table.finish_pending()
    write_id = F.regexp_extract("_metadata.file_name", _WRITE_ID_PATTERN, 0)
    write_counts = (
        table.read()
        .groupBy(table.spec.partition_by)
        .agg(F.count_distinct(write_id).alias("writes"))
    )
    fragmented = table.partitions_of(write_counts.filter(F.col("writes") > max_writes))
    if fragmented:
        table.rewrite(table.read(fragmented))
    return fragmented
