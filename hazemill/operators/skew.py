"""Salting and broadcast helpers for joins and aggregations on skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.conditions import is_in_null_safe
from hazemill.operators.frames import join_null_safe
from hazemill.session import create_local_df

SALT = "_salt"
ROWS_PER_SALT_BUCKET = 25_000

# More buckets than this would exceed the parallelism of any cluster.
MAX_SALT_BUCKETS = 100_000

# Only the largest keys are salted, to bound the broadcast size. Any other key holds under
# 1/50,000 of the rows and is joined unsalted, so the limit does not affect results.
MAX_HOT_KEYS = 50_000

# Tens of megabytes for narrow rows (a name and a few numeric columns).
MAX_BROADCAST_ROWS = 500_000


class HotKeys:
    """A table's hot keys and the number of salt buckets for each. Falsy if there are none.

    Only the key columns of `census` are read. It may be any table with at least as many
    rows per key, because overestimates affect only load balancing, not results.
    """

    def __init__(
        self,
        census: DataFrame,
        keys: Sequence[str],
        rows_per_part: int = ROWS_PER_SALT_BUCKET,
    ):
        self._key_hash = F.xxhash64(*keys)
        hot_key_counts = (
            census.groupBy(self._key_hash)
            .count()
            .filter(F.col("count") > rows_per_part)
        )
        top_keys = hot_key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
        self._parts = {
            key_hash: min(math.ceil(count / rows_per_part), MAX_SALT_BUCKETS)
            for key_hash, count in top_keys
        }

    def __bool__(self) -> bool:
        return bool(self._parts)

    def scatter(
        self, rows: DataFrame, by: Sequence[str], salt_col: str = SALT
    ) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its buckets by hashing the `by` columns."""
        if not self:
            return rows.withColumn(salt_col, F.lit(0))
        return (
            self._with_parts(rows)
            .withColumn(salt_col, F.pmod(F.xxhash64(*by), F.col("_parts")))
            .drop("_parts")
        )

    def replicate(self, rows: DataFrame, salt_col: str = SALT) -> DataFrame:
        """Add a salt column, replicating each hot key's rows once per salt bucket."""
        if not self:
            return rows.withColumn(salt_col, F.lit(0))
        salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        return self._with_parts(rows).withColumn(salt_col, salts).drop("_parts")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those whose key is known to fit in one bucket and the remainder."""
        if not self:
            return rows, rows.limit(0)
        if len(self._parts) == MAX_HOT_KEYS:
            return rows.limit(0), rows
        # Unlike a join, a filter is pushed down below the shuffles that produce `rows`.
        is_hot = is_in_null_safe("_key_hash", self._parts)
        hashed = rows.withColumn("_key_hash", self._key_hash)
        return hashed.filter(~is_hot).drop("_key_hash"), hashed.filter(is_hot).drop(
            "_key_hash"
        )

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        bucket_counts = create_local_df(
            rows.sparkSession,
            self._parts.items(),
            {"_key_hash": "bigint", "_parts": "bigint"},
        )
        joined = rows.join(
            F.broadcast(bucket_counts), self._key_hash == F.col("_key_hash"), "left"
        )
        return joined.withColumn("_parts", F.coalesce("_parts", F.lit(1))).drop(
            "_key_hash"
        )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join skewed `rows` to a lookup that has few rows per key but may be too large to broadcast.

    Adaptive query execution does not split a skewed join whose other side is an aggregate on the
    same keys, which lookups usually are. The join is null-safe.
    """
    if hot is None:
        hot = HotKeys(rows, keys)
    return join_null_safe(
        hot.scatter(rows, spread_by), hot.replicate(lookup), [*keys, SALT], how
    ).drop(SALT)


def fits_broadcast(row_count: int) -> bool:
    """Return whether `row_count` narrow rows are within the broadcast limit."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it fits; otherwise leave it to a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(rows.count()) else rows
