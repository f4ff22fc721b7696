"""DataFrame reshaping and join helpers shared by several operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.conditions import all_of
from hazemill.schemas import POLLUTANTS


def get_pollutant_columns(df: DataFrame) -> list[str]:
    """Return the pollutant columns present in `df`, in `POLLUTANTS` order."""
    present = set(df.columns)
    return [name for name in POLLUTANTS if name in present]


def stack_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column for `select` that expands each input row into one row per mapping."""
    return F.inline(
        F.array(
            *[
                F.struct(*[value.alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def unpivot_pollutants(
    pollutants: Iterable[str], get_columns: Callable[[str], Mapping[str, Column]]
) -> Column:
    """Return a generator column for `select` that emits one row per pollutant: its name and `get_columns(name)`.

    Use it after aggregating, so that shuffles move one wide row instead of eight long-format rows.
    """
    return stack_rows(
        {"pollutant": F.lit(name), **get_columns(name)} for name in pollutants
    )


def with_column_computed_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column like `withColumn`, but make downstream filters reuse the value instead of re-evaluating it."""
    return df.withColumn(name, F.explode(F.array(expression)))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
