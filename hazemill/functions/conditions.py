"""Helpers for building boolean column expressions from collections."""

import datetime as dt
from collections.abc import Collection, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions, F.lit(True))


def is_in_null_safe(col_name: str, values: Collection[dt.date | int | None]) -> Column:
    """Return a null-safe `isin` predicate that supports dates of any year and is fast to build for long lists."""
    non_null_values = sorted(value for value in values if value is not None)
    literals = ", ".join(
        f"DATE '{value}'" if isinstance(value, dt.date) else f"{value:d}"
        for value in non_null_values
    )
    in_list = (
        F.expr(f"`{col_name}` IN ({literals})") if non_null_values else F.lit(False)
    )
    return in_list | F.col(col_name).isNull() if None in values else in_list
