"""Column expressions for pollutant concentrations and the air quality index (AQI)."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazemill.functions.text import ColumnOrName, as_column
from hazemill.schemas import AQI_CATEGORIES, NO_CATEGORY

# Relative tolerance for the floating-point error introduced by averaging identical values.
FLOAT_TOLERANCE = 1e-12


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def is_valid(concentration: ColumnOrName) -> Column:
    """Check that a concentration is a valid measurement: finite and non-negative."""
    value = as_column(concentration)
    return (value >= 0) & (value < math.inf)


def valid_concentration_or_null(concentration: ColumnOrName) -> Column:
    """Return the concentration if it passes `is_valid`, otherwise null."""
    return F.when(is_valid(concentration), as_column(concentration))


def valid_aqi_or_null(aqi: ColumnOrName) -> Column:
    """Return the AQI if it is one of the levels in `AQI_CATEGORIES`, otherwise null."""
    aqi_col = as_column(aqi)
    return F.when(aqi_col.isin(*AQI_CATEGORIES), aqi_col)


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to six decimal places so that comparisons do not depend on floating-point summation order."""
    return F.round(value, 6)


def has_variance(variance: Column, mean: Column) -> Column:
    """Check whether the standard deviation, relative to the mean, exceeds floating-point noise."""
    return F.sqrt(variance) > FLOAT_TOLERANCE * F.abs(mean)


def aqi_category(aqi: ColumnOrName) -> Column:
    """Map an integer AQI to its category label, or to "EMPTY" if it is null or out of range."""
    labels = [
        F.when(as_column(aqi) == level, label)
        for level, label in AQI_CATEGORIES.items()
    ]
    return F.coalesce(*labels, F.lit(NO_CATEGORY))


def pct_change(
    current: ColumnOrName,
    previous: ColumnOrName,
    base: str = "current",
    on_zero: str = "null",
) -> Column:
    """Compute the percentage change from `previous` to `current`, with `base` selecting the denominator.

    For example, 50 to 200 is 75% with `base="current"` and 300% with `base="previous"`.
    A zero denominator yields null, or fails the job with `on_zero="error"`.
    """
    values = {"current": as_column(current), "previous": as_column(previous)}
    if base not in values:
        raise ValueError(f"base must be 'current' or 'previous', not {base!r}")
    if on_zero not in ("null", "error"):
        raise ValueError(f"on_zero must be 'null' or 'error', not {on_zero!r}")
    change = F.try_divide(100 * (values["current"] - values["previous"]), values[base])
    if on_zero == "error":
        return F.when(
            values[base] == 0, F.raise_error(f"the {base} value is zero")
        ).otherwise(change)
    return change
