"""Robust long-term trends: the Theil-Sen slope of each daily series."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25

# Maximum series length for which all pairwise slopes are held in memory (up to 16 MB).
MAX_DAYS_IN_MEMORY = 2_000


def _slope_at_rank(days: np.ndarray, values: np.ndarray, rank: int) -> float:
    """Select the pairwise slope at zero-based `rank` in O(days) memory by iteratively narrowing its bounds."""
    low, high = -np.inf, np.inf

    def iter_candidate_slopes() -> Iterator[np.ndarray]:
        for lag in range(1, len(days)):
            slopes = (values[lag:] - values[:-lag]) / (days[lag:] - days[:-lag])
            yield slopes[(slopes > low) & (slopes < high)]

    while True:
        pivots = np.unique(
            [
                slopes[len(slopes) // 2]
                for slopes in iter_candidate_slopes()
                if len(slopes)
            ]
        )
        # Odd buckets count slopes equal to a pivot; even buckets count slopes between pivots.
        counts = np.zeros(2 * len(pivots) + 1, dtype=np.int64)
        for slopes in iter_candidate_slopes():
            np.add.at(
                counts,
                pivots.searchsorted(slopes, "left")
                + pivots.searchsorted(slopes, "right"),
                1,
            )
        bucket = counts.cumsum().searchsorted(rank, "right")
        if bucket % 2:
            return pivots[bucket // 2]
        rank -= counts[:bucket].sum()
        low, high = np.concatenate([[low], pivots, [high]])[
            bucket // 2 : bucket // 2 + 2
        ]


def median_slope(
    days: np.ndarray, values: np.ndarray, days_in_memory: int = MAX_DAYS_IN_MEMORY
) -> float:
    """Return the exact median of all pairwise slopes. `days` must not contain duplicates."""
    if len(days) <= days_in_memory:
        i, j = np.triu_indices(len(days), 1)
        return np.median((values[j] - values[i]) / (days[j] - days[i]))
    n_slopes = len(days) * (len(days) - 1) // 2
    return np.mean(
        [
            _slope_at_rank(days, values, rank)
            for rank in {(n_slopes - 1) // 2, n_slopes // 2}
        ]
    )


def site_trends(daily_df: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute the annual Theil-Sen slope for each site and pollutant.

    Each collected series has one value per day, regardless of raw data volume. Pairwise slopes
    are computed within a task and never materialised as rows.
    """

    @F.pandas_udf("double")
    def slope_per_day(days: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(map(median_slope, days, values), dtype=float)

    series_df = daily_df.groupBy("location", "pollutant").agg(
        F.count("*").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.collect_list(F.struct(F.unix_date("date").alias("day"), "daily_mean")).alias(
            "series"
        ),
    )
    annual_slope = DAYS_PER_YEAR * slope_per_day("series.day", "series.daily_mean")
    return (
        series_df.where(F.col("days") >= min_days)
        .withColumn("slope_per_year", annual_slope)
        .drop("series")
    )
