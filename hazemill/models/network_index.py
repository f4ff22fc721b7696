"""Network-wide daily index, adjusted for sites joining or leaving the network.

The log daily mean is modelled as a site effect plus a date effect, fitted by least squares
with a unit ridge penalty on the site effects. Given the date effects, a site's effect is
sum(residuals) / (number of days + 1). Substituting this eliminates the site effects and
leaves one linear equation per date, regardless of the number of sites.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.session import checkpoint, create_local_df

# Maximum number of dates for which the system is materialised as a dense matrix (up to 32 MB).
# Above this, each solver iteration scans the sites instead.
MAX_DATES_IN_MATRIX = 2_000

LinearMap = Callable[[np.ndarray], np.ndarray]

_INDEX_SCHEMA = {
    "date": "date",
    "sites": "bigint",
    "plain_mean": "double",
    "adjusted_index": "double",
}


def _sum_over_sites(
    sites_df: DataFrame,
    all_days: np.ndarray,
    n_cols: int,
    update_fn: Callable[[np.ndarray, np.ndarray], None],
) -> np.ndarray:
    """Accumulate a (dates x `n_cols`) array by applying `update_fn(acc, date_idx)` in place for each site."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((len(all_days), n_cols))
        for batch in batches:
            for days in batch["days"]:
                update_fn(acc, all_days.searchsorted(days))
        row_idx, col_idx = np.nonzero(acc)
        yield pd.DataFrame(
            {"row": row_idx, "column": col_idx, "value": acc[row_idx, col_idx]}
        )

    partial_sums_df = sites_df.select("days").mapInPandas(
        sum_partition, "row int, column int, value double"
    )
    entries = (
        partial_sums_df.groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    total = np.zeros((len(all_days), n_cols))
    total[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    return total


def _build_site_effect_operator(
    sites_df: DataFrame, all_days: np.ndarray, as_matrix: bool
) -> LinearMap:
    """Build the linear operator that maps date effects to the amount absorbed by the site effects on each date."""

    def add_weights(acc: np.ndarray, date_idx: np.ndarray) -> None:
        acc[np.ix_(date_idx, date_idx)] += 1 / (len(date_idx) + 1)

    def matvec(date_effects: np.ndarray) -> np.ndarray:
        def add_product(acc: np.ndarray, date_idx: np.ndarray) -> None:
            acc[date_idx, 0] += date_effects[date_idx].sum() / (len(date_idx) + 1)

        return _sum_over_sites(sites_df, all_days, 1, add_product)[:, 0]

    return (
        _sum_over_sites(sites_df, all_days, len(all_days), add_weights).dot
        if as_matrix
        else matvec
    )


def _conjugate_gradients(
    matvec: LinearMap, rhs: np.ndarray, preconditioner: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients with a diagonal `preconditioner`."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / preconditioner
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > 1e-22 * initial_norm_sq:
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / preconditioner)
        direction = residual / preconditioner + norm_sq / prev_norm_sq * direction
    return solution


def network_daily_index(
    daily_df: DataFrame,
    pollutant: str = "pm2_5",
    dates_in_matrix: int = MAX_DATES_IN_MATRIX,
) -> DataFrame:
    """Compute the site count, unadjusted mean and adjusted index, exp(date effect), for each date."""
    positive_df = daily_df.where(
        (F.col("pollutant") == pollutant) & (F.col("daily_mean") > 0)
    )
    sites_df = checkpoint(
        positive_df.groupBy("location").agg(
            F.collect_list(F.struct("date", "daily_mean")).alias("series"),
            (F.sum(F.log("daily_mean")) / (F.count("*") + 1)).alias("site_level"),
        )
    )
    by_date = sites_df.select("site_level", F.inline("series")).groupBy("date")
    date_stats = by_date.agg(
        F.unix_date("date").alias("day"),
        F.count("*").alias("sites"),
        F.avg("daily_mean").alias("plain_mean"),
        F.sum(F.log("daily_mean") - F.col("site_level")).alias("unexplained"),
    )
    date_stats = sorted(date_stats.collect())
    if not date_stats:
        return create_local_df(daily_df.sparkSession, [], _INDEX_SCHEMA)

    all_days, counts, residuals = (
        np.array([row[c] for row in date_stats])
        for c in ("day", "sites", "unexplained")
    )
    site_days_df = sites_df.select(
        F.transform("series.date", F.unix_date).alias("days")
    )
    site_operator = _build_site_effect_operator(
        site_days_df, all_days, as_matrix=len(date_stats) <= dates_in_matrix
    )
    effects = _conjugate_gradients(
        lambda x: counts * x - site_operator(x), residuals, counts
    )
    index_rows = [
        (r.date, r.sites, r.plain_mean, value)
        for r, value in zip(date_stats, np.exp(effects), strict=True)
    ]
    return create_local_df(daily_df.sparkSession, index_rows, _INDEX_SCHEMA)
