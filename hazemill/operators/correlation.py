"""Pearson correlations of series with holes."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hazemill.functions.measures import FLOAT_TOLERANCE
from hazemill.operators.frames import get_pollutant_columns

# Sums of squares give a variance to ten digits as long as it is this large a part of them.
_CONDITIONING_THRESHOLD = 1e-6


def _pearson_from_deviations(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The correlation of one row with each of several, the slow way that suits nearly constant rows."""
    shared = ~(np.isnan(own) | np.isnan(others))
    count, unit_vectors = shared.sum(axis=1), []
    for series in (own, others):
        mean = np.where(shared, series, 0.0).sum(axis=1) / count
        departures = np.where(shared, series - mean[:, None], 0.0)
        norm = np.linalg.norm(departures, axis=1)
        varies = norm > FLOAT_TOLERANCE * np.abs(mean) * np.sqrt(count)
        unit_vectors.append(departures / np.where(varies, norm, np.nan)[:, None])
    return np.einsum("ij,ij->i", *unit_vectors)


def pairwise_pearson(
    first: np.ndarray, second: np.ndarray, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `first` and each of `second`: the places where neither is NaN, and the correlation there.

    The correlation is NaN if there are fewer than `min_shared` such places or a row is constant over them.
    """
    (has_x, x), (has_y, y) = (
        (1.0 - np.isnan(rows), np.nan_to_num(rows)) for rows in (first, second.T)
    )
    count = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    squares_x = x**2 @ has_y
    squares_y = has_x @ y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x = squares_x - sum_x**2 / count
        spread_y = squares_y - sum_y**2 / count
        correlation = (x @ y - sum_x * sum_y / count) / np.sqrt(spread_x * spread_y)

    enough = count >= max(min_shared, 1)
    doubtful = enough & ~(
        (spread_x > _CONDITIONING_THRESHOLD * squares_x)
        & (spread_y > _CONDITIONING_THRESHOLD * squares_y)
    )
    for row in np.flatnonzero(doubtful.any(axis=1)):
        correlation[row, doubtful[row]] = _pearson_from_deviations(
            first[row], second[doubtful[row]]
        )
    return count.astype(np.int64), np.where(enough, correlation.clip(-1.0, 1.0), np.nan)


def pollutant_correlations(hourly: DataFrame, min_hours: int = 24) -> DataFrame:
    """The correlation of every two pollutants at each site, over the hours that have both.

    As aggregates, the 28 pairs need hundreds of buffers or 28 rows per hour; on a site's
    matrix of hours they take a fraction of that time. A year of that matrix is half a megabyte,
    however many coordinates the site has.
    """
    pollutants = get_pollutant_columns(hourly)
    a, b = np.triu_indices(len(pollutants), 1)

    def correlate(site: pd.DataFrame) -> pd.DataFrame:
        series = site[pollutants].to_numpy().T
        shared_hours, correlation = pairwise_pearson(series, series, min_hours)
        return pd.DataFrame(
            {
                "location": site["location"].iloc[0],
                "pollutant_a": np.take(pollutants, a),
                "pollutant_b": np.take(pollutants, b),
                "shared_hours": shared_hours[a, b],
                "correlation": correlation[a, b],
            }
        )

    schema = "location string, pollutant_a string, pollutant_b string, shared_hours bigint, correlation double"
    return (
        hourly.select("location", *pollutants)
        .groupBy("location")
        .applyInPandas(correlate, schema)
    )
