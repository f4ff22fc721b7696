"""Source apportionment by non-negative matrix factorisation.

Hourly concentrations are modelled as a linear combination of a few source signatures shared
by all sites. If sources vary independently, the pollutant covariance is the Gram matrix of
the signatures, so they can be fitted from a single aggregation. Each hour is then unmixed
by exact non-negative least squares, and every measured value is fully allocated across
the sources.

Sources are labelled by the marker pollutants used to initialise them. A label describes
what the signature resembles and does not prove its origin.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.measures import FLOAT_TOLERANCE
from hazemill.operators.weather import wind_bearing
from hazemill.schemas import POLLUTANTS

# Marker pollutants for each source, with their initial weights.
SOURCE_MARKERS = {
    "traffic": {"no": 1.0, "no2": 1.0, "co": 0.5},
    "industry": {"so2": 1.0, "pm10": 0.3},
    "farming": {"nh3": 1.0},
    "regional_haze": {"pm2_5": 1.0, "pm10": 1.0},
    "background": {"o3": 1.0, "co": 0.5},
}

# Pollutants that any source may emit. Each of the others is a tracer for a single source,
# which keeps the signatures identifiable when sources are correlated.
SHARED_POLLUTANTS = dict.fromkeys(("co", "no2", "pm2_5", "pm10"), 0.02)

# Convergence tolerance: the maximum change in any weight, relative to the largest weight.
_TOLERANCE = 1e-9

# Ridge penalty that keeps the solution unique for hours with too few measured pollutants.
_RIDGE = 1e-6
_EPSILON = 1e-100

# All subsets of the sources, one binary mask per row.
_SOURCE_SUBSETS = np.array(list(product([0.0, 1.0], repeat=len(SOURCE_MARKERS))))

_CONTRIBUTIONS_SCHEMA = "location string, pollutant string, source string, hours bigint, mean_contribution double, upwind_deg double"


class SourceModel(NamedTuple):
    """The `typical` level of each pollutant and the (sources x pollutants) `signatures` scaled by it."""

    typical: np.ndarray
    signatures: np.ndarray


def robust_covariance(
    hourly_df: DataFrame, typical_levels: np.ndarray, spike_threshold: float
) -> np.ndarray:
    """Compute the pairwise-complete covariance of the pollutants, scaled by `typical_levels`.

    Uses Huber's scatter estimator: hours whose largest scaled value exceeds `spike_threshold`
    are downweighted to bound their influence.
    """
    dim = len(POLLUTANTS)

    def sum_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((3, dim, dim))
        for batch in batches:
            scaled = batch.to_numpy() / typical_levels
            observed = ~np.isnan(scaled)
            scaled = np.nan_to_num(scaled)
            huber_weights = spike_threshold / np.maximum(
                scaled.max(axis=1, keepdims=True), spike_threshold
            )
            observed = huber_weights * observed
            scaled = huber_weights * scaled
            totals += [observed.T @ observed, scaled.T @ observed, scaled.T @ scaled]
        yield pd.DataFrame({"cell": np.arange(totals.size), "total": totals.ravel()})

    totals_df = (
        hourly_df.select(*POLLUTANTS)
        .mapInPandas(sum_moments, "cell int, total double")
        .groupBy("cell")
        .sum("total")
    )
    totals = dict(totals_df.collect())
    weights, sums, products = np.reshape(
        [totals.get(cell, 0.0) for cell in range(3 * dim**2)], (3, dim, dim)
    )
    means = sums / (weights + _EPSILON)
    return products / (weights + _EPSILON) - means * means.T


def factorise(covariance: np.ndarray) -> np.ndarray:
    """Fit source signatures to the covariance by symmetric NMF, normalising each to sum to 1.

    Runs multiplicative updates (Lee and Seung, 2001) until convergence.
    """
    weights = [SHARED_POLLUTANTS | markers for markers in SOURCE_MARKERS.values()]
    initial_factors = np.array(
        [[source.get(name, 0.0) for name in POLLUTANTS] for source in weights]
    )
    stddev = np.sqrt(covariance.diagonal().clip(0))
    varying = stddev > FLOAT_TOLERANCE**0.5
    correlation = np.where(
        np.outer(varying, varying),
        covariance / (np.outer(stddev, stddev) + _EPSILON),
        0,
    ).clip(0, 1)
    factors, max_delta = initial_factors, np.inf
    while max_delta > _TOLERANCE * factors.max():
        update_ratio = (
            factors @ correlation / (factors @ factors.T @ factors + _EPSILON)
        )
        prev_factors = factors
        factors = factors * np.cbrt(update_ratio)
        max_delta = np.abs(factors - prev_factors).max()
    # Add a small fraction of the initial weights so that constant pollutants still have a source.
    signatures = factors * stddev + 1e-6 * initial_factors
    return signatures / signatures.sum(axis=1, keepdims=True)


def fit_source_signatures(
    hourly_df: DataFrame, spike_threshold: float = 10.0
) -> SourceModel:
    """Fit the signatures to the `robust_covariance` of the pollutants over all sites and hours."""
    geometric_means = hourly_df.agg(
        *[F.expm1(F.avg(F.log1p(name))) for name in POLLUTANTS]
    ).first()
    typical_levels = np.array([mean or 1.0 for mean in geometric_means])
    return SourceModel(
        typical_levels,
        factorise(robust_covariance(hourly_df, typical_levels, spike_threshold)),
    )


def fit_source_strengths(values: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Fit source strengths to each hour's measured values by non-negative least squares.

    The optimum is the unconstrained fit on some subset of the sources, and there are few enough to try them all.
    """
    strengths = np.zeros((len(values), len(signatures)))
    nan_patterns = np.isnan(values) @ (1 << np.arange(values.shape[1]))
    rhs = np.nan_to_num(values) @ signatures.T
    masks = _SOURCE_SUBSETS[:, :, None] * _SOURCE_SUBSETS[:, None, :]
    for pattern in np.unique(nan_patterns):
        row_idx = np.flatnonzero(nan_patterns == pattern)
        basis = signatures[:, ~np.isnan(values[row_idx[0]])]
        solutions = rhs[row_idx] @ (
            masks
            * np.linalg.inv(masks * (basis @ basis.T) + _RIDGE * np.eye(len(basis)))
        )
        explained_ss = np.where(
            (solutions >= 0).all(axis=2), (solutions * rhs[row_idx]).sum(axis=2), -1
        )
        strengths[row_idx] = solutions[
            explained_ss.argmax(axis=0), np.arange(len(row_idx))
        ]
    return strengths


def _unmix(values: np.ndarray, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return hourly source strengths and measured-to-modelled ratios (0 where the value is NaN)."""
    strengths = fit_source_strengths(values, signatures) + _RIDGE
    return strengths, np.nan_to_num(values) / (strengths @ signatures)


def _upwind_degrees(strengths: np.ndarray, bearing: np.ndarray) -> np.ndarray:
    """Return the upwind direction, in degrees, associated with above-average strength of each source."""
    has_wind = ~np.isnan(bearing)
    if not has_wind.any():
        return np.full(strengths.shape[1], np.nan)
    centred = strengths[has_wind] - strengths[has_wind].mean(axis=0)
    return (
        np.degrees(
            np.arctan2(
                np.sin(bearing[has_wind]) @ centred, np.cos(bearing[has_wind]) @ centred
            )
        )
        % 360
    )


def apportion(hourly_df: DataFrame, model: SourceModel) -> DataFrame:
    """Compute each source's `mean_contribution` (micrograms per cubic metre) and `share` by site and pollutant.

    `hourly_df` is the hourly series joined with weather data. `upwind_deg` is a rough bearing
    from the site to the source, and is null without valid wind data. `assumed` flags tracer
    pollutants, whose shares are fixed by the model rather than estimated.
    """

    def apportion_site(site_pdf: pd.DataFrame) -> pd.DataFrame:
        values = site_pdf[list(POLLUTANTS)].to_numpy()
        hour_counts = (~np.isnan(values)).sum(axis=0)
        strengths, ratios = _unmix(values / model.typical, model.signatures)
        means = (
            model.signatures
            * (strengths.T @ ratios)
            * model.typical
            / np.maximum(hour_counts, 1)
        )
        source_idx, pollutant_idx = np.indices(means.shape).reshape(2, -1)
        return pd.DataFrame(
            {
                "location": site_pdf["location"].iloc[0],
                "pollutant": np.take(POLLUTANTS, pollutant_idx),
                "source": np.take(list(SOURCE_MARKERS), source_idx),
                "hours": hour_counts[pollutant_idx],
                "mean_contribution": means[source_idx, pollutant_idx],
                "upwind_deg": _upwind_degrees(
                    strengths, site_pdf["bearing"].to_numpy()
                )[source_idx],
            }
        )

    by_site = hourly_df.select(
        "location", *POLLUTANTS, F.radians(wind_bearing()).alias("bearing")
    ).groupBy("location")
    total = F.sum("mean_contribution").over(Window.partitionBy("location", "pollutant"))
    contributions_df = by_site.applyInPandas(
        apportion_site, _CONTRIBUTIONS_SCHEMA
    ).where(F.col("hours") > 0)
    is_tracer = ~F.col("pollutant").isin(*SHARED_POLLUTANTS)
    return contributions_df.withColumns(
        {"share": F.try_divide("mean_contribution", total), "assumed": is_tracer}
    )
