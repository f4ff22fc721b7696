"""Network-wide PCA and per-site multivariate anomaly detection, both on ln(1 + x) concentrations."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.measures import FLOAT_TOLERANCE
from hazemill.functions.times import epoch_hour_to_timestamp
from hazemill.operators.frames import get_pollutant_columns
from hazemill.operators.series import with_hour
from hazemill.session import create_local_df

# The pollutants that the air quality index is defined on.
INDEX_POLLUTANTS = ("co", "no2", "o3", "so2", "pm2_5", "pm10")

MIN_EIGENVALUE = 1e-9

_LOADINGS_SCHEMA = {
    "component": "int",
    "pollutant": "string",
    "loading": "double",
    "explained_share": "double",
    "site_hours": "bigint",
}


def covariance_matrix(df: DataFrame) -> tuple[int, np.ndarray]:
    """Compute the row count and covariance matrix in a single aggregation, excluding rows with nulls.

    For numerical stability, values should be small (e.g. log-transformed). Constant columns have exactly 0 variance.
    """
    columns = df.columns
    stats_df = df.dropna().agg(
        F.count("*"),
        F.array(*[F.max(c) - F.min(c) > FLOAT_TOLERANCE for c in columns]),
        F.array(*[F.avg(c) for c in columns]),
        F.array(
            *[
                F.avg(F.col(a) * F.col(b))
                for a, b in combinations_with_replacement(columns, 2)
            ]
        ),
    )
    n_rows, varying, means, products = stats_df.first()
    second_moments = np.zeros((len(columns), len(columns)))
    upper_idx = np.triu_indices(len(columns))
    if n_rows == 0:
        return n_rows, second_moments
    second_moments[upper_idx] = second_moments.T[upper_idx] = products
    return n_rows, (second_moments - np.outer(means, means)) * np.outer(
        varying, varying
    )


def principal_components(hourly_df: DataFrame, n_components: int = 3) -> DataFrame:
    """Return the leading eigenvectors of the pollutant correlation matrix, using hours with no missing values.

    Each vector's sign is chosen so that its largest-magnitude entry is positive. Returns an
    empty DataFrame if any pollutant is constant or there are too few hours.
    """
    pollutants = get_pollutant_columns(hourly_df)
    n_hours, covariance = covariance_matrix(
        hourly_df.select([F.log1p(c).alias(c) for c in pollutants])
    )
    if n_hours <= len(pollutants) or np.diag(covariance).min() <= 0:
        return create_local_df(hourly_df.sparkSession, [], _LOADINGS_SCHEMA)

    stddevs = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(stddevs, stddevs), UPLO="U"
    )
    loadings = []
    for component in range(1, n_components + 1):
        vector, var_ratio = eigenvectors[:, -component], eigenvalues[-component] / len(
            pollutants
        )
        vector = vector * np.sign(vector[np.abs(vector).round(12).argmax()])
        loadings += [
            (component, c, loading, var_ratio, n_hours)
            for c, loading in zip(pollutants, vector, strict=True)
        ]
    return create_local_df(hourly_df.sparkSession, loadings, _LOADINGS_SCHEMA)


def multivariate_anomalies(
    hourly_df: DataFrame, min_hours: int = 100, min_score: float = 30.0
) -> DataFrame:
    """Return the hours whose squared Mahalanobis distance from the site mean exceeds `min_score`.

    Each worker loads one site's hourly series at a time: about 0.5 MB per year, regardless of raw data volume.
    """
    pollutants = get_pollutant_columns(hourly_df)

    def score_site(site_pdf: pd.DataFrame) -> pd.DataFrame:
        if len(site_pdf) < min_hours:
            return pd.DataFrame()
        log_values = np.log1p(site_pdf[pollutants].to_numpy())
        eigenvalues, eigenvectors = np.linalg.eigh(np.cov(log_values, rowvar=False))
        if eigenvalues[0] < MIN_EIGENVALUE:
            return pd.DataFrame()
        scores = (
            ((log_values - log_values.mean(axis=0)) @ eigenvectors) ** 2 / eigenvalues
        ).sum(axis=1)
        is_anomaly = scores > min_score
        return site_pdf.loc[is_anomaly, ["location", "hour"]].assign(
            score=scores[is_anomaly], fitted_hours=len(site_pdf)
        )

    by_site = (
        with_hour(hourly_df)
        .dropna(subset=pollutants)
        .select("location", "hour", *pollutants)
        .groupBy("location")
    )
    anomalies_df = by_site.applyInPandas(
        score_site, "location string, hour bigint, score double, fitted_hours bigint"
    )
    return anomalies_df.select(
        "location",
        epoch_hour_to_timestamp("hour").alias("hour_start"),
        "score",
        "fitted_hours",
    )
