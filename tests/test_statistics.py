"""Test jobs that cannot be expressed in SQL against NumPy reference calculations on the same rows."""

import itertools
import statistics

import numpy as np
import pandas as pd
import pytest

from hazemill.models import covariance, network_index, trends
from hazemill.operators import anomalies
from hazemill.operators.correlation import pairwise_pearson
from hazemill.plans import inputs
from hazemill.plans.alerts import jobs as alerts
from hazemill.plans.learning import jobs as learning
from hazemill.schemas import POLLUTANTS
from tests.compare import assert_same_rows, run_reference_sql
from tests.rows import (
    make_arrow_table,
    make_daily_df,
    hour_at,
    make_hourly_df,
    collect_sorted_rows,
)


@pytest.fixture(params=["small", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def hourly(source) -> pd.DataFrame:
    return (
        run_reference_sql("hourly_site_series", source)
        .to_pandas()
        .sort_values("hour_start")
    )


def assert_rows_equal(actual_df, expected_rows: list[tuple]):
    assert expected_rows
    assert_same_rows(actual_df, make_arrow_table(expected_rows, dict(actual_df.dtypes)))


def test_level_shift_alarms(spark, source, hourly, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    expected_rows = []
    for location, site_pdf in hourly.dropna(subset="no2").groupby("location"):
        if len(site_pdf) < 48 or site_pdf.no2.std() <= 0.001:
            continue
        cusums = {"up": 0, "down": 0}
        alarm_counter = itertools.count(1)
        for hour_start, z in zip(
            site_pdf.hour_start,
            (site_pdf.no2 - site_pdf.no2.mean()) / site_pdf.no2.std(),
            strict=True,
        ):
            cusums = {
                "up": max(0, cusums["up"] + z - 0.5),
                "down": max(0, cusums["down"] - z - 0.5),
            }
            direction = max(cusums, key=cusums.get)
            if cusums[direction] > 10:
                expected_rows.append(
                    (
                        location,
                        hour_start,
                        next(alarm_counter),
                        direction,
                        cusums[direction],
                    )
                )
                cusums = {"up": 0, "down": 0}
    assert_rows_equal(alerts.level_shift_alarms(spark, source), expected_rows)


def test_short_and_flat_series_raise_no_alarm(spark):
    series_by_site = {
        "short": {"no2": [1.0] * 24 + [90.0] * 23},
        "flat": {"no2": [5.0] * 100 + [5.001] * 100},
    }
    assert anomalies.level_shift_alarms(make_hourly_df(spark, series_by_site)).isEmpty()


def test_extreme_outlier_does_not_reduce_precision_of_later_baselines(spark):
    baseline_values = [100.0, 100.01] * 100
    spikes_df = anomalies.spike_anomalies(
        make_hourly_df(spark, {"A": {"co": [1e150, *baseline_values, 101.0]}})
    )
    z_score = (101 - statistics.mean(baseline_values[-168:])) / statistics.stdev(
        baseline_values[-168:]
    )
    assert collect_sorted_rows(
        spikes_df, "hour_start", "baseline_hours", "z_score"
    ) == [(hour_at(201), 168, pytest.approx(z_score))]


def test_multivariate_anomalies(spark, source, hourly):
    pollutants = list(covariance.INDEX_POLLUTANTS)
    expected_rows = []
    for location, site_pdf in hourly.dropna(subset=pollutants).groupby("location"):
        log_values = np.log1p(site_pdf[pollutants])
        if len(site_pdf) >= 100:
            centred = (log_values - log_values.mean()).to_numpy()
            squared_mahalanobis = np.einsum(
                "ij,jk,ik->i", centred, np.linalg.inv(log_values.cov()), centred
            )
            hourly_scores = zip(site_pdf.hour_start, squared_mahalanobis, strict=True)
            expected_rows += [
                (location, hour_start, score, len(site_pdf))
                for hour_start, score in hourly_scores
                if score > 30
            ]
    assert_rows_equal(alerts.multivariate_anomalies(spark, source), expected_rows)


def test_site_with_singular_covariance_is_skipped(spark):
    values = [1.0, 2.0] * 100 + [1e6]
    assert covariance.multivariate_anomalies(
        make_hourly_df(spark, {"A": {"co": values, "no2": values}})
    ).isEmpty()


def test_pollutant_components(spark, source, hourly):
    log_values = np.log1p(hourly[list(POLLUTANTS)].dropna())
    _, singular_values, components = np.linalg.svd(
        (log_values - log_values.mean()) / log_values.std(ddof=0), full_matrices=False
    )
    expected_rows = [
        (
            index + 1,
            pollutant,
            loading,
            singular_values[index] ** 2 / len(log_values) / 8,
            len(log_values),
        )
        for index, component in enumerate(components[:3])
        for pollutant, loading in zip(
            POLLUTANTS, component * np.sign(max(component, key=abs)), strict=True
        )
    ]
    assert_rows_equal(learning.pollutant_components(spark, source), expected_rows)


def test_constant_pollutant_yields_no_principal_components(spark):
    series = {"co": list(range(50)), "no": [7.0] * 50, "no2": [1.0, 3.0] * 25}
    assert covariance.principal_components(
        make_hourly_df(spark, {"A": series})
    ).isEmpty()


def test_correlations_of_nearly_constant_series():
    sine_wave = np.sin(np.arange(50.0))
    with_spike = np.append(sine_wave[:-1], 1e15)
    negated_with_nan = np.append(-sine_wave[:-1], np.nan)
    other_series = np.array(
        [1e9 + sine_wave, np.full(50, 0.1), negated_with_nan, np.full(50, np.nan)]
    )
    overlap_counts, correlation = pairwise_pearson(
        np.array([sine_wave, with_spike]), other_series, min_shared=2
    )
    assert overlap_counts[0].tolist() == [50, 50, 49, 0]
    np.testing.assert_allclose(correlation[0], [1, np.nan, -1, np.nan], rtol=1e-9)
    assert correlation[1, 2] == pytest.approx(-1)


@pytest.mark.parametrize("dates_in_matrix", [network_index.MAX_DATES_IN_MATRIX, 0])
def test_network_daily_index(spark, source, dates_in_matrix):
    daily_pdf = (
        run_reference_sql("daily_site_series", source)
        .to_pandas()
        .query("pollutant == 'pm2_5' and daily_mean > 0")
    )
    site_dummies = pd.get_dummies(daily_pdf.location)
    date_dummies = pd.get_dummies(daily_pdf.date)
    design_matrix = np.hstack([site_dummies, date_dummies])
    ridge_penalty = np.eye(site_dummies.shape[1], design_matrix.shape[1])
    effects = np.linalg.lstsq(
        np.vstack([design_matrix, ridge_penalty]),
        [*np.log(daily_pdf.daily_mean), *[0] * len(ridge_penalty)],
    )[0]
    by_date = daily_pdf.groupby("date").daily_mean
    expected_rows = list(
        zip(
            date_dummies.columns,
            by_date.size(),
            by_date.mean(),
            np.exp(effects[len(ridge_penalty) :]),
            strict=True,
        )
    )
    daily_df = inputs.read_daily(spark, source, ["pm2_5"])
    assert_rows_equal(
        network_index.network_daily_index(daily_df, dates_in_matrix=dates_in_matrix),
        expected_rows,
    )


def test_adjusted_index_is_stable_when_high_pollution_site_is_added(spark):
    daily_means_by_site = {
        "clean": dict.fromkeys(range(80), 10.0),
        "dirty": dict.fromkeys(range(40, 80), 90.0),
    }
    first_day, *_, last_day = sorted(
        network_index.network_daily_index(
            make_daily_df(spark, daily_means_by_site)
        ).collect()
    )
    assert last_day.plain_mean == 5 * first_day.plain_mean
    assert last_day.adjusted_index < 1.1 * first_day.adjusted_index


@pytest.mark.parametrize("length", [2, 3, 60, 62])
@pytest.mark.parametrize("distinct_values", [1, 3, 10**6])
def test_low_memory_median_slope_matches_brute_force(length, distinct_values):
    rng = np.random.default_rng(length)
    days = rng.permutation(200)[:length]
    values = rng.integers(distinct_values, size=length).astype(float)
    slopes = [
        (values[j] - values[i]) / (days[j] - days[i])
        for i, j in itertools.combinations(range(length), 2)
    ]
    assert trends.median_slope(days, values, days_in_memory=0) == statistics.median(
        slopes
    )
