"""Evaluate ML models on held-out readings or synthetic series with known ground truth."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazemill.models import apportionment, clusters, prediction
from hazemill.models.covariance import INDEX_POLLUTANTS
from hazemill.plans import inputs
from hazemill.plans.inputs import RECENT_SINCE
from hazemill.plans.learning import jobs
from hazemill.schemas import POLLUTANTS
from tests.compare import assert_same_rows, run_reference_sql
from tests.rows import (
    make_df,
    hour_at,
    make_hourly_df,
    to_utc_datetime,
    collect_sorted_rows,
)

CUTOFF = pd.Timestamp(RECENT_SINCE, unit="s")
WEATHER = {
    "temp_c": "double",
    "humidity_pct": "int",
    "wind_speed": "double",
    "wind_deg": "int",
    "rain_mm": "double",
}


def to_pandas_df(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def is_valid(values):
    return np.isfinite(values) & (values >= 0)


def create_hourly_weather_df(spark, columns: dict):
    """Build a consecutive hourly series for one site from equal-length pollutant and weather arrays."""
    rows = pd.DataFrame(columns).to_dict("records")
    schema = {
        "location": "string",
        "hour_start": "timestamp",
        "report_id": "bigint",
        **WEATHER,
    }
    hourly_rows = [
        row | {"location": "A", "hour_start": hour_at(n), "report_id": n}
        for n, row in enumerate(rows)
    ]
    return make_df(
        spark,
        hourly_rows,
        schema | {name: "double" for name in POLLUTANTS if name in columns},
    )


@pytest.fixture(params=["medium", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def staged(source):
    return (
        run_reference_sql("stage_readings", source)
        .to_pandas()
        .dropna(subset="measurement_time")
    )


def test_classifier_beats_majority_class_baseline(spark, source, staged):
    complete_pdf = staged[is_valid(staged[list(POLLUTANTS)]).all(axis=1)]
    is_training = (complete_pdf.measurement_time < CUTOFF) & complete_pdf.aqi.between(
        1, 5
    )
    result = to_pandas_df(jobs.aqi_classifier(spark, source))
    assert sorted(result.measurementid) == sorted(
        complete_pdf[~is_training].measurementid
    )
    assert result.predicted_aqi.between(1, 5).all()
    labelled_pdf = result.dropna(subset="aqi")
    assert (labelled_pdf.aqi != labelled_pdf.predicted_aqi).mean() < 0.25 * (
        labelled_pdf.aqi != complete_pdf[is_training].aqi.mode()[0]
    ).mean()


def test_imputation_beats_median_baseline(spark, source, staged):
    is_training = (staged.measurement_time < CUTOFF) & is_valid(staged.pm2_5)
    result = to_pandas_df(jobs.pm2_5_imputation(spark, source))
    assert sorted(result.measurementid) == sorted(staged[~is_training].measurementid)
    assert is_valid(result.estimated_pm2_5).all()
    baseline_mae = (result.pm2_5 - staged[is_training].pm2_5.median()).abs().mean()
    assert (result.pm2_5 - result.estimated_pm2_5).abs().mean() < 0.7 * baseline_mae


def test_forecast_beats_median_and_persistence_baselines(spark, medium):
    hourly_pdf = (
        run_reference_sql("hourly_site_series", medium)
        .to_pandas()
        .dropna(subset="pm2_5")
    )
    actuals = hourly_pdf.set_index(
        ["location", hourly_pdf.hour_start.dt.tz_localize("UTC")]
    ).pm2_5
    result = to_pandas_df(jobs.pm2_5_forecast(spark, medium))
    assert (
        len(result) == (hourly_pdf.hour_start >= CUTOFF).sum()
        and is_valid(result.forecast_pm2_5).all()
    )
    assert (result.target_hour - result.issued_hour == pd.Timedelta(hours=24)).all()
    target_index = pd.MultiIndex.from_frame(result[["location", "target_hour"]])
    np.testing.assert_allclose(result.actual_pm2_5, actuals.reindex(target_index))

    def compute_msle(forecast) -> float:
        return ((np.log1p(forecast) - np.log1p(result.actual_pm2_5)) ** 2).mean()

    median = hourly_pdf[hourly_pdf.hour_start < CUTOFF].pm2_5.median()
    assert compute_msle(result.forecast_pm2_5) < 0.9 * min(
        compute_msle(median), compute_msle(result.current_pm2_5)
    )


def test_forecast_ignores_data_after_issue_time(spark, awkward):
    hourly_df = inputs.read_hourly(spark, awkward, ["pm2_5"])
    issue_time = F.lit(to_utc_datetime(RECENT_SINCE + 3 * 3600))
    altered_df = hourly_df.withColumn(
        "pm2_5",
        F.when(F.col("hour_start") > issue_time, 999.0).otherwise(F.col("pm2_5")),
    )
    forecasts = [
        prediction.forecast_pm2_5(df, RECENT_SINCE).drop("actual_pm2_5")
        for df in (hourly_df, altered_df)
    ]
    assert_same_rows(
        *[df.where(F.col("issued_hour") <= issue_time) for df in forecasts]
    )


@pytest.mark.parametrize(
    ("model", "target"),
    [(prediction.classify_aqi, "aqi"), (prediction.impute_pm2_5, "pm2_5")],
)
def test_holdout_targets_do_not_leak_into_model(spark, awkward, model, target):
    staged_df = inputs.read_staged(spark, awkward)
    is_holdout = F.col("measurement_time") >= F.lit(to_utc_datetime(RECENT_SINCE))
    altered_df = staged_df.withColumn(
        target, F.when(is_holdout, 5).otherwise(F.col(target))
    )
    assert_same_rows(
        model(altered_df, RECENT_SINCE).drop(target),
        model(staged_df, RECENT_SINCE).drop(target),
    )


def test_models_return_valid_predictions_without_training_data(spark, awkward):
    for job in (jobs.aqi_classifier, jobs.pm2_5_imputation, jobs.pm2_5_forecast):
        predictions = to_pandas_df(job(spark, awkward, train_until=-(10**11))).iloc[
            :, -1
        ]
        assert len(predictions) and is_valid(predictions).all()


def test_clusters_are_compact_and_deterministic(spark, medium, settings):
    hourly_pdf = run_reference_sql("hourly_site_series", medium).to_pandas()
    profiles = np.log1p(
        hourly_pdf.groupby("location")[list(INDEX_POLLUTANTS)].mean()
    ).dropna()
    profiles = (profiles - profiles.mean()) / profiles.std(ddof=0)
    first_run = jobs.site_clusters(spark, medium).toArrow()
    result = first_run.to_pandas().set_index("location").loc[profiles.index]
    centroids = profiles.groupby(result.cluster_id).mean().loc[range(4)].to_numpy()
    squared_distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.cluster_id).all()
    assert squared_distances.min(axis=1).sum() < 0.35 * profiles.size
    assert (result.cluster_size == result.groupby("cluster_id").transform("size")).all()

    settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(jobs.site_clusters(spark, medium), first_run)


@pytest.mark.parametrize(
    "levels", [[5.0], [5.0] * 3, [5.0, 6.0], [*[5.0] * 60, 5.001, 5.002, 900.0]]
)
def test_up_to_four_distinct_profiles_form_separate_clusters(spark, levels):
    hourly_df = make_hourly_df(
        spark,
        {f"site {n}": {"co": [level], "no2": [1.0]} for n, level in enumerate(levels)},
    )
    sizes = collect_sorted_rows(
        clusters.cluster_sites(hourly_df).drop("location").distinct()
    )
    assert [cluster_id for cluster_id, _ in sizes] == list(range(len(set(levels))))
    assert sorted(size for _, size in sizes) == sorted(
        levels.count(level) for level in set(levels)
    )


@pytest.mark.parametrize("seed", range(8))
def test_apportionment_of_overlapping_sources_with_nulls_and_outliers(spark, seed):
    signatures = np.array(
        [
            [100, 10, 20, 0, 0, 6, 6, 0],
            [40, 0, 8, 0, 10, 3, 5, 0],
            [0, 0, 0, 0, 0, 4, 5, 4],
            [0, 0, 0, 0, 0, 14, 18, 0],
            [100, 0, 0, 50, 0, 0, 0, 0],
        ]
    )
    rng = np.random.default_rng(seed)
    strengths = rng.exponential(size=(8760, len(signatures)))
    concentrations = strengths @ signatures
    # In the training data, every hour is missing one pollutant and a few contain an extreme outlier.
    corrupted = concentrations.copy()
    corrupted[
        np.arange(len(concentrations)),
        rng.integers(len(POLLUTANTS), size=len(concentrations)),
    ] = np.nan
    corrupted[:3, 0] = 1e9
    clean, corrupted = (
        create_hourly_weather_df(spark, dict(zip(POLLUTANTS, x.T, strict=True)))
        for x in (concentrations, corrupted)
    )

    result = to_pandas_df(
        apportionment.apportion(
            clean, apportionment.fit_source_signatures(corrupted.replace(np.nan, None))
        )
    )
    shares = result.pivot(index="source", columns="pollutant", values="share")
    true_contributions = strengths.mean(axis=0)[:, None] * signatures
    estimated_shares = shares.loc[list(apportionment.SOURCE_MARKERS), list(POLLUTANTS)]
    np.testing.assert_allclose(
        estimated_shares, true_contributions / true_contributions.sum(axis=0), atol=0.06
    )
    assert set(result[result.assumed].pollutant) == {"no", "o3", "so2", "nh3"}


def test_source_strengths_are_optimal():
    rng = np.random.default_rng(1)
    signatures = rng.random((5, 8)) ** 3
    values = rng.exponential(size=(500, 8))
    values[rng.random(values.shape) < 0.2] = np.nan
    strengths = apportionment.fit_source_strengths(values, signatures)
    gradient = np.nan_to_num(strengths @ signatures - values) @ signatures.T
    assert (
        (strengths >= 0).all()
        and (gradient > -1e-3).all()
        and np.abs(gradient[strengths > 0]).max() < 1e-3
    )


def test_apportionment_recovers_synthetic_sources_and_upwind_direction(spark):
    true_sources = {
        "traffic": [100, 10, 20, 0, 0, 6, 6, 0],
        "industry": [0, 0, 0, 0, 10, 0, 5, 0],
        "farming": [0, 0, 0, 0, 0, 0, 0, 4],
        "regional_haze": [0, 0, 0, 0, 0, 14, 18, 0],
        "background": [100, 0, 0, 50, 0, 0, 0, 0],
    }
    rng, num_days = np.random.default_rng(6), 200
    strengths = np.repeat(
        rng.exponential(size=(num_days, len(true_sources))), 24, axis=0
    )
    bearing = rng.integers(360, size=len(strengths))
    strengths[:, 1] *= 1 + np.cos(np.radians(bearing - 250))
    signatures = np.array(list(true_sources.values()))
    concentrations = dict(zip(POLLUTANTS, (strengths @ signatures).T, strict=True))
    hourly_df = create_hourly_weather_df(
        spark, concentrations | {"wind_speed": 3.0, "wind_deg": bearing}
    )

    result = to_pandas_df(
        apportionment.apportion(
            hourly_df, apportionment.fit_source_signatures(hourly_df)
        )
    )
    shares = result.pivot(index="source", columns="pollutant", values="share").loc[
        list(true_sources), list(POLLUTANTS)
    ]
    true_contributions = strengths.mean(axis=0)[:, None] * signatures
    np.testing.assert_allclose(
        shares, true_contributions / true_contributions.sum(axis=0), atol=0.1
    )
    assert result.query(
        "source == 'industry' and pollutant == 'so2'"
    ).upwind_deg.item() == pytest.approx(250, abs=10)
