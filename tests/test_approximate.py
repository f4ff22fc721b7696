"""Check that sketches and samples match exact results within their documented error bounds."""

import numpy as np
import pytest

from hazemill.operators.approximate import SCALE_PERCENTILES, stratified_sample
from hazemill.plans import inputs
from hazemill.plans.quality import jobs as quality
from hazemill.plans.reports import jobs as reports
from hazemill.schemas import RAW_READING
from tests.compare import assert_same_rows, run_sql, run_reference_sql


@pytest.fixture(params=["medium", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, source):
    groups = {}
    for row in run_reference_sql("valid_values", source).to_pylist():
        for month in (row["measurement_time"].date().replace(day=1), None):
            groups.setdefault((row["pollutant"], month), []).append(row["value"])
    estimates = reports.approx_percentiles(spark, source).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = np.array(groups[row.pollutant, row.month_start])
        assert row.readings == len(values)
        assert values.min() <= row.p50 <= row.p90 <= row.p99 <= values.max()
        for name, fraction in SCALE_PERCENTILES.items():
            assert (values < row[name]).sum() <= (fraction + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (fraction - 0.005) * len(values) - 1


def test_approx_distinct_counts_are_within_tolerance_per_period(spark, source):
    keys_by_period = {}
    for row in run_sql(
        "FROM raw_readings WHERE lon || lat || time IS NOT NULL", source
    ).to_pylist():
        date = np.datetime64(row["ingest_seq"], "s").item().date()
        for period in (("day", date), ("month", date.replace(day=1)), ("total", None)):
            keys_by_period.setdefault(period, []).append(
                (row["location"], row["lon"], row["lat"], row["time"])
            )
    estimates = {
        tuple(row[:2]): tuple(row[2:])
        for row in quality.approx_distinct_readings(spark, source).collect()
    }
    assert estimates == {
        period: (len(keys), approx_count(len(set(keys))))
        for period, keys in keys_by_period.items()
    }


def test_approx_raw_profile_matches_exact_column_stats(spark, source):
    profile = {
        column: stats
        for column, *stats in quality.approx_raw_profile(spark, source).collect()
    }
    assert profile.keys() == RAW_READING.keys()
    for column, data_type in RAW_READING.items():
        finite_expr = (
            "NULL"
            if data_type == "string"
            else f"if(isfinite({column}::DOUBLE), {column}, NULL)"
        )
        agg_exprs = f"count(*), count(*) - count({column}), min({finite_expr}), max({finite_expr}), count(DISTINCT {column})"
        *expected, distinct_count = (
            run_sql(f"SELECT {agg_exprs} FROM raw_readings", source)
            .to_pylist()[0]
            .values()
        )
        assert profile[column] == [*expected, approx_count(distinct_count)]


def test_weighted_sample_represents_every_stratum(spark, source):
    def group_by_stratum(pdf):
        return pdf.groupby(
            ["location", pdf.measurement_time.dt.year, pdf.measurement_time.dt.month]
        )

    staged_pdf = (
        run_reference_sql("stage_readings", source)
        .to_pandas()
        .dropna(subset="measurement_time")
    )
    sample_pdf = reports.dashboard_sample(spark, source).toArrow().to_pandas()
    assert (
        group_by_stratum(sample_pdf).measurementid.nunique().to_dict()
        == group_by_stratum(staged_pdf).size().clip(upper=50).to_dict()
    )
    assert group_by_stratum(sample_pdf).weight.sum().to_dict() == pytest.approx(
        group_by_stratum(staged_pdf).size().to_dict()
    )
    for predicate in (
        lambda pdf: pdf.aqi_category == "Good",
        lambda pdf: pdf.measurement_time.dt.day <= 15,
    ):
        assert np.average(
            predicate(sample_pdf), weights=sample_pdf.weight
        ) == pytest.approx(predicate(staged_pdf).mean(), abs=0.04)


def test_sample_depends_on_seed_not_partitioning(spark, awkward):
    staged_df = inputs.read_staged(spark, awkward)
    sample_df = stratified_sample(staged_df)
    assert_same_rows(stratified_sample(staged_df.repartition(5)), sample_df)
    assert sample_df.drop("weight").exceptAll(staged_df).isEmpty()
    assert (
        not stratified_sample(staged_df, seed=1)
        .join(sample_df, "measurementid", "left_anti")
        .isEmpty()
    )
