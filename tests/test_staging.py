import hashlib

import pytest
from pyspark.sql import functions as F

from hazemill.operators import staging
from hazemill.plans import inputs
from hazemill.plans.warehouse import jobs
from hazemill.schemas import READING, STAGED_READING
from tests.compare import assert_same_rows
from tests.rows import to_utc_datetime, make_raw_df, make_raw_row, collect_sorted_rows


def test_staging_filters_deduplicates_and_casts_readings(spark):
    rows = [
        make_raw_row(time="100", ingest_seq=1, aqi="2", co=0.1),
        make_raw_row(time="100", ingest_seq=2, aqi="3", co=0.2),
        make_raw_row(time="100", lon="10", aqi="5", co=0.3),
        make_raw_row(lon=None, co=0.4),
        make_raw_row(lat=None, co=0.5),
        make_raw_row(time=None, co=0.6),
        make_raw_row(time="abc", aqi="1", co=0.7),
        make_raw_row(time="200", lon="x", aqi="9", co=0.8),
        make_raw_row(time="200", aqi="n/a", co=0.9),
    ]
    staged_df = staging.stage_readings(make_raw_df(spark, rows))
    assert staged_df.dtypes == list(STAGED_READING.items())
    assert collect_sorted_rows(
        staged_df, "co", "lon", "measurement_time", "aqi", "aqi_category"
    ) == [
        (0.2, 10.0, to_utc_datetime(100), 3, "Moderate"),
        (0.3, 10.0, to_utc_datetime(100), 5, "Very Poor"),
        (0.7, 10.0, None, 1, "Good"),
        (0.8, None, to_utc_datetime(200), 9, "EMPTY"),
        (0.9, 10.0, to_utc_datetime(200), None, "EMPTY"),
    ]
    assert (
        collect_sorted_rows(staged_df, "co", "measurementid")[0][1]
        == hashlib.md5(b"Harbour-10.0--10.0-100").hexdigest()
    )


def test_deduplication_breaks_ties_by_aqi_string_then_pollutants(spark):
    rows = [
        make_raw_row(aqi="10", co=9.0),
        make_raw_row(aqi="9", co=None),
        make_raw_row(aqi="9", co=-1.0),
        make_raw_row(aqi=None, co=99.0),
    ]
    assert collect_sorted_rows(
        staging.stage_readings(make_raw_df(spark, rows)), "aqi", "co"
    ) == [(9, -1.0)]


@pytest.mark.parametrize("pollutants", [(), ("no",), ("no2", "pm10")])
def test_pollutant_subset_matches_projection_of_full_read(spark, awkward, pollutants):
    subset_df = inputs.read_staged(spark, awkward, pollutants)
    assert_same_rows(
        subset_df, inputs.read_staged(spark, awkward).select(subset_df.columns)
    )


def test_staging_is_invariant_to_duplicates_and_row_order(spark, awkward):
    raw_df = inputs.read_raw(spark, awkward)
    assert_same_rows(
        staging.stage_readings(raw_df.union(raw_df).repartition(7)),
        staging.stage_readings(raw_df),
    )


def test_limit_applies_per_site_after_deduplication(spark):
    rows = [
        make_raw_row(location=site, time=time)
        for site in "AB"
        for time in ("bad", "30", "10", "10", "20")
    ]
    limited_df = staging.stage_readings(make_raw_df(spark, rows), limit=2)
    assert collect_sorted_rows(limited_df, "location", "measurement_time") == [
        (site, to_utc_datetime(t)) for site in "AB" for t in (10, 20)
    ]


def test_unions_per_site_tables_into_one_raw_table(spark):
    site_df = make_raw_df(spark, [make_raw_row(ingest_seq=5)]).drop("location")
    combined_df = staging.union_locations(
        {"North": site_df.select(*READING), "South": site_df}
    )
    assert collect_sorted_rows(combined_df, "location", "ingest_seq") == [
        ("North", 0),
        ("South", 5),
    ]
    assert staging.stage_readings(combined_df).count() == 2


def test_publishes_staged_view_from_catalog_source(spark, small, warehouse):
    inputs.read_raw(spark, small).write.saveAsTable(
        f"{warehouse.namespace}.raw_readings"
    )
    jobs.stage_readings(spark, f"catalog:{warehouse.namespace}", warehouse)
    site_filter = F.col("location") == inputs.read_raw(spark, small).first().location
    view_df = spark.table(f"{warehouse.namespace}.staged_readings")
    assert_same_rows(
        view_df.filter(site_filter),
        inputs.read_staged(spark, small).filter(site_filter),
    )
