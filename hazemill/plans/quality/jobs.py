"""Jobs that validate the readings and report data quality issues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.operators import approximate, audit, quality
from hazemill.plans import inputs
from hazemill.sources.datasets import scan_source
from hazemill.sources.tables import LOAD_SKETCHES
from hazemill.sources.warehouse import Warehouse


def quality_suite(
    spark: SparkSession,
    source: str,
    staging_checks: Sequence[quality.Check] = quality.STAGING_CHECKS,
    fact_checks: Sequence[quality.Check] = quality.FACT_CHECKS,
) -> DataFrame:
    """Run the checks on each site's staged readings and on the fact rows, reporting pass, warn or error.

    The CLI exits with status 1 if a check with severity "error" fails. From Python,
    pass the result to `quality.raise_on_error`.
    """
    staged_df = inputs.read_staged(spark, source)
    locations_df = inputs.read_raw(spark, source).select("location").distinct()
    staging_results_df, fact_results_df = quality.run_suites(
        staged_df, staging_checks, fact_checks, locations_df
    )
    staging_results_df = staging_results_df.select(F.lit("staging").alias("model"), "*")
    return staging_results_df.unionByName(
        fact_results_df.withColumn("model", F.lit("fact")), allowMissingColumns=True
    )


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find readings that were loaded more than once, distinguishing identical from conflicting duplicates."""
    return audit.find_duplicate_keys(inputs.read_raw(spark, source))


def check_accepted_aqi(spark: SparkSession, source: str) -> DataFrame:
    """Find AQI values outside the range 1 to 5 in each site's staged readings."""
    staged_df = inputs.read_staged(spark, source, pollutants=())
    return quality.failing_values(
        staged_df,
        quality.ACCEPTED_AQI,
        by=["location"],
        details=audit.time_span_aggregates(),
    )


def check_row_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return every fact row that fails a not-null or not-zero check, once per failed check."""
    violations_df = quality.failing_rows(
        inputs.read_staged(spark, source), quality.FACT_CHECKS
    )
    return violations_df.select(
        "measurementid", "check_name", "column_name", "location", "measurement_time"
    )


def staging_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each site's raw rows as dropped, superseded or staged, and count failed casts."""
    return audit.reconcile_staging(inputs.read_raw(spark, source))


def source_freshness(spark: SparkSession, source: str) -> DataFrame:
    """Flag sites whose raw data is more than six hours old or was never loaded."""
    return audit.source_freshness(
        inputs.read_raw(spark, source), scan_source(spark, "sites", source)
    )


def data_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Report actual versus expected hours and the number of complete days, per site and month."""
    return audit.data_completeness(inputs.read_site_hours(spark, source))


def arrival_lag(spark: SparkSession, source: str) -> DataFrame:
    """Report the arrival lag of each load's new readings and how many a high-water-mark refresh would miss."""
    return audit.arrival_lag(inputs.read_raw(spark, source))


def coordinate_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find reading coordinates that are more than 1 km from the site's listed coordinates."""
    return audit.coordinate_drift(
        inputs.read_staged(spark, source, pollutants=()),
        inputs.read_geolocated_sites(spark, source),
    )


def approx_distinct_readings(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the number of distinct readings loaded per day, per month and overall from stored daily sketches."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sketches_df = warehouse.materialize_table(
        approximate.daily_load_sketches(inputs.read_raw(spark, source)), LOAD_SKETCHES
    )
    return approximate.estimate_distinct_readings(sketches_df)


def approx_raw_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every raw table column with an exact null count and range, and an approximate distinct count."""
    return approximate.profile_columns(inputs.read_raw(spark, source))
