"""Readers for common job inputs. Selecting fewer pollutants reduces the data scanned and shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators.series import daily_site_series, hourly_site_series
from hazemill.operators.sites import get_geolocated_sites
from hazemill.operators.staging import (
    stage_readings,
    cast_timestamped_readings,
    cast_readings,
)
from hazemill.schemas import POLLUTANTS, STAGED_READING
from hazemill.session import configure_task_sizes
from hazemill.sources.datasets import scan_source, get_stored_bytes

# Default cutoff for jobs that split historical from recent data: 2024-03-06 00:00 UTC.
RECENT_SINCE = 1709683200

# Config key for a fact table in the catalog. If set, analytics jobs read it instead of restaging the raw rows.
FACT_SETTING = "spark.hazemill.fact"


def read_raw(spark: SparkSession, source: str) -> DataFrame:
    """Read all raw rows and size the session's tasks for the input (see `configure_task_sizes`)."""
    configure_task_sizes(spark, get_stored_bytes(spark, "raw_readings", source))
    return scan_source(spark, "raw_readings", source)


def read_typed_raw(spark: SparkSession, source: str) -> DataFrame:
    """Read the typed raw rows, or the fact table if one is configured.

    Their counts give an upper bound on the size of any group of staged readings, without the staging shuffle.
    """
    return (
        read_staged(spark, source)
        if spark.conf.get(FACT_SETTING, None)
        else cast_readings(read_raw(spark, source))
    )


def read_staged(
    spark: SparkSession, source: str, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Return one row per reading from the configured fact table, falling back to staging the raw rows."""
    if fact_table_name := spark.conf.get(FACT_SETTING, None):
        return (
            spark.table(fact_table_name)
            .select(*STAGED_READING)
            .drop(*set(POLLUTANTS).difference(pollutants))
        )
    return stage_readings(read_raw(spark, source), pollutants)


def read_hourly(
    spark: SparkSession, source: str, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Return one row per site and hour."""
    return hourly_site_series(read_staged(spark, source, pollutants))


def read_site_hours(spark: SparkSession, source: str) -> DataFrame:
    """Return the (site, hour) keys of `read_hourly`. Deduplication is not needed, which saves a shuffle."""
    readings_df = (
        read_staged(spark, source)
        if spark.conf.get(FACT_SETTING, None)
        else cast_timestamped_readings(read_raw(spark, source))
    )
    return hourly_site_series(readings_df).select("location", "hour_start")


def read_daily(
    spark: SparkSession, source: str, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Return one row per site, day and pollutant, for days with sufficient hourly coverage."""
    return daily_site_series(read_hourly(spark, source, pollutants))


def read_responses(spark: SparkSession, source: str) -> DataFrame:
    """Read the API call log. Bodies compress so well that even a small file is worth repartitioning across all cores."""
    responses_df = scan_source(spark, "api_responses", source)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        responses_df
        if responses_df.rdd.getNumPartitions() >= parallelism
        else responses_df.repartition(parallelism, "response_id")
    )


def read_geolocated_sites(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per site that has coordinates."""
    return get_geolocated_sites(scan_source(spark, "sites", source))
