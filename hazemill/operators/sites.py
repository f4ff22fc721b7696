"""Validation and deduplication of the manually maintained site list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.geo import is_position


def get_listed_locations(sites: DataFrame) -> DataFrame:
    """Return the distinct non-null site names, regardless of whether their coordinates are valid."""
    return sites.select("location").dropna().distinct()


def resolve_sites(sites: DataFrame) -> DataFrame:
    """Deduplicate sites by name. Status is `ok` for a unique valid position, otherwise `conflict` or `no_position`."""
    position = F.when(
        is_position("latitude", "longitude"), F.struct("latitude", "longitude")
    )
    position_bounds = (
        sites.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.count("*").alias("listed_rows"),
            F.min(position).alias("least"),
            F.max(position).alias("greatest"),
        )
    )
    has_unique_position = F.col("least") == F.col("greatest")
    return position_bounds.select(
        "location",
        "listed_rows",
        F.when(has_unique_position, "ok")
        .when(F.col("least").isNull(), "no_position")
        .otherwise("conflict")
        .alias("status"),
        F.when(has_unique_position, F.col("least.latitude")).alias("latitude"),
        F.when(has_unique_position, F.col("least.longitude")).alias("longitude"),
    )


def get_geolocated_sites(sites: DataFrame) -> DataFrame:
    """Return the name and coordinates of each site that has exactly one valid position."""
    return (
        resolve_sites(sites)
        .filter(F.col("status") == "ok")
        .select("location", "latitude", "longitude")
    )


def get_invalid_site_rows(sites: DataFrame) -> DataFrame:
    """Return the rows that need manual correction, each with a `reason`."""
    reason = F.when(F.col("location").isNull(), "no_name").when(
        ~is_position("latitude", "longitude"), "no_position"
    )
    return sites.withColumn("reason", reason).filter(F.col("reason").isNotNull())
