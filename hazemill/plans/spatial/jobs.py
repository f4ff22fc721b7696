"""Jobs that analyse spatial relationships between geolocated sites."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators import neighbours, regions
from hazemill.plans import inputs


def nearest_sites(spark: SparkSession, source: str) -> DataFrame:
    """Find each site's three nearest neighbours within 25 km."""
    return neighbours.nearest_sites(inputs.read_geolocated_sites(spark, source))


def pollution_map(spark: SparkSession, source: str) -> DataFrame:
    """Interpolate monthly PM2.5 levels from the sites onto a map grid."""
    return neighbours.build_pollution_map(
        inputs.read_hourly(spark, source, ["pm2_5"]),
        inputs.read_geolocated_sites(spark, source),
    )


def neighbour_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Compare each site's daily PM2.5 with nearby sites to distinguish local sources or faults from regional haze."""
    return neighbours.neighbour_outliers(
        inputs.read_daily(spark, source, ["pm2_5"]),
        inputs.read_geolocated_sites(spark, source),
    )


def regional_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Group polluted site-days that are close in space and time into regional episodes."""
    return regions.regional_episodes(
        inputs.read_daily(spark, source, ["pm2_5"]),
        inputs.read_geolocated_sites(spark, source),
    )


def redundant_site_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find groups of nearby sites with correlated pollution levels, where fewer API calls would suffice."""
    return regions.redundant_site_groups(
        inputs.read_daily(spark, source, ["pm2_5"]),
        inputs.read_geolocated_sites(spark, source),
    )
