"""Jobs that detect threshold exceedances, pollution episodes and anomalies in each site's hourly series."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.models import covariance
from hazemill.operators import alerts, anomalies
from hazemill.plans import inputs
from hazemill.sources.datasets import scan_source


def threshold_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return one alert per site, day and configured limit that the trailing mean exceeds."""
    return alerts.threshold_alerts(
        inputs.read_hourly(spark, source), scan_source(spark, "alert_limits", source)
    )


def pollution_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Find continuous periods of high PM2.5 at each site, with their duration and peak."""
    return alerts.pollution_episodes(inputs.read_hourly(spark, source, ["pm2_5"]))


def spike_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Detect hourly values far above the site's baseline from the preceding week."""
    return anomalies.spike_anomalies(inputs.read_hourly(spark, source))


def stuck_values(spark: SparkSession, source: str) -> DataFrame:
    """Detect feeds that report the same concentration for six hours or more."""
    return anomalies.stuck_values(inputs.read_hourly(spark, source))


def level_shift_alarms(spark: SparkSession, source: str) -> DataFrame:
    """Detect sustained increases and decreases in each site's nitrogen dioxide level."""
    return anomalies.level_shift_alarms(inputs.read_hourly(spark, source, ["no2"]))


def multivariate_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Detect hours whose combination of pollutant values is an outlier for the site."""
    return covariance.multivariate_anomalies(
        inputs.read_hourly(spark, source, covariance.INDEX_POLLUTANTS)
    )
