"""Jobs that fit one model over the whole network."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.models import clusters, covariance, network_index, prediction
from hazemill.plans import inputs
from hazemill.plans.inputs import RECENT_SINCE


def aqi_classifier(
    spark: SparkSession, source: str, train_until: int = RECENT_SINCE
) -> DataFrame:
    """Train a classifier on pollutant concentrations to label readings that lack a valid air quality index."""
    return prediction.classify_aqi(inputs.read_staged(spark, source), train_until)


def pm2_5_forecast(
    spark: SparkSession, source: str, train_until: int = RECENT_SINCE
) -> DataFrame:
    """Forecast each site's PM2.5 24 hours ahead and backtest on the hours after the training cutoff."""
    return prediction.forecast_pm2_5(
        inputs.read_hourly(spark, source, ["pm2_5"]), train_until
    )


def pm2_5_imputation(
    spark: SparkSession, source: str, train_until: int = RECENT_SINCE
) -> DataFrame:
    """Impute missing PM2.5 values from the other pollutants and evaluate on readings after the training cutoff."""
    return prediction.impute_pm2_5(inputs.read_staged(spark, source), train_until)


def site_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Group the sites into four clusters by pollutant profile."""
    return clusters.cluster_sites(
        inputs.read_hourly(spark, source, covariance.INDEX_POLLUTANTS)
    )


def pollutant_components(spark: SparkSession, source: str) -> DataFrame:
    """Compute the top three principal components of the pollutant concentrations."""
    return covariance.principal_components(inputs.read_hourly(spark, source))


def network_daily_index(spark: SparkSession, source: str) -> DataFrame:
    """Compute a network-wide daily PM2.5 index that is robust to sites being added or removed."""
    return network_index.network_daily_index(
        inputs.read_daily(spark, source, ["pm2_5"])
    )
