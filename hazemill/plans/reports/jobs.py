"""Jobs that resample the readings and summarise them for dashboards and reports."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.models import trends
from hazemill.operators import approximate, correlation, series, summaries
from hazemill.plans import inputs


def hourly_site_series(spark: SparkSession, source: str) -> DataFrame:
    """Return one cleaned row per site and hour, the input to the time-series jobs."""
    return inputs.read_hourly(spark, source)


def daily_site_series(spark: SparkSession, source: str) -> DataFrame:
    """Compute the daily mean, min and max per site and pollutant, for days with at least 18 valid hours."""
    return inputs.read_daily(spark, source)


def gap_interpolation(spark: SparkSession, source: str) -> DataFrame:
    """Linearly interpolate gaps of up to six hours in each site's hourly series."""
    return series.interpolate_gaps(inputs.read_hourly(spark, source))


def rolling_means(spark: SparkSession, source: str) -> DataFrame:
    """Compute trailing 8-hour and 24-hour means per site and hour, as used in health guidelines."""
    return series.compute_rolling_means(
        inputs.read_hourly(spark, source, list(series.GUIDANCE_WINDOWS))
    )


def year_on_year_series(spark: SparkSession, source: str) -> DataFrame:
    """Compare each site-day with the same date a year earlier."""
    return series.build_year_on_year_series(inputs.read_daily(spark, source))


def pollution_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each pollutant by site and month, with subtotals across sites, months and both."""
    return summaries.build_pollution_rollup(inputs.read_hourly(spark, source))


def aqi_category_shares(spark: SparkSession, source: str) -> DataFrame:
    """Count readings per AQI category, site and month, with the most common category and the share of poor air quality."""
    return summaries.compute_aqi_category_shares(
        inputs.read_staged(spark, source, pollutants=())
    )


def diurnal_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute each site's typical pollution by hour of day, for weekdays and weekends."""
    return summaries.build_diurnal_profile(inputs.read_hourly(spark, source))


def worst_sites_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most polluted sites per month and pollutant, with their rank in the previous month."""
    return summaries.worst_sites_by_month(inputs.read_daily(spark, source))


def annual_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact annual percentiles per site and pollutant, for reporting against air quality objectives."""
    return summaries.annual_percentiles(
        inputs.read_staged(spark, source), census=inputs.read_typed_raw(spark, source)
    )


def approx_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate network-wide percentiles per pollutant, by month and overall, for colour scales."""
    return approximate.approx_percentiles(inputs.read_staged(spark, source))


def pollutant_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise pollutant correlations for each site."""
    return correlation.pollutant_correlations(inputs.read_hourly(spark, source))


def site_trends(spark: SparkSession, source: str) -> DataFrame:
    """Estimate an outlier-robust annual trend per site and pollutant."""
    return trends.site_trends(inputs.read_daily(spark, source))


def dashboard_sample(spark: SparkSession, source: str) -> DataFrame:
    """Draw a weighted stratified sample of 50 readings per site and month to keep dashboards fast."""
    return approximate.stratified_sample(inputs.read_staged(spark, source))
