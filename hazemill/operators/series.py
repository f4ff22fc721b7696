"""Per-site time series: resampling, gap handling, rolling means and year-on-year comparisons.

`hourly_site_series` aggregates all coordinates of a site into one row per hour. This caps
each site at 8,784 rows per year, so downstream windows can safely partition by site.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazemill.functions.measures import (
    pct_change,
    valid_concentration_or_null,
    valid_aqi_or_null,
)
from hazemill.functions.times import (
    HOUR,
    calendar_day,
    to_epoch_hour,
    epoch_hour_to_timestamp,
    timestamp_to_epoch,
)
from hazemill.operators.frames import unpivot_pollutants, get_pollutant_columns
from hazemill.schemas import SERVICE_START

# Minimum fraction of hours that must have a value for a daily or trailing mean.
MIN_COVERAGE = 0.75

# Averaging periods from health guidelines, in hours.
GUIDANCE_WINDOWS = {"o3": 8, "co": 8, "pm2_5": 24, "pm10": 24}


def hourly_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by site and `extra_keys` and ordered by `hour`, so range frames are in hours."""
    return Window.partitionBy("location", *extra_keys).orderBy("hour")


def with_hour(hourly: DataFrame) -> DataFrame:
    """Add the epoch `hour` column that `hourly_window` orders by."""
    return hourly.withColumn("hour", to_epoch_hour("hour_start"))


def hourly_site_series(staged: DataFrame) -> DataFrame:
    """Resample to one row per site and hour, with the maximum AQI and the mean of each pollutant's valid values."""
    in_range = staged.filter(timestamp_to_epoch("measurement_time") >= SERVICE_START)
    return in_range.groupBy(
        "location",
        epoch_hour_to_timestamp(to_epoch_hour("measurement_time")).alias("hour_start"),
    ).agg(
        F.count("*").alias("readings"),
        F.max(valid_aqi_or_null("aqi")).alias("aqi"),
        *[
            F.avg(valid_concentration_or_null(name)).alias(name)
            for name in get_pollutant_columns(staged)
        ],
    )


def daily_site_series(hourly: DataFrame) -> DataFrame:
    """Compute the mean, min and max per site, day and pollutant, for days that meet `MIN_COVERAGE`."""
    pollutants = get_pollutant_columns(hourly)
    statistics = {
        "hours": F.count,
        "daily_mean": F.avg,
        "daily_min": F.min,
        "daily_max": F.max,
    }
    # Repartition first: a day's rows are spread across tasks, so partial aggregates would be larger than the input.
    wide = (
        hourly.repartition("location")
        .groupBy("location", calendar_day("hour_start").alias("date"))
        .agg(
            *[
                aggregate(name).alias(f"{name}_{alias}")
                for name in pollutants
                for alias, aggregate in statistics.items()
            ]
        )
    )
    unpivot_expr = unpivot_pollutants(
        pollutants,
        lambda name: {alias: F.col(f"{name}_{alias}") for alias in statistics},
    )
    return wide.select("location", "date", unpivot_expr).filter(
        F.col("hours") >= 24 * MIN_COVERAGE
    )


def trailing_mean(pollutant: str, hours: int) -> Column:
    """Return the mean over a window of `hours` ending at the current row, or null if below `MIN_COVERAGE`."""
    if hours == 1:
        return F.col(pollutant)
    window = hourly_window().rangeBetween(1 - hours, 0)
    value_count = F.count(pollutant).over(window)
    return F.when(
        value_count >= hours * MIN_COVERAGE, F.sum(pollutant).over(window) / value_count
    )


def compute_rolling_means(
    hourly: DataFrame, windows: Mapping[str, int] = GUIDANCE_WINDOWS
) -> DataFrame:
    """Compute a `trailing_mean` column named `<pollutant>_<hours>h` for each window, at every site-hour."""
    means = [
        trailing_mean(name, hours).alias(f"{name}_{hours}h")
        for name, hours in windows.items()
    ]
    return with_hour(hourly).select("location", "hour_start", *means)


def plan_gap_requests(hourly: DataFrame, max_hours: int = 720) -> DataFrame:
    """Split the gaps within each site's series into backfill request ranges of at most `max_hours`."""
    hour = F.col("hour")
    gaps = (
        with_hour(hourly)
        .withColumn("gap_start", F.lag(hour).over(hourly_window()) + 1)
        .filter(F.col("gap_start") < hour)
    )
    chunks = gaps.withColumn(
        "first", F.explode(F.sequence("gap_start", hour - 1, F.lit(max_hours)))
    )
    chunk_hours = F.least(hour - F.col("first"), F.lit(max_hours))
    return chunks.select(
        "location",
        (F.col("first") * HOUR).alias("range_start"),
        ((F.col("first") + chunk_hours - 1) * HOUR).alias("range_end"),
        chunk_hours.alias("missing_hours"),
        (hour - F.col("gap_start")).alias("gap_hours"),
    )


def interpolate_gaps(hourly: DataFrame, max_hours: int = 6) -> DataFrame:
    """Linearly interpolate each pollutant's gaps of at most `max_hours`, returning only the interpolated rows."""
    pollutants = get_pollutant_columns(hourly)
    hour = F.col("hour")
    preceding_window = hourly_window().rowsBetween(Window.unboundedPreceding, -1)
    last_observed = {}
    for name in pollutants:
        last_observed[f"{name}_from"] = F.last(name, ignorenulls=True).over(
            preceding_window
        )
        last_observed[f"{name}_since"] = F.max(
            F.when(F.col(name).isNotNull(), hour)
        ).over(preceding_window)

    def get_gap_bounds(name: str) -> dict[str, Column]:
        return {
            "since": F.col(f"{name}_since"),
            "before": F.col(f"{name}_from"),
            "after": F.col(name),
        }

    intervals = (
        with_hour(hourly)
        .withColumns(last_observed)
        .select("location", "hour", unpivot_pollutants(pollutants, get_gap_bounds))
    )
    gap_hours = (hour - F.col("since") - 1).cast("int")
    gaps = intervals.filter(
        F.col("after").isNotNull() & gap_hours.between(1, max_hours)
    )
    return gaps.withColumn("step", F.explode(F.sequence(F.lit(1), gap_hours))).select(
        "location",
        "pollutant",
        epoch_hour_to_timestamp(F.col("since") + F.col("step")).alias("hour_start"),
        (
            F.col("before")
            + (F.col("after") - F.col("before")) * (F.col("step") / (gap_hours + 1))
        ).alias("filled_value"),
        gap_hours.alias("gap_hours"),
    )


def build_year_on_year_series(daily: DataFrame) -> DataFrame:
    """Compare each site-day with the same date a year earlier; 29 February is compared with 28 February."""
    is_leap_day = (F.month("date") == 2) & (F.dayofmonth("date") == 29)
    month_day = (
        F.month("date"),
        F.when(is_leap_day, 28).otherwise(F.dayofmonth("date")),
    )
    previous_year_window = (
        Window.partitionBy("location", "pollutant", *month_day)
        .orderBy(F.year("date"))
        .rangeBetween(-1, -1)
    )
    pairs = daily.select(
        "location",
        "date",
        "pollutant",
        F.col("daily_mean").alias("current_mean"),
        F.max(F.when(~is_leap_day, F.col("daily_mean")))
        .over(previous_year_window)
        .alias("previous_mean"),
    )
    return pairs.filter(F.col("previous_mean").isNotNull()).withColumns(
        {
            "pct_change": pct_change("current_mean", "previous_mean"),
            "pct_of_previous": pct_change(
                "current_mean", "previous_mean", base="previous"
            ),
        }
    )
