"""Threshold alerts for configured limits, and pollution episode detection."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.measures import is_finite, round_for_comparison
from hazemill.functions.times import calendar_day
from hazemill.operators.frames import (
    unpivot_pollutants,
    get_pollutant_columns,
    stack_rows,
)
from hazemill.operators.series import (
    MIN_COVERAGE,
    hourly_window,
    trailing_mean,
    with_hour,
)
from hazemill.operators.skew import broadcast_if_small
from hazemill.operators.staging import cast_timestamped_readings
from hazemill.schemas import POLLUTANTS

# Maximum distinct (pollutant, window) pairs to compute as columns. Above this, they are joined as rows.
MAX_WINDOWS_AS_COLUMNS = 40

_WINDOW_KEY = ["pollutant", "window_hours"]


def filter_valid_limits(limits_df: DataFrame) -> DataFrame:
    """Keep limits with a known pollutant, a window of at least one hour and a non-null value."""
    return limits_df.filter(
        F.col("pollutant").isin(*POLLUTANTS)
        & (F.col("window_hours") >= 1)
        & F.col("limit_value").isNotNull()
    )


def _compute_rolling_means_wide(
    hourly_df: DataFrame, windows: Sequence[Sequence]
) -> DataFrame:
    mean_cols = {
        f"_level_{index}": trailing_mean(name, hours)
        for index, (name, hours, _) in enumerate(windows)
    }
    stacked_means = stack_rows(
        {
            "pollutant": F.lit(name),
            "window_hours": F.lit(hours),
            "lowest": F.lit(min_limit),
            "level": F.col(alias),
        }
        for alias, (name, hours, min_limit) in zip(mean_cols, windows, strict=True)
    )
    return (
        with_hour(hourly_df)
        .withColumns(mean_cols)
        .select("location", "hour_start", stacked_means)
    )


def _compute_rolling_means_long(
    hourly_df: DataFrame, windows_df: DataFrame
) -> DataFrame:
    """Compute rolling means in long format, with a query plan that is independent of the number of windows.

    Time is split into blocks of the window length. Each window combines two running sums: the
    current block up to and including the row's offset, and the previous block after that offset.
    """
    long_df = with_hour(hourly_df).select(
        "location",
        "hour_start",
        "hour",
        unpivot_pollutants(
            get_pollutant_columns(hourly_df), lambda c: {"value": F.col(c)}
        ),
    )
    hours = F.col("window_hours")
    is_carried = F.col("carried")
    exploded_df = long_df.join(broadcast_if_small(windows_df), "pollutant").withColumn(
        "carried", F.explode(F.lit([False, True]))
    )
    offset = F.pmod("hour", hours)
    block_window = Window.partitionBy(
        "location",
        *_WINDOW_KEY,
        F.floor(F.col("hour") / hours) + is_carried.cast("int"),
    )
    prefix_window = block_window.orderBy(offset).rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(-offset).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def rolling_total(agg_fn: Callable[[Column], Column]) -> Column:
        current_block_total = agg_fn(F.when(~is_carried, F.col("value"))).over(
            prefix_window
        )
        prev_block_total = agg_fn(F.when(is_carried, F.col("value"))).over(
            suffix_window
        )
        return F.coalesce(current_block_total, F.lit(0)) + F.coalesce(
            prev_block_total, F.lit(0)
        )

    totals_df = exploded_df.withColumns(
        {"sum": rolling_total(F.sum), "count": rolling_total(F.count)}
    )
    valid_df = totals_df.filter(~is_carried & (F.col("count") >= hours * MIN_COVERAGE))
    return valid_df.withColumn("level", F.try_divide("sum", "count"))


def threshold_alerts(
    hourly_df: DataFrame, limits_df: DataFrame, as_columns: int = MAX_WINDOWS_AS_COLUMNS
) -> DataFrame:
    """Return one alert per limit, site and day where the rolling mean exceeds the limit, for any number of limits."""
    limits_df = filter_valid_limits(limits_df)
    windows_df = limits_df.groupBy(*_WINDOW_KEY).agg(
        F.min("limit_value").alias("lowest")
    )
    window_rows = windows_df.orderBy(*_WINDOW_KEY).take(as_columns + 1)
    use_wide = 0 < len(window_rows) <= as_columns
    means_df = (
        _compute_rolling_means_wide(hourly_df, window_rows)
        if use_wide
        else _compute_rolling_means_long(hourly_df, windows_df)
    )
    candidates_df = means_df.filter(F.col("level") + 1e-6 >= F.col("lowest"))
    exceedances_df = candidates_df.join(
        broadcast_if_small(limits_df), _WINDOW_KEY
    ).filter(round_for_comparison("level") > F.col("limit_value"))
    return exceedances_df.groupBy(
        "limit_id",
        "location",
        calendar_day("hour_start").alias("date"),
        "pollutant",
        "severity",
    ).agg(
        F.count("*").alias("hours_over"),
        F.min("hour_start").alias("first_hour"),
        F.max("level").alias("peak_level"),
    )


def exceeding_readings(raw_df: DataFrame, limits_df: DataFrame) -> DataFrame:
    """Return one row per raw reading and one-hour limit it exceeds, using the maximum value across duplicates."""
    key_cols = ("measurementid", "location", "measurement_time")
    long_df = cast_timestamped_readings(raw_df).select(
        *key_cols, unpivot_pollutants(POLLUTANTS, lambda c: {"value": F.col(c)})
    )
    hourly_limits_df = broadcast_if_small(
        filter_valid_limits(limits_df).filter(F.col("window_hours") == 1)
    )
    exceedances_df = long_df.join(hourly_limits_df, "pollutant").filter(
        is_finite("value") & (F.col("value") > F.col("limit_value"))
    )
    return exceedances_df.groupBy("limit_id", *key_cols, "pollutant", "severity").agg(
        F.max("value").alias("observed_value")
    )


def consecutive_hours_group_id(*extra_partition_cols: str) -> Column:
    """Return a gaps-and-islands group ID that identifies each run of consecutive hours within a site."""
    return F.col("hour") - F.row_number().over(hourly_window(*extra_partition_cols))


def pollution_episodes(
    hourly_df: DataFrame,
    pollutant: str = "pm2_5",
    threshold: float = 25.0,
    min_hours: int = 3,
) -> DataFrame:
    """Return each site's runs of at least `min_hours` consecutive hours above `threshold`, with their mean and peak."""
    exceedances_df = (
        with_hour(hourly_df)
        .filter(round_for_comparison(pollutant) > threshold)
        .withColumn("run", consecutive_hours_group_id())
    )
    episodes_df = exceedances_df.groupBy("location", "run").agg(
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        F.count("*").alias("hours"),
        F.avg(pollutant).alias(f"mean_{pollutant}"),
        F.max(pollutant).alias(f"peak_{pollutant}"),
        F.max_by(
            "hour_start", F.struct(round_for_comparison(pollutant), -F.col("hour"))
        ).alias("peak_hour"),
    )
    return episodes_df.filter(F.col("hours") >= min_hours).drop("run")
