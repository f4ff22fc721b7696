"""Anomaly detection on each site's hourly series: spikes, stuck values and level shifts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.measures import round_for_comparison
from hazemill.functions.times import epoch_hour_to_timestamp
from hazemill.operators.alerts import consecutive_hours_group_id
from hazemill.operators.frames import unpivot_pollutants, get_pollutant_columns
from hazemill.operators.series import hourly_window, with_hour

# Series with a standard deviation at or below this are too flat for meaningful z-scores.
MIN_STDDEV = 0.001


def _with_baselines(
    hourly_df: DataFrame, pollutants: Sequence[str], window_hours: int
) -> DataFrame:
    """Return each value in long format with the count, mean and standard deviation of the preceding `window_hours`.

    A sliding window frame would re-aggregate all its rows for every hour. Instead, time is
    split into blocks of the window length, and each baseline combines two running aggregates:
    a prefix of the current block and a suffix of the previous one. Values are never subtracted
    from a running total, so an extreme outlier cannot cause precision loss in later baselines.
    """
    is_carried = F.col("carried")
    blocks_df = (
        with_hour(hourly_df.repartition("location"))
        .withColumn("carried", F.explode(F.lit([False, True])))
        .withColumn(
            "block", F.floor(F.col("hour") / window_hours) + is_carried.cast("int")
        )
        .withColumn("slot", F.pmod("hour", F.lit(window_hours)))
    )
    block_window = Window.partitionBy("location", "block")
    segments = {
        "head": (~is_carried, block_window.orderBy("slot", is_carried)),
        "tail": (is_carried, block_window.orderBy(F.desc("slot"), is_carried.desc())),
    }
    for segment, (in_segment, ordered_window) in segments.items():
        running_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        blocks_df = blocks_df.withColumns(
            {
                f"{name}_{segment}_{moment}": agg_fn(
                    F.when(in_segment, F.col(name))
                ).over(running_window)
                for name in pollutants
                for moment, agg_fn in {
                    "n": F.count,
                    "mean": F.avg,
                    "variance": F.var_pop,
                }.items()
            }
        )

    def get_moment_cols(name: str) -> dict[str, Column]:
        suffixes = [
            f"{segment}_{moment}"
            for segment in segments
            for moment in ("n", "mean", "variance")
        ]
        return {
            "hourly_value": F.col(name),
            **{suffix: F.coalesce(f"{name}_{suffix}", F.lit(0)) for suffix in suffixes},
        }

    long_df = blocks_df.filter(~is_carried).select(
        "location", "hour_start", unpivot_pollutants(pollutants, get_moment_cols)
    )
    head_n, tail_n = F.col("head_n"), F.col("tail_n")
    mean_diff = F.col("head_mean") - F.col("tail_mean")
    within_ss = head_n * F.col("head_variance") + tail_n * F.col("tail_variance")
    total_ss = within_ss + F.try_divide(
        mean_diff * mean_diff * head_n * tail_n, head_n + tail_n
    )
    return long_df.select(
        "location",
        "pollutant",
        "hour_start",
        "hourly_value",
        (head_n + tail_n).alias("baseline_hours"),
        F.try_divide(
            head_n * F.col("head_mean") + tail_n * F.col("tail_mean"), head_n + tail_n
        ).alias("baseline_mean"),
        F.sqrt(F.try_divide(total_ss, head_n + tail_n - 1)).alias("deviation"),
    )


def spike_anomalies(
    hourly_df: DataFrame,
    baseline_hours: int = 168,
    min_values: int = 48,
    min_z_score: float = 5.0,
) -> DataFrame:
    """Return values whose z-score against the preceding `baseline_hours` exceeds `min_z_score`."""
    eligible_df = _with_baselines(
        hourly_df, get_pollutant_columns(hourly_df), baseline_hours
    ).filter(
        (F.col("baseline_hours") >= min_values)
        & (F.col("deviation") > MIN_STDDEV)
        & ~F.isnan("deviation")
    )
    z_score = F.try_divide(F.col("hourly_value") - F.col("baseline_mean"), "deviation")
    spikes_df = eligible_df.filter(
        (z_score > min_z_score) & (round_for_comparison(z_score) > min_z_score)
    )
    return spikes_df.withColumn("z_score", z_score).drop("deviation")


def stuck_values(hourly_df: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs where a pollutant repeats the same positive value for at least `min_hours` (must be 2 or more)."""
    pollutants = get_pollutant_columns(hourly_df)
    lag_cols = {
        f"previous_{name}": F.lag(name).over(hourly_window())
        for name in ("hour", *pollutants)
    }
    consecutive_df = (
        with_hour(hourly_df)
        .withColumns(lag_cols)
        .filter(F.col("hour") == F.col("previous_hour") + 1)
    )
    unpivot_expr = unpivot_pollutants(
        pollutants,
        lambda name: {"value": F.col(name), "previous": F.col(f"previous_{name}")},
    )

    # Rounding is slow, so check the difference first to short-circuit nearly all rows.
    is_unchanged = (F.abs(F.col("value") - F.col("previous")) < 2e-6) & (
        round_for_comparison("value") == round_for_comparison("previous")
    )
    repeats_df = consecutive_df.select("location", "hour", unpivot_expr).filter(
        is_unchanged & (round_for_comparison("value") > 0)
    )
    by_run = repeats_df.withColumn(
        "run", consecutive_hours_group_id("pollutant")
    ).groupBy("location", "pollutant", "run")
    runs_df = by_run.agg(
        epoch_hour_to_timestamp(F.min("hour") - 1).alias("first_hour"),
        epoch_hour_to_timestamp(F.max("hour")).alias("last_hour"),
        (F.count("*") + 1).alias("hours"),
        round_for_comparison(F.max("value")).alias("stuck_value"),
    )
    return runs_df.filter(F.col("hours") >= min_hours).drop("run")


def level_shift_alarms(
    hourly_df: DataFrame,
    pollutant: str = "no2",
    slack: float = 0.5,
    threshold: float = 10.0,
    min_values: int = 48,
) -> DataFrame:
    """Detect level shifts with a two-sided CUSUM chart (Page, 1954) on each site's standardised values.

    The sums reset after each alarm, which a window frame cannot express, so they are computed with
    `F.aggregate` over each site's sorted values. The array is bounded at one value per hour.
    """
    non_null_df = with_hour(hourly_df).filter(F.col(pollutant).isNotNull())
    sites_df = non_null_df.groupBy("location").agg(
        F.sort_array(F.collect_list(F.struct("hour", pollutant))).alias("series"),
        F.avg(pollutant).alias("mean"),
        F.stddev_samp(pollutant).alias("deviation"),
    )

    def make_state(up: Column, down: Column, alarms: Column) -> Column:
        return F.struct(up.alias("up"), down.alias("down"), alarms.alias("alarms"))

    def update_state(state: Column, point: Column) -> Column:
        z = (point[pollutant] - F.col("mean")) / F.col("deviation")
        zero = F.lit(0.0)
        up = F.greatest(zero, state["up"] + z - slack)
        down = F.greatest(zero, state["down"] - z - slack)
        direction = F.when(up > threshold, "up").otherwise("down").alias("direction")
        alarm = F.struct(
            point["hour"].alias("hour"), direction, F.greatest(up, down).alias("score")
        )
        reset_state = make_state(zero, zero, F.array_append(state["alarms"], alarm))
        return F.when(F.greatest(up, down) > threshold, reset_state).otherwise(
            make_state(up, down, state["alarms"])
        )

    initial_state = make_state(
        F.lit(0.0),
        F.lit(0.0),
        F.array().cast("array<struct<hour bigint, direction string, score double>>"),
    )
    eligible_df = sites_df.filter(
        (F.size("series") >= min_values) & (F.col("deviation") > MIN_STDDEV)
    )
    alarms_df = eligible_df.select(
        "location",
        F.posexplode(F.aggregate("series", initial_state, update_state)["alarms"]),
    )
    return alarms_df.select(
        "location",
        epoch_hour_to_timestamp("col.hour").alias("hour_start"),
        (F.col("pos") + 1).alias("alarm_number"),
        "col.direction",
        "col.score",
    )
