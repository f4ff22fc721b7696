"""Exact summaries for dashboards and reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.measures import (
    aqi_category,
    round_for_comparison,
    valid_concentration_or_null,
    valid_aqi_or_null,
)
from hazemill.functions.times import (
    calendar_day,
    calendar_month,
    hour_of_day,
    is_weekend,
)
from hazemill.operators.frames import unpivot_pollutants, get_pollutant_columns
from hazemill.operators.quantiles import (
    interpolate_percentiles,
    compute_order_statistics,
    get_percentile_ranks,
    select_rank_values,
)
from hazemill.operators.skew import HotKeys, broadcast_if_small
from hazemill.operators.staging import filter_valid_times
from hazemill.schemas import AQI_CATEGORIES
from hazemill.session import checkpoint

# Percentiles used by air quality objectives; the maximum is the 100th percentile.
OBJECTIVE_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98, "max_value": 1.0}

MAX_READINGS_IN_MEMORY = 100_000


def _aggregate_by_pollutant(hourly: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Compute the count, sum, min and max per site, `keys` and pollutant, dropping groups with no values."""
    pollutants = get_pollutant_columns(hourly)
    statistics = {"hours": F.count, "total": F.sum, "low": F.min, "peak": F.max}
    wide = hourly.groupBy(
        "location", *[key.alias(name) for name, key in keys.items()]
    ).agg(
        *[
            aggregate(name).alias(f"{name}_{alias}")
            for name in pollutants
            for alias, aggregate in statistics.items()
        ]
    )
    unpivot_expr = unpivot_pollutants(
        pollutants,
        lambda name: {alias: F.col(f"{name}_{alias}") for alias in statistics},
    )
    return wide.select("location", *keys, unpivot_expr).filter(F.col("hours") > 0)


def build_pollution_rollup(hourly: DataFrame) -> DataFrame:
    """Aggregate each pollutant by site and month, with site subtotals, month subtotals and a grand total."""
    monthly = _aggregate_by_pollutant(
        hourly, {"month_start": calendar_month("hour_start")}
    )
    grouping_sets = [["location", "month_start"], ["location"], ["month_start"], []]
    grouped = monthly.withColumn("site", F.col("location")).groupingSets(
        [["pollutant", *keys] for keys in grouping_sets],
        "pollutant",
        "location",
        "month_start",
    )
    rollup = grouped.agg(
        F.lit(["site_month", "site", "month", "total"])[F.grouping_id()].alias("level"),
        F.sum("hours").alias("site_hours"),
        F.count_distinct("site").alias("sites"),
        (F.sum("total") / F.sum("hours")).alias("mean_value"),
        F.min("low").alias("min_value"),
        F.max("peak").alias("max_value"),
    )
    return rollup.select(
        "pollutant",
        "level",
        "location",
        "month_start",
        "site_hours",
        "sites",
        "mean_value",
        "min_value",
        "max_value",
    )


def build_diurnal_profile(hourly: DataFrame) -> DataFrame:
    """Compute each site's weekday and weekend mean by hour of day, and its ratio to the site's overall mean."""
    time_keys = {
        "day_type": F.when(is_weekend("hour_start"), "weekend").otherwise("weekday"),
        "hour_of_day": hour_of_day("hour_start"),
    }
    series_window = Window.partitionBy("location", "pollutant")
    mean = F.col("total") / F.col("hours")
    return _aggregate_by_pollutant(hourly.repartition("location"), time_keys).select(
        "location",
        "pollutant",
        *time_keys,
        "hours",
        mean.alias("mean_value"),
        F.try_divide(
            mean,
            F.sum("total").over(series_window) / F.sum("hours").over(series_window),
        ).alias("relative_level"),
    )


def compute_aqi_category_shares(staged: DataFrame) -> DataFrame:
    """Count readings per AQI category, site and month. Ties for the most frequent category go to the worse one."""
    count_cols = {
        index: "n_" + label.lower().replace(" ", "_")
        for index, label in AQI_CATEGORIES.items()
    }
    by_site_month = filter_valid_times(staged).groupBy(
        "location", calendar_month("measurement_time").alias("month_start")
    )
    counts = by_site_month.agg(
        *[
            F.count_if(F.col("aqi") == index).alias(name)
            for index, name in count_cols.items()
        ],
        F.count_if(valid_aqi_or_null("aqi").isNull()).alias("n_empty"),
    )
    valid_count = sum(F.col(name) for name in count_cols.values())
    mode = F.greatest(
        *[
            F.struct(F.col(name).alias("n"), F.lit(index).alias("aqi"))
            for index, name in count_cols.items()
        ]
    )
    return counts.withColumns(
        {
            "usual_category": F.when(valid_count > 0, aqi_category(mode["aqi"])),
            "poor_share": F.try_divide(
                F.col("n_poor") + F.col("n_very_poor"), valid_count
            ),
        }
    )


def worst_sites_by_month(
    daily: DataFrame, top_n: int = 10, min_days: int = 3
) -> DataFrame:
    """Return the `top_n` most polluted sites per month and pollutant, with their previous month's rank.

    A top-N filter avoids fully sorting each month. A site's previous rank is the count of sites
    ranked at or above it in that month, so each site is compared with only `top_n` others.
    """
    group_keys = ["month_start", "pollutant"]
    site_days = daily.repartition("location").withColumn(
        "month_start", F.trunc("date", "month")
    )
    means = site_days.groupBy(*group_keys, "location").agg(
        F.count("*").alias("days"), F.avg("daily_mean").alias("monthly_mean")
    )
    sort_key = F.struct(
        (-round_for_comparison("monthly_mean")).alias("cleanliness"), "location"
    )
    monthly_window = Window.partitionBy("location", "pollutant").orderBy(
        12 * F.year("month_start") + F.month("month_start")
    )
    with_sort_key = means.filter(F.col("days") >= min_days).withColumn(
        "standing", sort_key
    )
    eligible = checkpoint(
        with_sort_key.withColumn(
            "earlier", F.max("standing").over(monthly_window.rangeBetween(-1, -1))
        )
    )
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy("standing"))
    top_sites = checkpoint(
        eligible.withColumn("site_rank", rank)
        .filter(F.col("site_rank") <= top_n)
        .drop("standing")
    )

    previous_month = eligible.withColumn("month_start", F.add_months("month_start", 1))
    previous_ranks = (
        previous_month.select(*group_keys, "standing")
        .join(broadcast_if_small(top_sites), group_keys)
        .filter(F.col("standing") <= F.col("earlier"))
        .groupBy(*group_keys, "location")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_sites.join(previous_ranks, [*group_keys, "location"], "left").select(
        *group_keys, "site_rank", "location", "days", "monthly_mean", "previous_rank"
    )


def annual_percentiles(
    staged: DataFrame,
    percentiles: Mapping[str, float] = OBJECTIVE_PERCENTILES,
    census: DataFrame | None = None,
    readings_in_memory: int = MAX_READINGS_IN_MEMORY,
) -> DataFrame:
    """Compute exact percentiles of the valid values per site, year and pollutant.

    Site-years with at most `readings_in_memory` rows are sorted in memory; larger ones use a distributed
    sort. `census` is an optional DataFrame for hot key detection that is cheaper to count than `staged`.
    """
    pollutants = get_pollutant_columns(staged)
    keys = ["location", "calendar_year"]
    ranks = get_percentile_ranks(percentiles)

    def with_year(readings: DataFrame) -> DataFrame:
        return filter_valid_times(readings).withColumn(
            "calendar_year", F.year(calendar_day("measurement_time"))
        )

    hot_keys = HotKeys(
        with_year(staged if census is None else census), keys, readings_in_memory
    )
    small_groups, large_groups = hot_keys.split(
        with_year(staged).select(
            *keys,
            *[valid_concentration_or_null(name).alias(name) for name in pollutants],
        )
    )
    sorted_array_exprs = [
        F.sort_array(F.collect_list(name)).alias(name) for name in pollutants
    ]
    arrays = small_groups.repartition(*keys).groupBy(*keys).agg(*sorted_array_exprs)
    unpivot_expr = unpivot_pollutants(pollutants, lambda name: {"value": F.col(name)})
    order_stats = arrays.select(*keys, unpivot_expr).select(
        *keys, "pollutant", *select_rank_values(F.col("value"), ranks)
    )
    if hot_keys:
        values = large_groups.select(*keys, unpivot_expr).filter(
            F.col("value").isNotNull()
        )
        order_stats = order_stats.unionByName(
            compute_order_statistics(values, [*keys, "pollutant"], ranks)
        )
    return order_stats.filter(F.col("size") > 0).select(
        *keys,
        "pollutant",
        F.col("size").alias("readings"),
        *interpolate_percentiles(percentiles),
    )
