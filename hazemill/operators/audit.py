"""Data quality audits for dropped, duplicate, late, missing, stale and mislocated readings."""

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.geo import distance_km, is_position, to_point
from hazemill.functions.text import concat_key_parts, safe_cast, surrogate_key
from hazemill.functions.times import (
    DAY,
    calendar_day,
    epoch_to_timestamp,
    to_epoch_hour,
    seconds_to_timestamp,
    timestamp_to_epoch,
)
from hazemill.operators.quantiles import (
    interpolate_percentiles,
    compute_order_statistics,
    get_percentile_ranks,
)
from hazemill.operators.sites import get_listed_locations
from hazemill.operators.skew import salted_join
from hazemill.operators.staging import drop_null_keys, has_key
from hazemill.schemas import POLLUTANTS, READING_KEY
from hazemill.session import checkpoint, create_local_df

LATE_AFTER_SECONDS = 3 * DAY
STALE_AFTER_SECONDS = DAY // 4


def time_span_aggregates() -> list[Column]:
    """Return the `first_time` and `last_time` aggregate expressions for a group of staged readings."""
    return [
        F.min("measurement_time").alias("first_time"),
        F.max("measurement_time").alias("last_time"),
    ]


def find_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Return the reading keys that were loaded more than once. `n_versions` is 1 if all duplicates agree.

    Unique keys are filtered out after one shuffle. That shuffle uses the concatenated key because,
    unlike its hash, it compresses well.
    """
    keyed = drop_null_keys(raw).select(
        concat_key_parts(*READING_KEY).alias("key"), "ingest_seq", "aqi", *POLLUTANTS
    )
    duplicates = keyed.withColumn(
        "copies", F.count("*").over(Window.partitionBy("key"))
    ).filter(F.col("copies") > 1)
    with_ids = duplicates.withColumn("measurementid", surrogate_key("key"))
    by_load = ["measurementid", "ingest_seq"]
    by_version = ["measurementid", "aqi", *POLLUTANTS]
    group_counts = with_ids.groupingSets(
        [by_load, by_version], "ingest_seq", *by_version
    ).count()
    is_load = F.col("ingest_seq").isNotNull()
    key_counts = group_counts.groupBy("measurementid").agg(
        F.sum(F.when(is_load, F.col("count"))).alias("n_records"),
        F.count_if(is_load).alias("n_loads"),
        F.count_if(~is_load).alias("n_versions"),
    )
    return key_counts.filter(F.col("n_records") > 1)


def reconcile_staging(raw: DataFrame) -> DataFrame:
    """Count, per site, the raw rows that staging drops, supersedes and keeps, and the failed type conversions."""
    readings = raw.groupBy(*READING_KEY).agg(
        F.count("*").alias("copies"),
        F.max(F.struct("ingest_seq", "aqi"))["aqi"].alias("aqi"),
    )
    has_valid_key = has_key()
    row_count = F.col("copies")
    has_bad_position = (
        safe_cast("lon", "double").isNull() | safe_cast("lat", "double").isNull()
    )
    return readings.groupBy("location").agg(
        F.sum(row_count).alias("raw_rows"),
        F.sum(F.when(has_valid_key, 0).otherwise(row_count)).alias("null_key_rows"),
        F.sum(F.when(has_valid_key, row_count - 1).otherwise(0)).alias(
            "superseded_rows"
        ),
        F.count_if(has_valid_key).alias("staged_rows"),
        F.count_if(has_valid_key & has_bad_position).alias("bad_position"),
        F.count_if(has_valid_key & epoch_to_timestamp("time").isNull()).alias(
            "bad_time"
        ),
        F.count_if(
            has_valid_key
            & F.col("aqi").isNotNull()
            & safe_cast("aqi", "bigint").isNull()
        ).alias("bad_aqi"),
    )


def compare_sources(raw: DataFrame, landed: DataFrame, fetched: DataFrame) -> DataFrame:
    """Count, per site, the rows at each ingestion stage and the reading keys missing from `raw`."""
    stages = {"raw_rows": raw, "landed_rows": landed, "fetched_rows": fetched}
    tagged = [
        df.select(*READING_KEY, F.lit(name).alias("stage"))
        for name, df in stages.items()
    ]
    combined = reduce(DataFrame.unionByName, tagged)
    readings = combined.groupBy(*READING_KEY).agg(
        *[F.count_if(F.col("stage") == name).alias(name) for name in stages]
    )
    return readings.groupBy("location").agg(
        *[F.sum(name).alias(name) for name in stages],
        F.count_if(has_key()).alias("distinct_keys"),
        F.count_if(has_key() & (readings["raw_rows"] == 0)).alias("unloaded_keys"),
    )


def source_freshness(
    raw: DataFrame, sites: DataFrame, stale_after: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Report the freshness of each listed or loaded site, relative to the latest load across all sites."""
    loads = raw.groupBy("location").agg(
        F.max("ingest_seq").alias("last_load"),
        F.max(F.when(has_key(), epoch_to_timestamp("time"))).alias("last_reading_at"),
    )
    all_sites = loads.join(
        get_listed_locations(sites).withColumn("listed", F.lit(True)),
        "location",
        "full",
    )
    freshness = all_sites.select(
        "location",
        F.col("listed").isNotNull().alias("listed"),
        seconds_to_timestamp("last_load").alias("last_loaded_at"),
        (raw.agg(F.max("ingest_seq")).scalar() - F.col("last_load")).alias(
            "age_seconds"
        ),
        "last_reading_at",
    )
    age = F.col("age_seconds")
    status = (
        F.when(age.isNull(), "never_loaded")
        .when(age > stale_after, "error")
        .otherwise("pass")
    )
    return freshness.withColumn("status", status)


def data_completeness(hourly: DataFrame) -> DataFrame:
    """Compare expected and present hours per site and month, between the site's first and last hour."""
    hour = to_epoch_hour("hour_start")
    days = hourly.groupBy("location", calendar_day("hour_start").alias("date")).agg(
        F.count("*").alias("hours"),
        F.min(hour).alias("first"),
        F.max(hour).alias("last"),
    )
    months = days.repartition("location").groupBy(
        "location", F.trunc("date", "month").alias("month")
    )
    months = months.agg(
        F.sum("hours").alias("present"),
        F.count_if(F.col("hours") == 24).alias("full"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    site_window = Window.partitionBy("location")
    spans = months.withColumns(
        {
            "first": F.min("first").over(site_window),
            "last": F.max("last").over(site_window),
            "silent_until": F.coalesce(
                F.add_months(F.lead("month").over(site_window.orderBy("month")), -1),
                "month",
            ),
        }
    )
    offsets = F.sequence(
        F.lit(0), F.round(F.months_between("silent_until", "month")).cast("int")
    )
    calendar = spans.withColumn("offset", F.explode(offsets)).withColumn(
        "month_start", F.add_months("month", "offset")
    )

    def get_first_epoch_hour(month: Column) -> Column:
        return F.unix_date(month).cast("bigint") * 24

    def zero_fill_gaps(count_column: str) -> Column:
        return F.when(F.col("offset") == 0, F.col(count_column)).otherwise(0)

    start = F.greatest("first", get_first_epoch_hour(F.col("month_start")))
    end = F.least(
        F.col("last") + 1, get_first_epoch_hour(F.add_months("month_start", 1))
    )
    return calendar.select(
        "location",
        "month_start",
        (end - start).alias("expected_hours"),
        zero_fill_gaps("present").alias("present_hours"),
        (zero_fill_gaps("present") / (end - start)).alias("completeness"),
        zero_fill_gaps("full").alias("full_days"),
    )


def _with_previous_high_water_mark(loads: DataFrame) -> DataFrame:
    """Return each load's high-water `mark`: the maximum `newest` over all earlier loads.

    The window is partitioned by month to avoid a global sort. A running maximum per month covers the earlier months.
    """
    loads = loads.withColumn("month", F.floor(F.col("ingest_seq") / (30 * DAY)))
    maxima = sorted(loads.groupBy("month").max("newest").collect())
    prior_marks = zip(
        [month for month, _ in maxima[1:]],
        accumulate((ts for _, ts in maxima), max),
        strict=False,
    )
    prior_marks_df = create_local_df(
        loads.sparkSession, prior_marks, {"month": "bigint", "carried": "bigint"}
    )
    preceding_window = (
        Window.partitionBy("month")
        .orderBy("ingest_seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_water_mark = F.greatest("carried", F.max("newest").over(preceding_window))
    return loads.join(prior_marks_df, "month", "left").select(
        "ingest_seq", high_water_mark.alias("mark")
    )


def arrival_lag(raw: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Report, per load, the arrival lag of new readings and how many predate the previous high-water mark."""
    arrivals = (
        drop_null_keys(raw)
        .groupBy(*READING_KEY)
        .agg(F.min("ingest_seq").alias("ingest_seq"))
    )
    lag = F.col("ingest_seq") - timestamp_to_epoch(epoch_to_timestamp("time"))
    lags = checkpoint(
        arrivals.groupBy("ingest_seq", "time")
        .count()
        .select("ingest_seq", lag.alias("value"), "count")
        .dropna()
    )
    event_time = F.col("ingest_seq") - F.col("value")
    high_water_marks = _with_previous_high_water_mark(
        lags.groupBy("ingest_seq").agg(F.max(event_time).alias("newest"))
    )

    def count_readings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    load_stats = (
        lags.join(high_water_marks, "ingest_seq")
        .groupBy("ingest_seq")
        .agg(
            count_readings_if(F.col("value") > late_after).alias("late_readings"),
            F.max("value").alias("max_lag"),
            count_readings_if(event_time < F.col("mark")).alias("behind_mark"),
        )
    )
    percentiles = {"median_lag": 0.5}
    return (
        compute_order_statistics(
            lags, ["ingest_seq"], get_percentile_ranks(percentiles), weight="count"
        )
        .join(load_stats, "ingest_seq")
        .select(
            "ingest_seq",
            F.col("size").alias("new_readings"),
            "late_readings",
            *interpolate_percentiles(percentiles),
            "max_lag",
            "behind_mark",
        )
    )


def coordinate_drift(
    staged: DataFrame, site_coords: DataFrame, tolerance_km: float = 1.0
) -> DataFrame:
    """Return the reported coordinates that are more than `tolerance_km` from their site's listed position."""
    positions = staged.groupBy("location", "lon", "lat").agg(
        F.count("*").alias("readings"), *time_span_aggregates()
    )
    positions = checkpoint(positions).filter(is_position("lat", "lon"))
    distance = distance_km(to_point("lat", "lon"), to_point("latitude", "longitude"))
    return (
        salted_join(positions, site_coords, ["location"], spread_by=["lon", "lat"])
        .select(
            "location",
            "lon",
            "lat",
            distance.alias("distance_km"),
            "readings",
            "first_time",
            "last_time",
        )
        .filter(F.col("distance_km") > tolerance_km)
    )
