"""Streaming air quality jobs: latest readings, threshold alerts, poor air sessions and the hourly weather join."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hazemill.functions.measures import valid_concentration_or_null
from hazemill.functions.text import surrogate_key
from hazemill.functions.times import (
    EPOCH_SECONDS_RANGE,
    HOUR,
    calendar_day,
    calendar_month,
    epoch_to_timestamp,
    to_epoch_hour,
    epoch_hour_to_timestamp,
    timestamp_to_epoch,
)
from hazemill.operators.alerts import exceeding_readings
from hazemill.operators.merge import merge_into, rewrite_partitions, upsert_by_key
from hazemill.operators.staging import (
    RAW_PRECEDENCE,
    drop_null_keys,
    cast_timestamped_readings,
    cast_readings,
)
from hazemill.schemas import READING_KEY, STAGED_READING
from hazemill.session import cached, checkpoint
from hazemill.sources.tables import BATCH
from hazemill.sources.warehouse import TableSpec, Warehouse
from hazemill.streaming.files import each_batch

LATEST_CONDITIONS = TableSpec("latest_conditions", STAGED_READING)

ALERTS = TableSpec(
    "reading_alerts",
    {
        "limit_id": "bigint",
        "measurementid": "string",
        "location": "string",
        "measurement_time": "timestamp",
        "pollutant": "string",
        "severity": "string",
        "observed_value": "double",
        **BATCH,
    },
    partition_by="batch",
)

SENT_ALERTS = TableSpec(
    "sent_alerts",
    {"limit_id": "bigint", "measurementid": "string", **BATCH, "date": "date"},
    partition_by="date",
    cluster_by=("measurementid",),
)

# A session is stored in every month it spans, so sessions adjacent to a reading can be found in its month partition.
POOR_AIR_SESSIONS = TableSpec(
    "poor_air_sessions",
    {
        "location": "string",
        "first_time": "timestamp",
        "last_time": "timestamp",
        "worst_aqi": "bigint",
        "month_start": "date",
    },
    partition_by="month_start",
)

HOURS_WITH_WEATHER = TableSpec(
    "hours_with_weather",
    {
        "location": "string",
        "hour_start": "timestamp",
        "has_reading": "boolean",
        "peak_no2": "double",
        "peak_pm2_5": "double",
        "has_weather": "boolean",
        "max_temp_c": "double",
        "min_wind_speed": "double",
        "date": "date",
    },
    partition_by="date",
    cluster_by=("location", "hour_start"),
)

POOR_AQI = (4, 5)
_HOURLY_MAX_COLUMNS = (
    "has_reading",
    "peak_no2",
    "peak_pm2_5",
    "has_weather",
    "max_temp_c",
)
_HEX_DIGITS = "0123456789abcdef"


def stream_latest_conditions(
    raw_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert each site's latest reading into `LATEST_CONDITIONS`, breaking timestamp ties by the smallest key.

    The state is one running maximum per site, so late or older rows cannot overwrite a newer reading.
    """
    latest_table = warehouse.table(LATEST_CONDITIONS)
    key_descending = F.translate(
        surrogate_key(*READING_KEY), _HEX_DIGITS, _HEX_DIGITS[::-1]
    ).alias("key_descending")
    timestamped_df = (
        drop_null_keys(raw_df)
        .withColumn("moment", epoch_to_timestamp("time"))
        .filter(F.col("moment").isNotNull())
    )
    latest_row = F.max(
        F.struct("moment", key_descending, *RAW_PRECEDENCE, "lon", "lat", "time")
    )
    latest_df = cast_readings(
        timestamped_df.groupBy("location")
        .agg(latest_row.alias("row"))
        .select("location", "row.*")
    )
    return each_batch(
        latest_df,
        warehouse,
        "latest_conditions",
        lambda df, _: upsert_by_key(latest_table, df, ["location"]),
    )


def stream_threshold_alerts(
    raw_df: DataFrame, warehouse: Warehouse, limits_df: DataFrame
) -> DataStreamWriter:
    """Append one row to `ALERTS` per one-hour limit and reading, if any version of the reading exceeds the limit.

    Each batch writes its new alerts to its own partition for a downstream notifier. `SENT_ALERTS`
    tracks them by reading date, so deduplication scans only the date partitions present in the batch.
    """
    alerts_table = warehouse.table(ALERTS)
    sent_table = warehouse.table(SENT_ALERTS)
    join_keys = ["limit_id", "measurementid"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            exceeding_readings(batch_df, limits_df).withColumn(
                "date", calendar_day("measurement_time")
            )
        ) as alerts_df:
            sent_df = sent_table.read(sent_table.partitions_of(alerts_df)).filter(
                F.col("batch") < batch_id
            )
            new_alerts_df = checkpoint(alerts_df.join(sent_df, join_keys, "left_anti"))
        alerts_table.write_batch(batch_id, new_alerts_df)
        sent_table.append(new_alerts_df.withColumn("batch", F.lit(batch_id)))

    return each_batch(raw_df, warehouse, "threshold_alerts", process_batch)


def merge_sessions(sessions_df: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge each site's sessions that overlap or are at most `max_gap_seconds` apart."""
    site_window = Window.partitionBy("location").orderBy("first_time", "last_time")
    previous_max_end = F.max(timestamp_to_epoch("last_time")).over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        timestamp_to_epoch("first_time") - previous_max_end > max_gap_seconds
    )
    sessionized_df = sessions_df.withColumn("opens", is_new_session).withColumn(
        "session", F.count_if("opens").over(site_window)
    )
    return _aggregate_sessions(sessionized_df.groupBy("location", "session")).drop(
        "session"
    )


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.max("worst_aqi").alias("worst_aqi"),
    )


def _explode_by_month(sessions_df: DataFrame, padding_seconds: int = 0) -> DataFrame:
    """Explode each session into one row per month from `_from` to `_until`, its bounds padded by `padding_seconds`."""
    min_epoch, max_epoch = map(F.lit, EPOCH_SECONDS_RANGE)
    start_epoch = F.greatest(
        timestamp_to_epoch("first_time") - padding_seconds, min_epoch
    )
    end_epoch = F.least(timestamp_to_epoch("last_time") + padding_seconds, max_epoch)
    ranges_df = sessions_df.withColumns(
        {
            "_from": F.timestamp_seconds(start_epoch),
            "_until": F.timestamp_seconds(end_epoch),
        }
    )
    first_month = calendar_month("_from")
    last_month = calendar_month("_until")
    offsets = F.sequence(
        F.lit(0),
        12 * (F.year(last_month) - F.year(first_month))
        + F.month(last_month)
        - F.month(first_month),
    )
    return ranges_df.withColumn(
        "month_start",
        F.explode(
            F.transform(offsets, lambda offset: F.add_months(first_month, offset))
        ),
    )


def _join_overlapping_sessions(
    stored: DataFrame, ranges_df: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join stored sessions to `_explode_by_month` output on site, month and time range overlap."""
    ranges_df = ranges_df.select(
        F.col("location").alias("_site"),
        F.col("month_start").alias("_month"),
        "_from",
        "_until",
    )
    join_condition = F.expr(
        "location = _site AND month_start = _month AND last_time >= _from AND first_time <= _until"
    )
    return stored.join(ranges_df, join_condition, how)


def stream_poor_air_sessions(
    raw_df: DataFrame, warehouse: Warehouse, max_gap_seconds: int = 3 * HOUR
) -> DataStreamWriter:
    """Sessionize each site's poor air readings into `POOR_AIR_SESSIONS`. A late reading may merge two sessions."""
    sessions_table = warehouse.table(POOR_AIR_SESSIONS)
    event_time = F.col("measurement_time")
    poor_air_df = (
        cast_timestamped_readings(raw_df)
        .filter(F.col("aqi").isin(*POOR_AQI))
        .select(
            "location",
            event_time.alias("first_time"),
            event_time.alias("last_time"),
            F.col("aqi").alias("worst_aqi"),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Readings in one time bucket always share a session, so pre-aggregating leaves few rows per site and day to merge.
        time_bucket = F.floor(
            timestamp_to_epoch("first_time") / (max_gap_seconds + 1)
        ).alias("block")
        sessions_table.finish_pending()
        with cached(
            _aggregate_sessions(batch_df.groupBy("location", time_bucket)).drop("block")
        ) as new_df:
            ranges_df = _explode_by_month(new_df, max_gap_seconds)
            adjacent_df = _join_overlapping_sessions(
                sessions_table.read(sessions_table.partitions_of(ranges_df)),
                ranges_df,
                "left_semi",
            ).drop("month_start")
            changed_df = checkpoint(
                _explode_by_month(
                    merge_sessions(
                        adjacent_df.unionByName(new_df), max_gap_seconds
                    ).subtract(adjacent_df)
                )
            )

        def apply_changes(stored: DataFrame) -> DataFrame:
            return _join_overlapping_sessions(
                stored, changed_df, "left_anti"
            ).unionByName(changed_df.select(stored.columns))

        rewrite_partitions(sessions_table, changed_df, apply_changes)

    return each_batch(poor_air_df, warehouse, "poor_air_sessions", process_batch)


def read_poor_air_sessions(warehouse: Warehouse) -> DataFrame:
    """Read the stored sessions, deduplicated across month partitions."""
    sessions_df = warehouse.table(POOR_AIR_SESSIONS).read()
    return sessions_df.filter(
        F.col("month_start") == calendar_month("first_time")
    ).drop("month_start")


def _aggregate_hours(df: DataFrame) -> DataFrame:
    return df.groupBy("location", "hour_start", "date").agg(
        *[F.max(name).alias(name) for name in _HOURLY_MAX_COLUMNS],
        F.min("min_wind_speed").alias("min_wind_speed")
    )


def _merge_into_stored(stored: Column, new: Column) -> Column:
    merged_columns = {
        name: F.greatest(stored[name], new[name]) for name in _HOURLY_MAX_COLUMNS
    }
    merged_columns["min_wind_speed"] = F.least(
        stored["min_wind_speed"], new["min_wind_speed"]
    )
    return F.struct(
        *[
            merged_columns.get(name, stored[name]).alias(name)
            for name in HOURS_WITH_WEATHER.columns
        ]
    )


def stream_weather_join(
    raw_df: DataFrame, reports_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Merge readings and weather reports into one row of `HOURS_WITH_WEATHER` per site and hour.

    Either side may arrive first, with no limit on lateness. Every aggregate is a min or max, so
    the merge is idempotent. Read the result with `read_joined_hours`.
    """
    hourly_table = warehouse.table(HOURS_WITH_WEATHER)
    readings_df = cast_timestamped_readings(raw_df).select(
        "location",
        epoch_hour_to_timestamp(to_epoch_hour("measurement_time")).alias("hour_start"),
        F.lit(True).alias("has_reading"),
        valid_concentration_or_null("no2").alias("peak_no2"),
        valid_concentration_or_null("pm2_5").alias("peak_pm2_5"),
    )
    weather_df = reports_df.filter(F.col("observed_at").isNotNull()).select(
        "location",
        epoch_hour_to_timestamp(to_epoch_hour("observed_at")).alias("hour_start"),
        F.lit(False).alias("has_reading"),
        F.col("temp_c").alias("max_temp_c"),
        F.col("wind.speed").alias("min_wind_speed"),
    )
    combined_df = readings_df.unionByName(
        weather_df, allowMissingColumns=True
    ).withColumns(
        {"has_weather": ~F.col("has_reading"), "date": calendar_day("hour_start")}
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_into(
            hourly_table,
            _aggregate_hours(batch_df),
            ["location", "hour_start"],
            _merge_into_stored,
        )

    return each_batch(combined_df, warehouse, "weather_join", process_batch)


def read_joined_hours(warehouse: Warehouse) -> DataFrame:
    """Read the site-hours that have a reading, with or without weather data."""
    return (
        warehouse.table(HOURS_WITH_WEATHER)
        .read()
        .filter("has_reading")
        .drop("has_reading", "date")
    )
