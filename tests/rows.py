"""Builders for small, inline test inputs."""

import datetime as dt
import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazemill.functions.times import HOUR
from hazemill.schemas import POLLUTANTS, RAW_READING, RESPONSE, SITE, Schema, to_ddl

FIRST_HOUR = "2024-01-01"


def to_epoch_seconds(iso_timestamp: str) -> int:
    """Convert an ISO-formatted UTC date or timestamp to epoch seconds."""
    return int(
        dt.datetime.fromisoformat(iso_timestamp).replace(tzinfo=dt.UTC).timestamp()
    )


def to_utc_datetime(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, dt.UTC)


def hour_at(offset: int) -> dt.datetime:
    """Return the UTC timestamp `offset` hours after `FIRST_HOUR`."""
    return to_utc_datetime(to_epoch_seconds(FIRST_HOUR) + offset * HOUR)


def day(offset: int) -> dt.date:
    return hour_at(24 * offset).date()


def make_arrow_table(rows: Iterable[dict | Sequence], schema: Schema) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: Schema
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows as tuples, with timestamps in UTC regardless of the system time zone."""
    selected_df = df.select(*columns or df.columns)
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def make_raw_row(**overrides) -> dict:
    defaults = {
        "location": "Harbour",
        "ingest_seq": 1,
        "lon": "10.0",
        "lat": "-10.0",
        "aqi": "2",
        "time": "1709251200",
    }
    return defaults | dict.fromkeys(POLLUTANTS, 1.0) | overrides


def make_raw_row_at(iso_timestamp: str, **overrides) -> dict:
    return make_raw_row(time=str(to_epoch_seconds(iso_timestamp)), **overrides)


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, RAW_READING)


def make_reading(time: float = 1709251200, aqi: float = 2, **components) -> dict:
    """Build one element of the `list` field in an API response."""
    return {
        "main": {"aqi": aqi},
        "components": dict.fromkeys(POLLUTANTS, 1.5) | components,
        "dt": time,
    }


def body(readings: Sequence, lon: float = 10.0, lat: float = -10.0) -> str:
    return json.dumps({"coord": {"lon": lon, "lat": lat}, "list": readings})


def make_response_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build API responses with sequential IDs, applying each row's overrides to valid defaults."""
    defaults = {
        "location": "Harbour",
        "range_start": 0,
        "range_end": 1,
        "http_status": 200,
        "body": body([make_reading()]),
    }
    responses = [
        defaults
        | {
            "response_id": index,
            "request_id": index,
            "fetched_at": to_utc_datetime(index),
        }
        | overrides
        for index, overrides in enumerate(rows)
    ]
    return make_df(spark, responses, RESPONSE)


def make_site_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, SITE)


def make_hourly_df(
    spark: SparkSession, series_by_site: dict[str, dict[str, Sequence]]
) -> DataFrame:
    """Build an hourly series starting at `FIRST_HOUR` from each site's values per pollutant."""
    pollutants = list(next(iter(series_by_site.values())))
    rows = [
        (site, hour_at(offset), *values)
        for site, series in series_by_site.items()
        for offset, values in enumerate(zip(*series.values(), strict=True))
    ]
    return make_df(
        spark,
        rows,
        {
            "location": "string",
            "hour_start": "timestamp",
            **dict.fromkeys(pollutants, "double"),
        },
    )


def make_daily_df(
    spark: SparkSession, means_by_site: dict[str, dict[int, float]]
) -> DataFrame:
    """Build a daily PM2.5 series from each site's means, keyed by `day` offset."""
    rows = [
        (site, day(offset), "pm2_5", mean)
        for site, means in means_by_site.items()
        for offset, mean in means.items()
    ]
    return make_df(
        spark,
        rows,
        {
            "location": "string",
            "date": "date",
            "pollutant": "string",
            "daily_mean": "double",
        },
    )
