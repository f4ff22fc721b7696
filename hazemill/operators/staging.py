"""Deduplicate and cast raw rows, which may contain malformed values, into one typed row per reading."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.conditions import all_of
from hazemill.functions.measures import aqi_category
from hazemill.functions.text import safe_cast, safe_cast_sql, sql_literal, surrogate_key
from hazemill.functions.times import EPOCH_SECONDS_RANGE, epoch_to_timestamp
from hazemill.operators.frames import get_pollutant_columns
from hazemill.schemas import (
    AQI_CATEGORIES,
    LINEAGE,
    NO_CATEGORY,
    POLLUTANTS,
    READING_KEY,
)

# Deduplication keeps the row that sorts highest on these columns, with nulls sorting lowest.
RAW_PRECEDENCE = ("ingest_seq", "aqi", *POLLUTANTS)
STAGED_PRECEDENCE = ("ingest_seq", "aqi_text", *POLLUTANTS)


def tag_location(readings: DataFrame, name: str) -> DataFrame:
    """Add a `location` column to readings that were stored without one."""
    return readings.withColumn("location", F.lit(name))


def union_locations(readings_by_site: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-site tables into one raw table. A missing `ingest_seq` column defaults to 0, the oldest load.

    The query plan has one branch per site. For many stored tables, `sources.site_tables` needs just one scan.
    """
    tagged = [
        tag_location(readings, name) for name, readings in readings_by_site.items()
    ]
    with_ingest_seq = [
        df if "ingest_seq" in df.columns else df.withColumn("ingest_seq", F.lit(0))
        for df in tagged
    ]
    return reduce(DataFrame.unionByName, with_ingest_seq).withColumn(
        "ingest_seq", F.col("ingest_seq").cast("bigint")
    )


def has_key() -> Column:
    """Return a predicate that `lon`, `lat` and `time` are all non-null. Empty strings count as present."""
    return all_of(F.col(name).isNotNull() for name in ("lon", "lat", "time"))


def drop_null_keys(raw: DataFrame) -> DataFrame:
    """Drop raw rows with a null `lon`, `lat` or `time`."""
    return raw.filter(has_key())


def dedupe_readings(
    raw: DataFrame,
    keys: Sequence[str] = READING_KEY,
    order_by: Sequence[str] = RAW_PRECEDENCE,
) -> DataFrame:
    """Keep the highest row by `order_by` for each key, returning only the `keys` and `order_by` columns.

    Map-side partial aggregation means each task shuffles only one row per reading.
    """
    deduped = raw.groupBy(*keys).agg(F.max(F.struct(*order_by)).alias("winner"))
    return deduped.select(*keys, "winner.*")


def cast_readings(raw: DataFrame) -> DataFrame:
    """Cast each raw row and add its surrogate key and AQI category, keeping the lineage columns.

    The key is built from the raw strings, so coordinates "10" and "10.0" produce different keys.
    """
    typed = raw.select(
        surrogate_key(*READING_KEY).alias("measurementid"),
        "location",
        safe_cast("lon", "double").alias("lon"),
        safe_cast("lat", "double").alias("lat"),
        epoch_to_timestamp("time").alias("measurement_time"),
        safe_cast("aqi", "bigint").alias("aqi"),
        *get_pollutant_columns(raw),
        "ingest_seq",
        F.col("aqi").alias("aqi_text"),
    )
    leading_cols = typed.columns[: typed.columns.index("aqi") + 1]
    return typed.select(
        *leading_cols,
        aqi_category("aqi").alias("aqi_category"),
        *get_pollutant_columns(raw),
        *LINEAGE,
    )


def cast_timestamped_readings(raw: DataFrame) -> DataFrame:
    """Cast the raw rows that have non-null keys and a valid time, without deduplicating. Supports streaming."""
    return filter_valid_times(cast_readings(drop_null_keys(raw)))


def filter_valid_times(staged: DataFrame) -> DataFrame:
    """Keep the staged readings whose timestamp was parsed successfully."""
    return staged.filter(F.col("measurement_time").isNotNull())


def limit_per_location(staged: DataFrame, limit: int = 100) -> DataFrame:
    """Keep the earliest `limit` readings per site. Spark applies the limit both before and after the shuffle."""
    window = Window.partitionBy("location").orderBy(
        F.asc_nulls_last("measurement_time"), "measurementid"
    )
    return (
        staged.withColumn("_place", F.row_number().over(window))
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def stage_readings(
    raw: DataFrame,
    pollutants: Sequence[str] = POLLUTANTS,
    limit: int | None = None,
    lineage: bool = False,
) -> DataFrame:
    """Return the latest version of each reading as a typed row.

    Selecting fewer `pollutants` gives the same values from a narrower scan and shuffle: columns
    of lower precedence than the last one selected cannot affect them and are pruned. `limit` caps
    the rows per site for a test run, and `lineage` keeps the columns that a merge needs.
    """
    last_required_idx = max(RAW_PRECEDENCE.index(name) for name in ("aqi", *pollutants))
    deduped = dedupe_readings(
        drop_null_keys(raw), order_by=RAW_PRECEDENCE[: last_required_idx + 1]
    )
    staged = cast_readings(deduped.drop(*set(POLLUTANTS).difference(pollutants)))
    if not lineage:
        staged = staged.drop(*LINEAGE)
    return staged if limit is None else limit_per_location(staged, limit)


def build_staging_sql(raw_relation: str, limit: int | None = None) -> str:
    """Build the Spark SQL equivalent of `stage_readings` on `raw_relation`, since catalogs store views only as SQL."""
    key_cols = ", ".join(READING_KEY)
    pollutant_cols = ", ".join(f"`{name}`" for name in POLLUTANTS)
    seconds, aqi, (min_epoch, max_epoch) = (
        safe_cast_sql("time", "bigint"),
        safe_cast_sql("aqi", "bigint"),
        EPOCH_SECONDS_RANGE,
    )
    when_clauses = " ".join(
        f"WHEN {index} THEN {sql_literal(label)}"
        for index, label in AQI_CATEGORIES.items()
    )
    dedupe_sql = f"""
        SELECT {key_cols}, max(struct({", ".join(f"`{name}`" for name in RAW_PRECEDENCE)})) AS winner FROM {raw_relation}
        WHERE lon IS NOT NULL AND lat IS NOT NULL AND time IS NOT NULL GROUP BY {key_cols}"""
    staging_sql = f"""
        SELECT md5(concat_ws('-', {key_cols})) AS measurementid, location,
            {safe_cast_sql("lon", "double")} AS lon, {safe_cast_sql("lat", "double")} AS lat,
            CASE WHEN {seconds} BETWEEN {min_epoch} AND {max_epoch} THEN timestamp_seconds({seconds}) END AS measurement_time,
            {aqi} AS aqi, CASE {aqi} {when_clauses} ELSE {sql_literal(NO_CATEGORY)} END AS aqi_category, {pollutant_cols}
        FROM (SELECT {key_cols}, winner.* FROM ({dedupe_sql}))"""
    if limit is None:
        return staging_sql
    row_number_sql = "row_number() OVER (PARTITION BY location ORDER BY measurement_time NULLS LAST, measurementid)"
    return f"SELECT * EXCEPT (place) FROM (SELECT *, {row_number_sql} AS place FROM ({staging_sql})) WHERE place <= {limit:d}"
