"""Streaming ingestion monitoring: data quality faults in incoming rows and API call failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hazemill.functions.conditions import any_of
from hazemill.functions.measures import valid_aqi_or_null
from hazemill.functions.text import safe_cast
from hazemill.functions.times import epoch_to_timestamp
from hazemill.operators.merge import upsert_by_key
from hazemill.operators.responses import call_failed
from hazemill.operators.staging import has_key
from hazemill.schemas import POLLUTANTS, RAW_READING
from hazemill.sources.tables import BATCH
from hazemill.sources.warehouse import TableSpec, Warehouse
from hazemill.streaming.files import each_batch

_COUNT_COLUMNS = (
    "raw_rows",
    "null_key_rows",
    "bad_time_rows",
    "bad_aqi_rows",
    "null_value_rows",
    "zero_value_rows",
    "negative_value_rows",
)

NULL_KEY_ROWS = TableSpec(
    "keyless_readings", {**RAW_READING, **BATCH}, partition_by="batch"
)
FAULTS_BY_BATCH = TableSpec(
    "faults_by_batch",
    {**dict.fromkeys(("ingest_seq", *_COUNT_COLUMNS), "bigint"), **BATCH},
    partition_by="batch",
)
FETCH_HEALTH = TableSpec(
    "fetch_health",
    {
        "window_start": "timestamp",
        **dict.fromkeys(("calls", "failed", "rate_limited", "unanswered"), "bigint"),
        "failure_rate": "double",
    },
)

RATE_LIMITED_STATUS = 429


def count_faults(raw_df: DataFrame) -> DataFrame:
    """Count each load's total rows, null-key rows, and keyed rows with each type of fault."""
    pollutant_columns = [F.col(name) for name in POLLUTANTS]

    def count_keyed_rows(condition: Column) -> Column:
        return F.count_if(has_key() & condition)

    return raw_df.groupBy("ingest_seq").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~has_key()).alias("null_key_rows"),
        count_keyed_rows(epoch_to_timestamp("time").isNull()).alias("bad_time_rows"),
        count_keyed_rows(valid_aqi_or_null(safe_cast("aqi", "bigint")).isNull()).alias(
            "bad_aqi_rows"
        ),
        count_keyed_rows(any_of(column.isNull() for column in pollutant_columns)).alias(
            "null_value_rows"
        ),
        count_keyed_rows(any_of(column == 0 for column in pollutant_columns)).alias(
            "zero_value_rows"
        ),
        count_keyed_rows(any_of(column < 0 for column in pollutant_columns)).alias(
            "negative_value_rows"
        ),
    )


def stream_quality_monitor(raw_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Quarantine null-key rows in `NULL_KEY_ROWS` and count faults. Read the counts with `read_fault_totals`."""
    quarantine_table = warehouse.table(NULL_KEY_ROWS)
    faults_table = warehouse.table(FAULTS_BY_BATCH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.write_batch(batch_id, batch_df.filter(~has_key()))
        faults_table.write_batch(batch_id, count_faults(batch_df))

    return each_batch(raw_df, warehouse, "quality_monitor", process_batch)


def read_fault_totals(warehouse: Warehouse) -> DataFrame:
    """Read each load's row and fault counts, summed across micro-batches."""
    batch_counts_df = warehouse.table(FAULTS_BY_BATCH).read()
    return batch_counts_df.groupBy("ingest_seq").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def stream_fetch_health(
    responses: DataFrame,
    warehouse: Warehouse,
    window_duration: str = "15 minutes",
    slide_duration: str = "5 minutes",
) -> DataStreamWriter:
    """Upsert call and failure counts for each sliding window into `FETCH_HEALTH`.

    The state is one row per window, about 100,000 a year, regardless of call volume.
    """
    health_table = warehouse.table(FETCH_HEALTH)
    status = F.col("http_status")
    windowed_df = responses.groupBy(
        F.window("fetched_at", window_duration, slide_duration)
    ).agg(
        F.count("*").alias("calls"),
        F.count_if(call_failed()).alias("failed"),
        F.count_if(status == RATE_LIMITED_STATUS).alias("rate_limited"),
        F.count_if(status.isNull()).alias("unanswered"),
        (F.count_if(call_failed()) / F.count("*")).alias("failure_rate"),
    )
    metrics_df = windowed_df.withColumn("window_start", F.col("window.start"))
    return each_batch(
        metrics_df,
        warehouse,
        "fetch_health",
        lambda df, _: upsert_by_key(health_table, df, ["window_start"]),
    )
