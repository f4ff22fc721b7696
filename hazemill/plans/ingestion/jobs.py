"""Jobs that plan, fetch, validate and load readings."""

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.times import DAY
from hazemill.operators import audit, cursors, landing, responses, series, sites
from hazemill.operators.staging import has_key
from hazemill.plans import inputs
from hazemill.plans.ingestion import files, run
from hazemill.schemas import RAW_READING, READING_KEY
from hazemill.session import checkpoint, make_scratch_path
from hazemill.sources import service, tables
from hazemill.sources.datasets import scan_source
from hazemill.sources.markers import FETCHED, TRIAGED
from hazemill.sources.site_list import read_locations, write_locations
from hazemill.sources.warehouse import Table, Warehouse

# Default run time for request planning: 2024-03-15 00:00 UTC.
PLANNING_TIME = 1710460800

LIVE_POLICY = service.FetchPolicy(
    calls_per_minute=60, retry_wait_seconds=5.0, workers=4
)

_REQUEST_COLUMNS = ("location", "range_start", "range_end")


def _read_cursor_log(spark: SparkSession, source: str) -> DataFrame:
    return scan_source(spark, "ingest_cursors", source, missing_ok=True)


def _init_cursor_table(warehouse: Warehouse, source: str) -> Table:
    return run.adopt_cursors(warehouse, _read_cursor_log(warehouse.spark, source))


def _read_triaged_responses(spark: SparkSession, source: str) -> DataFrame:
    return responses.triage_responses(inputs.read_responses(spark, source))


def site_list_import(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Round-trip the site list through CSV and report which sites have valid, unambiguous coordinates.

    Rows without a name or valid coordinates are quarantined for the list's maintainer to review.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    path = make_scratch_path(spark, "site_list")
    write_locations(scan_source(spark, "sites", source), path)
    sites_df = read_locations(spark, path)
    warehouse.materialize_table(
        sites.get_invalid_site_rows(sites_df), tables.REJECTED_SITES
    )
    return sites.resolve_sites(sites_df)


def read_cursor(spark: SparkSession, source: str) -> DataFrame:
    """Return each listed site's ingestion cursor and whether it fell back to the default."""
    return cursors.read_cursor(
        sites.get_listed_locations(scan_source(spark, "sites", source)),
        _read_cursor_log(spark, source),
    )


def plan_requests(
    spark: SparkSession, source: str, now: int = PLANNING_TIME
) -> DataFrame:
    """Plan the next request for each geolocated site, from its cursor up to `now`."""
    return cursors.plan_requests(
        cursors.read_cursor(
            inputs.read_geolocated_sites(spark, source), _read_cursor_log(spark, source)
        ),
        now,
    )


def gap_backfill_plan(spark: SparkSession, source: str) -> DataFrame:
    """Plan the requests needed to backfill each site's missing hours."""
    return series.plan_gap_requests(inputs.read_site_hours(spark, source))


def fetch_with_retry(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    transport: service.Transport = service.replay_transport,
) -> DataFrame:
    """Send the logged requests through a transport, retry each failure once and store the responses.

    The default transport replays the logged responses and needs no network access.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    response_table = warehouse.table(tables.API_RESPONSES)
    batch_id = warehouse.ledger.next_batch()
    requests_df = service.get_recorded_requests(
        scan_source(spark, "api_responses", source)
    )
    response_table.write_batch(batch_id, service.fetch_history(requests_df, transport))
    warehouse.ledger.record(batch_id, FETCHED)
    return response_table.read([batch_id]).select(
        "request_id",
        "attempts",
        "response_id",
        "location",
        "range_start",
        "range_end",
        "http_status",
        (~responses.call_failed()).alias("succeeded"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.md5("body").alias("body_md5"),
    )


def _get_last_utc_midnight() -> int:
    return int(time.time()) // DAY * DAY


def preview_live_history(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    now: int | None = None,
) -> DataFrame:
    """Dry-run `fetch_live_history` and return the planned requests, each with the outcome "not_sent"."""
    sites_df = scan_source(spark, "sites", source)
    cursor_table = _init_cursor_table(warehouse or Warehouse.scratch(spark), source)
    cursors_df = cursors.read_cursor(
        sites.get_listed_locations(sites_df), cursor_table.read()
    )
    requests_df = run.backfill_requests(
        sites_df, cursors_df, _get_last_utc_midnight() if now is None else now
    )
    return requests_df.select(
        *_REQUEST_COLUMNS,
        F.lit("not_sent").alias("outcome"),
        F.lit(0).alias("readings")
    )


def fetch_live_history(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    transport: service.Transport | None = None,
    now: int | None = None,
    policy: service.FetchPolicy = LIVE_POLICY,
    requests_per_wave: int = run.REQUESTS_PER_WAVE,
) -> DataFrame:
    """Backfill every site from the live API, within its rate limit, and report each request's outcome.

    History is fetched up to `now` (default: the last UTC midnight) and written after each wave of requests.
    If no transport is given, `spark.hazemill.endpoint` must be set to the API endpoint.
    """
    transport = transport or service.get_configured_transport(spark)
    warehouse = warehouse or Warehouse.scratch(spark)
    now = _get_last_utc_midnight() if now is None else now
    _init_cursor_table(warehouse, source)
    live_service = partial(
        run.live_service, warehouse, transport=transport, now=now, policy=policy
    )
    batch_ids = run.fetch_in_waves(
        warehouse,
        scan_source(spark, "sites", source),
        live_service,
        now,
        requests_per_wave,
    )
    landing_df = warehouse.table(tables.LANDING).read(batch_ids)
    return landing_df.select(
        *_REQUEST_COLUMNS,
        "outcome",
        F.coalesce(F.array_size("readings"), F.lit(0)).alias("readings")
    )


def response_triage(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate every response and quarantine the rejected ones with their body and rejection reason."""
    warehouse = warehouse or Warehouse.scratch(spark)
    triaged_df = checkpoint(
        responses.drop_accepted_bodies(_read_triaged_responses(spark, source)).drop(
            "readings"
        )
    )
    _, rejected_df = responses.split_failed_responses(triaged_df)
    batch_id = warehouse.ledger.next_batch()
    warehouse.table(tables.REJECTED_RESPONSES).write_batch(batch_id, rejected_df)
    warehouse.ledger.record(batch_id, TRIAGED)
    reading_count = F.col("reading_count").cast("bigint").alias("readings")
    return triaged_df.select("response_id", "location", "outcome", reading_count)


def flatten_readings(spark: SparkSession, source: str) -> DataFrame:
    """Flatten all accepted responses into raw readings, to rebuild a lost raw table from the API call log."""
    return responses.explode_readings(_read_triaged_responses(spark, source))


def response_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find JSON fields that the API returns but the raw schema does not include."""
    return responses.unknown_members(inputs.read_responses(spark, source))


def lost_fetch_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Find time ranges that were requested but never received, so that they can be refetched."""
    return cursors.lost_ranges(_read_triaged_responses(spark, source))


def commit_cursors(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    shared: bool = False,
) -> DataFrame:
    """Advance each site's stored cursor over its accepted responses, stopping at the first gap.

    If `shared` is set, every site gets the minimum cursor across all sites.
    """
    cursor_table = _init_cursor_table(warehouse or Warehouse.scratch(spark), source)
    updates_df = run.commit_cursor(
        cursor_table,
        scan_source(spark, "sites", source),
        _read_triaged_responses(spark, source),
        shared,
    )
    committed_df = cursor_table.read().join(
        updates_df.drop("last_ingested_at"), "location"
    )
    return committed_df.select(
        "location", "previous_cursor", "last_ingested_at", "held", "updated_at"
    )


def _build_file_report(warehouse: Warehouse) -> DataFrame:
    file_log_df = landing.route_by_location(warehouse.table(tables.FILE_LOG).read())
    return file_log_df.select(
        "file_name",
        "outcome",
        *_REQUEST_COLUMNS,
        "target_table",
        F.col("file_rows").alias("rows_loaded")
    )


def load_landing_files(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the readings in the `landing_files` table to the raw table and report each file's outcome.

    Each file is loaded once. Files with an invalid name or unreadable content are rejected without failing the load.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    landing_df = scan_source(spark, "landing_files", source)
    files.load_new_files(
        warehouse,
        lambda processed_df: landing_df.join(processed_df, "file_name", "left_anti"),
    )
    return _build_file_report(warehouse).join(
        landing_df.select("file_name"), "file_name", "left_semi"
    )


def load_parquet_files(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each Parquet file in the `source` directory once and report on all files processed so far."""
    warehouse = warehouse or Warehouse.scratch(spark)
    files.load_folder(warehouse, source)
    return _build_file_report(warehouse)


def ingest_readings(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run one ingestion against the logged responses and return the raw table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run.recorded_ingestion(warehouse, source).run()
    return warehouse.table(tables.RAW).read().select(*RAW_READING)


def ingest_restart(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Test recovery by stopping an ingestion after the land and append steps, then running it to completion.

    Returns each listed site's distinct reading counts before and after, its cursor and its raw row count.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    run.adopt_history(warehouse, inputs.read_raw(spark, source))
    batch_id = run.recorded_ingestion(warehouse, source).land()
    run.recorded_ingestion(warehouse, source).append()
    run.recorded_ingestion(warehouse, source).run()

    raw_df = warehouse.table(tables.RAW).read()
    readings_df = raw_df.groupBy(*READING_KEY).agg(
        F.min("batch").alias("first_batch"), F.count("*").alias("copies")
    )
    counts_df = readings_df.groupBy("location").agg(
        F.count_if(has_key() & (F.col("first_batch") < batch_id)).alias("keys_before"),
        F.count_if(has_key()).alias("keys_after"),
        F.sum("copies").alias("raw_rows"),
    )
    locations_df = sites.get_listed_locations(scan_source(spark, "sites", source))
    return (
        locations_df.join(warehouse.table(tables.CURSORS).read(), "location")
        .join(counts_df, "location", "left")
        .select("location", "keys_before", "keys_after", "last_ingested_at", "raw_rows")
        .fillna(0)
    )


def union_raw_sources(spark: SparkSession, source: str) -> DataFrame:
    """Count each site's loaded, landed and fetched rows, and the readings missing from the raw table."""
    landing_df = landing.landed_readings(
        landing.triage_files(scan_source(spark, "landing_files", source))
    )
    fetched_df = responses.explode_readings(_read_triaged_responses(spark, source))
    return audit.compare_sources(
        inputs.read_raw(spark, source), landing_df.drop("file_name"), fetched_df
    )
