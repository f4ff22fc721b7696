"""Jobs that build and maintain the staging view, the fact table and the marts."""

import time
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.times import calendar_month, seconds_to_timestamp
from hazemill.operators import fact, history, marts, staging
from hazemill.operators.cursors import plan_requests, read_cursor
from hazemill.operators.frames import join_null_safe
from hazemill.operators.landing import TABLE_PREFIX
from hazemill.operators.merge import upsert_by_key
from hazemill.operators.quality import FACT_CHECKS, STAGING_CHECKS, Check
from hazemill.operators.site_days import with_date, with_month
from hazemill.operators.sites import get_listed_locations
from hazemill.plans import inputs
from hazemill.plans.ingestion import run
from hazemill.plans.inputs import RECENT_SINCE
from hazemill.plans.warehouse import build, rollback
from hazemill.schemas import RAW_READING, STAGED_READING
from hazemill.session import checkpoint, create_local_df
from hazemill.sources.datasets import scan_source, get_source_relation
from hazemill.sources.markers import list_names
from hazemill.sources.service import FetchPolicy, Transport
from hazemill.sources.tables import (
    COMPACTED_RAW,
    CURSORS,
    DAILY_MART,
    FACT,
    SITE_TABLES,
    YEAR_ON_YEAR_MART,
)
from hazemill.sources.warehouse import Warehouse

# Starting `ingest_seq` of each batch after the first: 2024-01-01 and 2024-03-06.
BATCH_STARTS = (1704067200, RECENT_SINCE)

# Scheduled run times (2024-03-13 and 2024-03-15) and the range of loads to roll back (2024-03-08).
RUN_TIMES = (1710288000, 1710460800)
BAD_LOADS = (1709856000, 1709942400)


def _publish_staging(
    warehouse: Warehouse, source: str, limit: int | None = None
) -> None:
    raw_relation = get_source_relation(warehouse.spark, "raw_readings", source)
    warehouse.materialize_view(
        staging.build_staging_sql(raw_relation, limit), build.STAGING_VIEW
    )


def dedupe_readings(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the raw readings without casting them, to inspect the rows that staging uses."""
    return staging.dedupe_readings(
        staging.drop_null_keys(inputs.read_raw(spark, source))
    ).select(*RAW_READING)


def stage_readings(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean, deduplicate and cast the raw readings, add keys and labels, and publish the staging view.

    Filters on the view's `location` are pushed down to the scan, so reading one site is cheap.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    _publish_staging(warehouse, source)
    return staging.stage_readings(inputs.read_raw(spark, source))


def staging_test_run(
    spark: SparkSession, source: str, limit: int | None = 100
) -> DataFrame:
    """Stage each site's earliest readings for a cheap test build. Pass `limit=None` to stage all readings."""
    return staging.stage_readings(inputs.read_raw(spark, source), limit=limit)


def fact_full_build(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the fact table from scratch: partitioned by day, clustered by site and documented."""
    warehouse = warehouse or Warehouse.scratch(spark)
    fact_df = warehouse.materialize_table(
        fact.fact_rows(inputs.read_raw(spark, source)), FACT, arranged=True
    )
    return fact_df.select(*STAGED_READING, "measurement_date")


def import_site_tables(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    tables: Mapping[str, str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Build the fact table from one raw table per site, each a subfolder of `source`.

    `tables` maps each site to its subfolder. By default, a subfolder named raw_NAME is the table for site NAME.
    """
    if tables is None:
        folders = [
            name for name in list_names(spark, source) if not name.endswith(".parquet")
        ]
        tables = {
            name.removeprefix(TABLE_PREFIX): name
            for name in folders
            if name.startswith(TABLE_PREFIX)
        }
    site_tables_df = create_local_df(spark, tables.items(), SITE_TABLES.columns)
    fact_df = build.build_from_site_tables(
        warehouse or Warehouse.scratch(spark), source, site_tables_df, limit
    )
    return fact_df.select(*STAGED_READING, "measurement_date")


def fact_incremental_merge(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    batch_starts: Sequence[int] = BATCH_STARTS,
) -> DataFrame:
    """Upsert the raw loads into the fact table in batches. `last_batch` is the batch that last wrote each row."""
    fact_table = (warehouse or Warehouse.scratch(spark)).table(
        FACT.extended("fact_by_batch", last_batch="int")
    )
    raw_df = inputs.read_raw(spark, source)
    ingest_seq = F.col("ingest_seq")
    start_filters = [F.lit(True), *(ingest_seq >= start for start in batch_starts)]
    end_filters = [*(ingest_seq < start for start in batch_starts), F.lit(True)]
    for batch_id, (start_filter, end_filter) in enumerate(
        zip(start_filters, end_filters, strict=True), start=1
    ):
        batch_df = fact.fact_rows(raw_df.filter(start_filter & end_filter))
        upsert_by_key(
            fact_table,
            batch_df.withColumn("last_batch", F.lit(batch_id)),
            ["measurementid"],
            arranged=True,
        )
    return fact_table.read().select(*STAGED_READING, "last_batch")


def fact_high_water_refresh(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    since_seq: int = RECENT_SINCE,
    cutoff_locations: Collection[str] | None = None,
) -> DataFrame:
    """Write the loads before `since_seq`, then upsert only readings at or after the high-water mark.

    The high-water mark is the latest stored measurement time. It applies to `cutoff_locations`
    (default: all sites). `refreshed` flags the upserted rows.
    """
    fact_table = (warehouse or Warehouse.scratch(spark)).table(
        FACT.extended("fact_to_mark", refreshed="boolean")
    )
    raw_df = inputs.read_raw(spark, source)
    initial_df = fact.fact_rows(raw_df.filter(F.col("ingest_seq") < since_seq))
    fact_table.replace(initial_df.withColumn("refreshed", F.lit(False)), arranged=True)
    high_water_mark = fact.high_water_mark(fact.newest_day(fact_table))
    incremental_df = fact.since_high_water_mark(
        fact.fact_rows(raw_df), high_water_mark, cutoff_locations
    )
    upsert_by_key(
        fact_table,
        incremental_df.withColumn("refreshed", F.lit(True)),
        ["measurementid"],
        arranged=True,
    )
    return fact_table.read().select(*STAGED_READING, "refreshed")


def fact_site_sync(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Archive the fact rows of sites that are no longer listed, and report listed sites that need a backfill.

    If a site is listed again, its rows are restored from the archive.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    fact_table = warehouse.table(FACT)
    archive_table = warehouse.table(
        replace(
            FACT, name="fact_archive", description="The readings of unlisted sites."
        )
    )
    build.merge_unseen_loads(warehouse, inputs.read_raw(spark, source))

    def count_by_location(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("location").agg(F.count("*").alias(alias))

    listed_sites_df = get_listed_locations(
        scan_source(spark, "sites", source)
    ).withColumn("listed", F.lit(True))
    action = (
        F.when(F.isnull("listed"), "archive")
        .when(F.isnull("rows_before"), "backfill")
        .otherwise("keep")
    )
    for table in (fact_table, archive_table):
        table.finish_pending()
    readings_df = fact_table.read().select("location", "measurementid")
    if not archive_table.is_new():
        readings_df = readings_df.union(
            archive_table.read().select(readings_df.columns)
        ).distinct()
    all_sites_df = count_by_location(readings_df, "rows_before").join(
        listed_sites_df, "location", "full"
    )
    actions_df = checkpoint(
        all_sites_df.select("location", action.alias("action"), "rows_before")
    )
    if not archive_table.is_new():
        fact.archive_sites(
            archive_table, fact_table, actions_df.filter(F.col("action") == "keep")
        )
    fact.archive_sites(
        fact_table, archive_table, actions_df.filter(F.col("action") == "archive")
    )
    return (
        actions_df.join(
            count_by_location(fact_table.read(), "rows_after"), "location", "left"
        )
        .join(
            count_by_location(archive_table.read(), "rows_archived"), "location", "left"
        )
        .fillna(0)
    )


def fact_change_feed(
    spark: SparkSession, source: str, since_seq: int = RECENT_SINCE
) -> DataFrame:
    """Return the fact table inserts and updates produced by loads at or after `since_seq`."""
    return history.change_feed(inputs.read_raw(spark, source), since_seq)


def revision_history(spark: SparkSession, source: str) -> DataFrame:
    """Return every version of each reading, with the range of loads for which it was valid."""
    return history.revision_history(inputs.read_raw(spark, source))


def raw_compaction(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Copy the raw table into monthly partitions without exact duplicates, and return per-month statistics."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_df = inputs.read_raw(spark, source).withColumn(
        "load_month", calendar_month(seconds_to_timestamp("ingest_seq"))
    )
    # Range partitioning co-locates duplicate rows, so distinct() needs no extra shuffle.
    partitioned_df = raw_df.repartitionByRange(
        COMPACTED_RAW.partition_by, *COMPACTED_RAW.cluster_by
    )
    compacted_df = warehouse.materialize_table(
        partitioned_df.distinct(), COMPACTED_RAW, arranged=True
    )
    counts_df = compacted_df.groupBy(
        "load_month",
        "location",
        "ingest_seq",
        F.col("_metadata.file_path").alias("file"),
    ).count()
    after_df = counts_df.groupBy("load_month").agg(
        F.sum("count").alias("rows_after"),
        F.count_distinct("location").alias("locations"),
        F.count_distinct("ingest_seq").alias("loads"),
        F.count_distinct("file").alias("files"),
    )
    before_df = raw_df.groupBy("load_month").agg(F.count("*").alias("rows_before"))
    return join_null_safe(before_df, after_df, ["load_month"], "inner")


def daily_means(spark: SparkSession, source: str) -> DataFrame:
    """Compute the per-site daily means used by both marts, with one column for each of the eight pollutants."""
    return marts.daily_means(inputs.read_staged(spark, source))


def daily_pollution(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the daily mart: the mean of each pollutant except ozone per site and day, in long format."""
    means_df = marts.daily_means(inputs.read_staged(spark, source))
    return build.build_daily_mart(warehouse or Warehouse.scratch(spark), means_df).drop(
        "month_start"
    )


def daily_mart_refresh(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    since_seq: int = RECENT_SINCE,
) -> DataFrame:
    """Build the daily mart from the loads before `since_seq`, then recompute the rows affected by later loads."""
    mart_table = (warehouse or Warehouse.scratch(spark)).table(
        DAILY_MART.extended("daily_refreshed", recomputed="boolean")
    )
    raw_df = inputs.read_raw(spark, source)
    is_new = F.col("ingest_seq") >= since_seq
    initial_df = marts.daily_pollution(
        marts.daily_means(staging.stage_readings(raw_df.filter(~is_new)))
    )
    mart_table.replace(with_month(initial_df).withColumn("recomputed", F.lit(False)))
    build.refresh_daily_mart(mart_table, raw_df, raw_df.filter(is_new))
    return mart_table.read().drop("month_start")


def latest_full_day(spark: SparkSession, source: str) -> DataFrame:
    """Return each site's reporting date for the year-on-year mart, including sites that the mart excludes."""
    return marts.latest_full_day(with_date(inputs.read_raw(spark, source)))


def pair_periods(spark: SparkSession, source: str) -> DataFrame:
    """Return the two daily means used to compute each percentage change in the year-on-year mart."""
    return marts.compared_days(marts.anchor_day_means(inputs.read_raw(spark, source)))


def pct_change_from_prev_year(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the year-on-year mart, comparing each site's latest full day with the same date a year earlier."""
    means_df = marts.anchor_day_means(inputs.read_raw(spark, source))
    return build.build_year_on_year_mart(
        warehouse or Warehouse.scratch(spark), means_df
    )


def warehouse_build(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    limit: int | None = None,
    staging_checks: Sequence[Check] = STAGING_CHECKS,
    fact_checks: Sequence[Check] = FACT_CHECKS,
) -> DataFrame:
    """Build staging, the fact table and both marts with quality checks between steps, and report on each model.

    `limit` caps the number of readings per site, for a test build.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    _publish_staging(warehouse, source, limit)
    return build.build_warehouse(
        warehouse, inputs.read_raw(spark, source), staging_checks, fact_checks, limit
    )


def _bootstrap_warehouse(
    spark: SparkSession, source: str, warehouse: Warehouse | None
) -> Warehouse:
    """Return the warehouse after seeding it with the source's raw table and merging new loads into the fact table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run.adopt_history(warehouse, inputs.read_raw(spark, source))
    build.merge_new_loads(warehouse)
    return warehouse


def _fetch(
    warehouse: Warehouse,
    source: str,
    transport: Transport | None,
    now: int,
    policy: FetchPolicy,
) -> None:
    """Ingest up to `now` through `transport`, or replay the source's API call log if no transport is given."""
    spark = warehouse.spark
    run.adopt_cursors(
        warehouse, scan_source(spark, "ingest_cursors", source, missing_ok=True)
    )
    if transport is None:
        service = partial(
            run.replayed_service,
            warehouse,
            responses=scan_source(spark, "api_responses", source),
        )
    else:
        service = partial(
            run.live_service, warehouse, transport=transport, policy=policy
        )
    sites_df = scan_source(spark, "sites", source)
    is_rate_limited = transport is not None and policy.calls_per_minute
    run.fetch_in_waves(
        warehouse,
        sites_df,
        partial(service, now=now),
        now,
        max_waves=None if is_rate_limited else run.UNPACED_WAVES,
    )


def responses_to_marts(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    transport: Transport | None = None,
    now: int | None = None,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Run the scheduled pipeline from API responses to both marts, and return the year-on-year mart.

    Responses are fetched through `transport` up to `now` (default: the current time), or read from the
    source's log if no transport is given. On the first run, the warehouse is seeded with the source's
    raw table and the fact table is built from it.
    """
    warehouse = _bootstrap_warehouse(spark, source, warehouse)
    if transport is None:
        return build.scheduled_run(
            warehouse, run.recorded_ingestion(warehouse, source)
        )[YEAR_ON_YEAR_MART.name]
    _fetch(
        warehouse, source, transport, int(time.time()) if now is None else now, policy
    )
    return build.update_models(warehouse)[YEAR_ON_YEAR_MART.name]


def fetch_to_marts(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    transport: Transport | None = None,
    run_times: Sequence[int] = RUN_TIMES,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Plan, fetch, load, merge and rebuild the marts at each of `run_times`, and return the daily mart.

    If no transport is given, the source's API call log is replayed. Each row includes the site's
    final cursor, which is null if no run needed a request for that site.
    """
    warehouse = _bootstrap_warehouse(spark, source, warehouse)
    for run_time in run_times:
        _fetch(warehouse, source, transport, run_time, policy)
        build.update_models(warehouse)
    initial_cursors_df = scan_source(spark, "ingest_cursors", source, missing_ok=True)
    requests_df = plan_requests(
        read_cursor(inputs.read_geolocated_sites(spark, source), initial_cursors_df),
        max(run_times),
    )
    cursors_df = read_cursor(
        requests_df.select("location"), warehouse.table(CURSORS).read()
    )
    cursors_df = cursors_df.select(
        "location", F.col("cursor").alias("last_ingested_at")
    )
    mart_df = warehouse.table(DAILY_MART).read().drop("month_start")
    return mart_df.join(cursors_df, "location", "left").select(
        *mart_df.columns, "last_ingested_at"
    )


def load_rollback(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    loads: Sequence[int] = BAD_LOADS,
) -> DataFrame:
    """Roll back the loads in the range `[loads[0], loads[1])` from the raw table, the fact table and both marts.

    Returns the fact table, where `restored` flags readings that were reverted to an earlier version.
    """
    warehouse = _bootstrap_warehouse(spark, source, warehouse)
    rollback.withdraw_loads(warehouse, *loads)
    return rollback.with_restored(warehouse, *loads).select(*STAGED_READING, "restored")
