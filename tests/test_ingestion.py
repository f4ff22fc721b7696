import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazemill.functions.times import DAY
from hazemill.plans.ingestion import files, jobs
from hazemill.schemas import CURSOR, DEFAULT_CURSOR, READING
from hazemill.sources import tables
from hazemill.sources.markers import FILED, Ledger
from hazemill.sources.service import ENDPOINT_SETTING, ConfigurationError, FetchPolicy
from tests.rows import (
    make_arrow_table,
    body,
    make_raw_row,
    make_reading,
    collect_sorted_rows,
)

START, END = DEFAULT_CURSOR, DEFAULT_CURSOR + DAY
RESPONSE_BODIES = {
    "Sound": body([make_reading(1), make_reading(2)]),
    "Quiet": body([]),
    "Broken": "{",
    "Unlisted": body([make_reading(3)]),
}


class SimulatedCrash(Exception):
    pass


def read_cursors(warehouse) -> dict:
    return dict(
        collect_sorted_rows(
            warehouse.table(tables.CURSORS).read(), "location", "last_ingested_at"
        )
    )


def assert_loaded_once(warehouse):
    assert collect_sorted_rows(
        warehouse.table(tables.RAW).read(), "location", "time"
    ) == [("Sound", "1"), ("Sound", "2")]
    assert read_cursors(warehouse) == {
        "Sound": END,
        "Quiet": END,
        "Broken": START,
        "Unlisted": 5,
    }


def test_backfill_requires_endpoint(spark, small):
    with pytest.raises(ConfigurationError, match=ENDPOINT_SETTING):
        jobs.fetch_live_history(spark, small)


def test_dry_run_plans_requests_without_sending_them(spark, small, warehouse):
    planned_df = jobs.preview_live_history(
        spark, small, warehouse, now=jobs.PLANNING_TIME
    )
    assert collect_sorted_rows(planned_df.select("outcome").distinct()) == [
        ("not_sent",)
    ]
    ranges_df = planned_df.groupBy("location").agg(
        F.min("range_start").alias("start"), F.max("range_end").alias("end")
    )
    assert collect_sorted_rows(ranges_df) == collect_sorted_rows(
        jobs.plan_requests(spark, small), "location", "range_start", "range_end"
    )
    assert warehouse.table(tables.RAW).is_new()


def test_landing_files_are_loaded_once_or_quarantined(spark, awkward, warehouse):
    jobs.load_landing_files(spark, awkward, warehouse)
    report_df = jobs.load_landing_files(spark, awkward, warehouse)
    reported_counts_df = (
        report_df.filter("rows_loaded > 0")
        .groupBy("target_table")
        .agg(F.sum("rows_loaded").alias("count"))
    )
    assert collect_sorted_rows(
        warehouse.table(tables.RAW).read().groupBy("target_table").count()
    ) == collect_sorted_rows(reported_counts_df)
    quarantined_df = warehouse.table(tables.REJECTED_FILES).read()
    not_loaded_df = report_df.filter("outcome != 'loaded'")
    assert collect_sorted_rows(
        quarantined_df, "file_name", "outcome"
    ) == collect_sorted_rows(not_loaded_df, "file_name", "outcome")


def test_triage_quarantines_every_rejected_response(spark, awkward, warehouse):
    rejected_df = jobs.response_triage(spark, awkward, warehouse).filter(
        "outcome != 'ok'"
    )
    expected_df = rejected_df.join(
        spark.read.parquet(f"{awkward}/api_responses.parquet"), "response_id"
    )
    columns = ("response_id", "outcome", "body")
    assert collect_sorted_rows(
        warehouse.table(tables.REJECTED_RESPONSES).read(), *columns
    ) == collect_sorted_rows(expected_df, *columns)


@pytest.mark.parametrize("step", [FILED])
def test_incremental_folder_load_is_idempotent_after_crash(
    spark, warehouse, tmp_path, monkeypatch, step
):
    def get_site_path(site: str):
        return tmp_path / f"pollution_data_{site}_1-2.parquet"

    def record_or_crash(ledger, batch, current_step, original_record=Ledger.record):
        if current_step == step:
            raise SimulatedCrash
        original_record(ledger, batch, current_step)

    readings_table = make_arrow_table([make_raw_row()] * 2, READING)
    pq.write_table(readings_table, get_site_path("First"))
    pq.write_table(readings_table.slice(0, 0), get_site_path("Empty"))
    jobs.load_parquet_files(spark, str(tmp_path), warehouse)

    # Add synthetic files that are deliberately malformed.
    get_site_path("Cut").write_bytes(get_site_path("First").read_bytes()[:-9])
    get_site_path("Nothing").touch()
    pq.write_table(readings_table.drop_columns("time"), get_site_path("Foreign"))
    pq.write_table(readings_table, tmp_path / ".upload")
    pq.write_table(readings_table.select(sorted(READING)), get_site_path("Second [*]"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Ledger, "record", record_or_crash)
        files.load_folder(warehouse, str(tmp_path))
    for _ in range(2):
        files.load_folder(warehouse, str(tmp_path))
    assert collect_sorted_rows(
        files.get_readings_by_file(warehouse),
        "location",
        "outcome",
        "first_run",
        "file_rows",
        "co",
    ) == [
        (None, "bad_name", 2, 0, None),
        ("Cut", "unreadable", 2, 0, None),
        ("Empty", "loaded", 1, 0, None),
        *[("First", "loaded", 1, 2, 1.0)] * 2,
        ("Foreign", "unreadable", 2, 0, None),
        ("Nothing", "unreadable", 2, 0, None),
        *[("Second [*]", "loaded", 2, 2, 1.0)] * 2,
    ]
