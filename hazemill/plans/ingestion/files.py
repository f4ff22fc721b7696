"""Exactly-once loading of landed files into the raw table.

Each run first copies new files into the warehouse as one batch. All other output is
derived from that copy, so the next run can resume an interrupted one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.operators import landing
from hazemill.plans.ingestion.run import append_raw
from hazemill.schemas import READING
from hazemill.sources.landing_folder import read_landing_folder
from hazemill.sources.markers import APPENDED, FILED
from hazemill.sources.tables import ARRIVED_FILES, FILE_LOG, RAW, REJECTED_FILES
from hazemill.sources.warehouse import Warehouse

_FILE_RUN = "file-run"


def _append_pending_file_batches(warehouse: Warehouse) -> None:
    is_loaded = F.col("outcome") == landing.LOADED
    row_count = F.when(is_loaded, F.size("readings")).otherwise(0)
    for batch in warehouse.ledger.waiting(FILED, APPENDED):
        files = landing.triage_files(warehouse.table(ARRIVED_FILES).read([batch]))
        warehouse.table(FILE_LOG).write_batch(
            batch, files.withColumn("file_rows", row_count)
        )
        warehouse.table(REJECTED_FILES).write_batch(batch, files.filter(~is_loaded))
        append_raw(warehouse, landing.landed_readings(files), batch)


def load_new_files(
    warehouse: Warehouse, read_new_files: Callable[[DataFrame], DataFrame]
) -> None:
    """Run one incremental load. `read_new_files` takes the processed `file_name`s and returns the remaining files."""
    _append_pending_file_batches(warehouse)
    ledger = warehouse.ledger
    batch = ledger.next_batch()
    new_files = read_new_files(warehouse.table(FILE_LOG).read().select("file_name"))
    warehouse.table(ARRIVED_FILES).write_batch(
        batch, new_files.withColumn("first_run", F.lit(ledger.count(_FILE_RUN) + 1))
    )
    if not warehouse.table(ARRIVED_FILES).read([batch]).isEmpty():
        ledger.record(batch, FILED)
        _append_pending_file_batches(warehouse)
    ledger.tick(_FILE_RUN)


def load_folder(warehouse: Warehouse, folder: str) -> None:
    """Load the Parquet files that have landed in `folder` since the last run."""
    load_new_files(
        warehouse,
        lambda processed_files: read_landing_folder(
            warehouse.spark, folder, processed_files
        ),
    )


def get_readings_by_file(warehouse: Warehouse) -> DataFrame:
    """Left join the file log to the raw readings. Files with no readings appear once, with null reading columns."""
    files = landing.route_by_location(
        warehouse.table(FILE_LOG).read()
    ).withColumnRenamed("range_end", "ingest_seq")
    files = files.select(
        "file_name", "outcome", "first_run", "file_rows", "location", "ingest_seq"
    )
    return files.join(
        warehouse.table(RAW).read().select("file_name", *READING), "file_name", "left"
    )
