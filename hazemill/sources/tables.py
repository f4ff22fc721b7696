"""Definitions of the warehouse tables maintained by the batch jobs."""

from hazemill import schemas
from hazemill.schemas import POLLUTANT_NAMES, POLLUTANTS
from hazemill.sources.warehouse import TableSpec

BATCH = {"batch": "bigint"}
_RANGE_COLUMNS = {"location": "string", "range_start": "bigint", "range_end": "bigint"}
_SITE_DOC = "The name of the site, exactly as listed."

CURSORS = TableSpec("ingest_cursors", schemas.CURSOR)

REJECTED_SITES = TableSpec("rejected_sites", {**schemas.SITE, "reason": "string"})

API_RESPONSES = TableSpec(
    "api_responses",
    {**schemas.RESPONSE, "attempts": "int", **BATCH},
    partition_by="batch",
)

LANDING = TableSpec(
    "landing",
    {
        "response_id": "bigint",
        **_RANGE_COLUMNS,
        "outcome": "string",
        "readings": schemas.LANDING_FILE["readings"],
        **BATCH,
    },
    partition_by="batch",
)

REJECTED_RESPONSES = TableSpec(
    "rejected_responses",
    {**schemas.RESPONSE, "outcome": "string", **BATCH},
    partition_by="batch",
)

REJECTED_FILES = TableSpec(
    "rejected_files",
    {**schemas.LANDING_FILE, "outcome": "string", **BATCH},
    partition_by="batch",
)

ARRIVED_FILES = TableSpec(
    "arrived_files",
    {**schemas.LANDING_FILE, "first_run": "int", **BATCH},
    partition_by="batch",
)

FILE_LOG = TableSpec(
    "file_log",
    {
        "file_name": "string",
        "outcome": "string",
        "first_run": "int",
        "file_rows": "bigint",
        **BATCH,
    },
    partition_by="batch",
)

RAW = TableSpec(
    "raw_readings",
    {**schemas.RAW_READING, "target_table": "string", "file_name": "string", **BATCH},
    partition_by="batch",
)

WITHDRAWN_RAW = RAW.extended("withdrawn_readings")

SITE_TABLES = TableSpec("site_tables", {"location": "string", "table_name": "string"})

MERGED_LOADS = TableSpec(
    "merged_loads",
    dict.fromkeys(("ingest_seq", "raw_rows", "checksum", "generation"), "bigint"),
)

LOAD_REPORT = TableSpec(
    "load_report",
    {"location": "string", "rows_loaded": "bigint", **BATCH},
    partition_by="batch",
)

COMPACTED_RAW = TableSpec(
    "compacted_readings",
    {**schemas.RAW_READING, "load_month": "date"},
    partition_by="load_month",
    cluster_by=("location", "time", "lon", "lat", "ingest_seq"),
)

LOAD_SKETCHES = TableSpec(
    "load_sketches", {"load_day": "date", "raw_rows": "bigint", "sketch": "binary"}
)

FACT = TableSpec(
    "fact_readings",
    {**schemas.STAGED_READING, **schemas.LINEAGE, "measurement_date": "date"},
    partition_by="measurement_date",
    cluster_by=("location", "measurement_time", "measurementid"),
    description="Every reading of every site, once, in its newest version.",
    column_docs={
        "measurementid": "The key: an MD5 of the site and the raw text of longitude, latitude and time.",
        "location": _SITE_DOC,
        "lon": "Degrees east, as the service reported them.",
        "lat": "Degrees north, as the service reported them.",
        "measurement_time": "When the reading was taken; null if the raw text was unreadable.",
        "aqi": "The air quality index, from 1 (cleanest) to 5.",
        "aqi_category": "The label of the index; EMPTY if it is missing or off the scale.",
        **{
            column: f"The level of {name}, in μg/m³."
            for column, name in POLLUTANT_NAMES.items()
        },
        "ingest_seq": "The load that delivered this version, in epoch seconds.",
        "aqi_text": "The index as it was loaded; it breaks ties between copies from one load.",
        "measurement_date": "The UTC date of the reading, which names its partition.",
    },
)

DAILY_MART = TableSpec(
    "daily_pollution",
    {
        "date": "date",
        "location": "string",
        "pollutant": "string",
        "daily_avg": "double",
        "month_start": "date",
    },
    partition_by="month_start",
    cluster_by=("location", "date"),
    description="One mean per site, UTC day and pollutant.",
    column_docs={
        "date": "The UTC date; null for readings without a usable time.",
        "location": _SITE_DOC,
        "pollutant": "The pollutant, by its column name in the fact table.",
        "daily_avg": "The plain mean of the day's readings, in μg/m³.",
        "month_start": "The first day of the month, which names the partition.",
    },
)

YEAR_ON_YEAR_MART = TableSpec(
    "pct_change_from_prev_year",
    {
        "location": "string",
        "latest_day": "date",
        **{f"{column}_pct_change": "double" for column in POLLUTANTS},
    },
    description="Each site's latest full day against the same date a year earlier.",
    column_docs={
        "location": _SITE_DOC,
        "latest_day": "The day before the site's last reading.",
        **{
            f"{column}_pct_change": f"The rise in {name} over the year, in percent of the current mean."
            for column, name in POLLUTANT_NAMES.items()
        },
    },
)
