"""Column names, types and descriptions shared by every job.

A schema is a mapping from column name to Spark SQL type; `to_ddl` converts it to the DDL string
that readers and `CREATE TABLE` accept.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

# The measured pollutants, in column order. All are concentrations in μg/m³.
POLLUTANT_NAMES = {
    "co": "carbon monoxide",
    "no": "nitrogen monoxide",
    "no2": "nitrogen dioxide",
    "o3": "ozone",
    "so2": "sulphur dioxide",
    "pm2_5": "fine particles (up to 2.5 μm)",
    "pm10": "coarse particles (up to 10 μm)",
    "nh3": "ammonia",
}
POLLUTANTS = tuple(POLLUTANT_NAMES)

# Air quality index (AQI) category labels, and the fallback label for any other value.
AQI_CATEGORIES = {1: "Good", 2: "Fair", 3: "Moderate", 4: "Poor", 5: "Very Poor"}
NO_CATEGORY = "EMPTY"

# Epoch seconds: the earliest data available from the API (2020-11-27), and the default start
# for a site without a cursor (2020-12-01).
SERVICE_START = 1606435200
DEFAULT_CURSOR = 1606780800


def to_ddl(schema: Schema) -> str:
    """Format the schema as a comma-separated DDL string of quoted column names and their types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


CONCENTRATIONS = dict.fromkeys(POLLUTANTS, "double")

# Landing schema for a reading. Coordinates and time stay strings because their exact
# formatting is part of the reading's key.
READING = {
    "lon": "string",
    "lat": "string",
    "aqi": "string",
    **CONCENTRATIONS,
    "time": "string",
}
RAW_READING = {"location": "string", "ingest_seq": "bigint", **READING}
READING_KEY = ("location", "lon", "lat", "time")

STAGED_READING = {
    "measurementid": "string",
    "location": "string",
    "lon": "double",
    "lat": "double",
    "measurement_time": "timestamp",
    "aqi": "bigint",
    "aqi_category": "string",
    **CONCENTRATIONS,
}

# Lineage columns carried over from the raw row, needed to rank a staged reading against later duplicates.
LINEAGE = {"ingest_seq": "bigint", "aqi_text": "string"}

SITE = {"location": "string", "latitude": "double", "longitude": "double"}
CURSOR = {"location": "string", "last_ingested_at": "bigint", "updated_at": "timestamp"}

RESPONSE = {
    "response_id": "bigint",
    "request_id": "bigint",
    "location": "string",
    "range_start": "bigint",
    "range_end": "bigint",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

LANDING_FILE = {
    "file_name": "string",
    "uploaded_at": "timestamp",
    "readings": f"array<struct<{to_ddl(READING)}>>",
}

WEATHER_REPORT = {
    "report_id": "bigint",
    "location": "string",
    "observed_at": "timestamp",
    "temp_c": "double",
    "humidity_pct": "int",
    "wind": "struct<speed double, deg int>",
    "rain_mm": "double",
}

ALERT_LIMIT = {
    "limit_id": "bigint",
    "pollutant": "string",
    "window_hours": "int",
    "limit_value": "double",
    "severity": "string",
}

SOURCES = {
    "raw_readings": RAW_READING,
    "api_responses": RESPONSE,
    "landing_files": LANDING_FILE,
    "ingest_cursors": CURSOR,
    "sites": SITE,
    "weather_reports": WEATHER_REPORT,
    "alert_limits": ALERT_LIMIT,
}
