"""Read and write the manually maintained site list as CSV."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.schemas import SITE, to_ddl

# CSV header names and their data types.
CSV_COLUMNS = {"Location": "string", "Latitude": "double", "Longitude": "double"}

# Site names are identifiers, so their whitespace, quotes and line breaks must be preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty string as null unless nullValue is set to a distinct sentinel.
_SENTINEL_TEXT = "\uffff"


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read a site list into `location`, `latitude` and `longitude` columns.

    Non-numeric coordinates become null. A mismatched header raises an error.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=_SENTINEL_TEXT
    )
    return reader.csv(path, schema=to_ddl(CSV_COLUMNS)).toDF(*SITE)


def write_locations(sites_df: DataFrame, path: str) -> None:
    """Export sites as CSV to a new directory, to be edited manually and read back with `read_locations`."""
    sites_df.select(*SITE).toDF(*CSV_COLUMNS).write.options(**_CSV_OPTIONS).csv(path)
