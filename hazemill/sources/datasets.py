"""Access source tables by logical name, decoupling jobs from storage locations."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.schemas import SOURCES, to_ddl
from hazemill.session import create_local_df
from hazemill.sources.markers import resolve_hadoop_path, qualify_path

CATALOG_PREFIX = "catalog:"


def get_source_relation(spark: SparkSession, name: str, namespace: str) -> str:
    """Return a session-independent Spark SQL identifier for the table that `scan_source` reads."""
    namespace = str(namespace)
    if namespace.startswith(CATALOG_PREFIX):
        return f"{namespace.removeprefix(CATALOG_PREFIX)}.{name}"
    return "parquet.`{}`".format(
        qualify_path(spark, f"{namespace}/{name}.parquet").replace("`", "``")
    )


def scan_source(
    spark: SparkSession, name: str, namespace: str, missing_ok: bool = False
) -> DataFrame:
    """Read the declared columns of source table `name`. With `missing_ok`, a missing table is read as empty.

    `namespace` is either a directory containing `<name>.parquet` (a file or directory), or
    `catalog:<database>` for tables in the session catalog.
    """
    if name not in SOURCES:
        raise ValueError(
            f"unknown source {name!r}; expected one of {', '.join(SOURCES)}"
        )
    schema, namespace = SOURCES[name], str(namespace)
    if namespace.startswith(CATALOG_PREFIX):
        table_name = f"{namespace.removeprefix(CATALOG_PREFIX)}.{name}"
        if not missing_ok or spark.catalog.tableExists(table_name):
            return spark.table(table_name).select(*schema)
    else:
        uri = f"{namespace.rstrip('/')}/{name}.parquet"
        fs, path = resolve_hadoop_path(spark, uri)
        if not missing_ok or fs.exists(path):
            return spark.read.schema(to_ddl(schema)).parquet(uri)
    return create_local_df(spark, [], schema)


def get_stored_bytes(spark: SparkSession, name: str, namespace: str) -> int:
    """Return a source table's size on disk in bytes, or 0 for catalog tables, which may not be file-backed."""
    namespace = str(namespace)
    if namespace.startswith(CATALOG_PREFIX):
        return 0
    fs, path = resolve_hadoop_path(spark, f"{namespace.rstrip('/')}/{name}.parquet")
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(path) or ()
    )
