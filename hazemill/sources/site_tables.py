"""Read raw data stored as one Parquet table per site in sibling directories, as in a catalog database.

A single scan reads all tables and a join maps each row to its site, so the query plan is independent of site count.
"""

from hazemill.functions.text import sql_literal
from hazemill.schemas import READING, to_ddl
from hazemill.sources.markers import qualify_path
from hazemill.sources.tables import SITE_TABLES
from hazemill.sources.warehouse import Warehouse

COMBINED_VIEW = "site_readings"


def build_combined_view_sql(warehouse: Warehouse, folder: str) -> list[str]:
    """Build the DDL for `COMBINED_VIEW`, which combines the raw tables under `folder` listed in `SITE_TABLES`.

    The tables have no `ingest_seq` column, so all rows are treated as a single load.
    """
    namespace, folder = warehouse.namespace, qualify_path(warehouse.spark, folder)
    lookup_table = warehouse.table(SITE_TABLES)
    external_table_name = f"{namespace}.all_site_tables"
    # Spark reports paths as URIs, where plus signs are literal. These expressions run for every row,
    # so extract the table name without a regex and decode it only if the path is percent-encoded.
    path = "replace(replace(_metadata.file_path, ':///', ':/'), '://', ':/')"
    depth = len([part for part in folder.split("/") if part])
    encoded = f"substring_index(substring_index({path}, '/', {depth + 1}), '/', -1)"
    table_name = f"if(contains(_metadata.file_path, '%'), url_decode(replace({encoded}, '+', '%2B')), {encoded})"
    return [
        f"CREATE TABLE IF NOT EXISTS {lookup_table.name} ({to_ddl(SITE_TABLES.columns)}) USING parquet"
        f" LOCATION {sql_literal(lookup_table.path)}",
        # The table is external, so dropping it removes only the catalog entry, not the data files.
        f"DROP TABLE IF EXISTS {external_table_name}",
        f"CREATE TABLE {external_table_name} ({to_ddl(READING)}) USING parquet OPTIONS (recursiveFileLookup true)"
        f" LOCATION {sql_literal(folder)}",
        f"""CREATE OR REPLACE VIEW {namespace}.{COMBINED_VIEW} AS
            SELECT location, 0L AS ingest_seq, {", ".join(f"`{name}`" for name in READING)}
            FROM (SELECT *, {table_name} AS table_name FROM {external_table_name})
            JOIN {lookup_table.name} USING (table_name)""",
    ]
