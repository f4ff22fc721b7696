"""Parquet tables in the Spark catalog, written so that an interrupted job can be safely rerun.

Each table supports only one writer at a time.
"""

import datetime as dt
import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.conditions import is_in_null_safe
from hazemill.functions.text import sql_literal
from hazemill.schemas import Schema, to_ddl
from hazemill.session import get_shared_folder
from hazemill.sources.markers import (
    Ledger,
    resolve_hadoop_path,
    list_names,
    create_marker,
    qualify_path,
    write_text_file,
)

Partition = dt.date | int | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_READY, _APPLIED = "_READY", "_APPLIED"

# Unlike the default codec, zstd compresses hexadecimal keys.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and file layout.

    Rows are range-partitioned and sorted on `cluster_by` within each partition. Putting
    a high-cardinality column last lets a large site be split across many files.
    """

    name: str
    columns: Schema
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    description: str = ""
    column_docs: Mapping[str, str] = field(default_factory=dict)

    def extended(self, name: str, **columns: str) -> "TableSpec":
        """Return a copy of this spec with a new name and additional columns."""
        return replace(self, name=name, columns={**self.columns, **columns})

    @property
    def stored_columns(self) -> list[str]:
        """Column names in catalog order, with the partition column last."""
        return sorted(self.columns, key=lambda name: name == self.partition_by)


def persist_docs(
    spark: SparkSession,
    table_name: str,
    description: str,
    column_docs: Mapping[str, str],
) -> None:
    """Write table and column comments to the catalog."""
    spark.sql(f"COMMENT ON TABLE {table_name} IS {sql_literal(description)}")
    existing_comments = {
        column.name: column.metadata.get("comment")
        for column in spark.table(table_name).schema
    }
    for name, comment in column_docs.items():
        if existing_comments[name] != comment:
            spark.sql(
                f"ALTER TABLE {table_name} ALTER COLUMN `{name}` COMMENT {sql_literal(comment)}"
            )


class Table:
    """A table in a `Warehouse`. Opening a table that does not exist creates an empty one.

    Writes shuffle rows into the table's layout, unless `arranged` indicates they are already range-partitioned for it.
    """

    def __init__(self, warehouse: "Warehouse", spec: TableSpec):
        self.spark = warehouse.spark
        self.spec = spec
        self.name = f"{warehouse.namespace}.{spec.name}"
        self.path = f"{warehouse.root}/{spec.name}"
        self._pending = f"{warehouse.root}/pending/{spec.name}"
        self._ledger = warehouse.ledger
        self._rebuilt = f"rebuilt-{spec.name}"
        if not self.spark.catalog.tableExists(self.name):
            self._register()
        if spec.description:
            # Skip the partition column, whose comment is fixed at table creation.
            docs = {
                name: comment
                for name, comment in spec.column_docs.items()
                if name != spec.partition_by
            }
            persist_docs(self.spark, self.name, spec.description, docs)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.filter(is_in_null_safe(self.spec.partition_by, partitions))
        return df

    def is_new(self) -> bool:
        """Return whether the table has no partitions yet, or no rows if it is unpartitioned."""
        return (
            not self.partitions() if self.spec.partition_by else self.read().isEmpty()
        )

    def generation(self) -> int:
        """Return the number of full rebuilds. Rows merged into one generation may be missing from the next."""
        return self._ledger.count(self._rebuilt)

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog, which may include empty ones."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            self._partition_named(folder.partition("=")[2])
            for (folder,) in partition_rows
        }

    def partitions_of(self, df: DataFrame) -> set[Partition] | None:
        """Return the distinct partition values in `df`, or None if the table is unpartitioned."""
        if not self.spec.partition_by:
            return None
        return {
            row[0] for row in df.select(self.spec.partition_by).distinct().collect()
        }

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of `df` to match the table schema."""
        return df.select(
            [
                F.col(name).cast(self.spec.columns[name])
                for name in self.spec.stored_columns
            ]
        )

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append `df`. Unlike the other writes, this is not idempotent: a retry duplicates the rows."""
        self._insert("INTO", df, arranged)

    def replace(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the entire table with `df`, which must not read from this table.

        Existing rows are removed only after all new rows are written, so a failed rebuild leaves them readable.
        """
        self.finish_pending()
        if self.is_new():
            self._insert("OVERWRITE", df, arranged)
            return
        self._ledger.tick(self._rebuilt)
        if not self.spec.partition_by:
            self.rewrite(df)
            return
        existing_partitions = self.partitions()
        observation = Observation()
        self._insert("OVERWRITE", df, arranged, "dynamic", observation)
        self._clear(
            existing_partitions
            - set(map(self._partition_named, observation.get["partitions"].split()))
        )

    def replace_partitions(self, df: DataFrame, arranged: bool = False) -> None:
        """Dynamically overwrite the partitions present in `df`, which must not read from this table."""
        self._insert("OVERWRITE", df, arranged, "dynamic")

    def write_batch(self, batch: int, df: DataFrame) -> None:
        """Write `df` to the partition for `batch`. A retry overwrites the previous attempt's output."""
        partition_column = self.spec.partition_by
        df = self.conformed(df.withColumn(partition_column, F.lit(batch))).drop(
            partition_column
        )
        target = f"{self._target('static')} PARTITION ({partition_column} = {batch:d})"
        df.sparkSession.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=df
        )

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any others in `partitions`, leaving the rest as is.

        `df` may read from this table. Spark swaps partitions one at a time, so the data is
        staged first. If the job stops during the swap, `finish_pending` reapplies the
        overwrite from the staged copy.
        """
        staging_dir = f"{self._pending}/{uuid.uuid4().hex}"
        self.conformed(df).write.parquet(staging_dir, compression=_COMPRESSION)
        create_marker(self.spark, f"{staging_dir}/{_READY}")
        self.replace_partitions(self._saved(staging_dir), arranged)
        if partitions:
            self._clear(set(partitions) - self.partitions_of(self._saved(staging_dir)))
        fs, path = resolve_hadoop_path(self.spark, staging_dir)
        fs.delete(path.suffix(f"/{_READY}"), False)
        fs.delete(path, True)

    def finish_pending(self) -> None:
        """Complete any interrupted `rewrite` from its staged data."""
        for name in list_names(self.spark, self._pending):
            staging_dir = f"{self._pending}/{name}"
            markers = list_names(self.spark, staging_dir)
            if _READY in markers and _APPLIED not in markers:
                self.replace_partitions(self._saved(staging_dir))
                create_marker(self.spark, f"{staging_dir}/{_APPLIED}")

    def _partition_named(self, name: str) -> Partition:
        parse = (
            dt.date.fromisoformat
            if self.spec.columns[self.spec.partition_by] == "date"
            else int
        )
        return None if name == _NULL_PARTITION else parse(name)

    def _clear(self, partitions: Collection[Partition]) -> None:
        nulls = ", ".join(
            "NULL" for name in self.spec.columns if name != self.spec.partition_by
        )
        for value in partitions:
            partition = f"{self.spec.partition_by} = {'NULL' if value is None else sql_literal(str(value))}"
            self.spark.sql(
                f"INSERT OVERWRITE {self._target('static')} PARTITION ({partition}) SELECT {nulls} LIMIT 0"
            )

    def _register(self) -> None:
        """Register the table in the catalog, recovering any data written by an earlier session."""
        partition_column = self.spec.partition_by
        docs = self.spec.column_docs
        columns = {
            name: (
                f"{data_type} COMMENT {sql_literal(docs[name])}"
                if name in docs
                else data_type
            )
            for name, data_type in self.spec.columns.items()
        }
        self.spark.sql(
            f"CREATE TABLE {self.name} ({to_ddl(columns)}) USING parquet "
            + (f"PARTITIONED BY ({partition_column}) " if partition_column else "")
            + f"LOCATION {sql_literal(self.path)}"
        )
        fs, path = resolve_hadoop_path(self.spark, self.path)
        if not fs.exists(path):
            fs.mkdirs(path)
        elif partition_column:
            self.spark.catalog.recoverPartitions(self.name)

    def _saved(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.spec.columns)).parquet(staging_dir)

    def _insert(
        self,
        keyword: str,
        df: DataFrame,
        arranged: bool,
        mode: str = "static",
        observation: Observation | None = None,
    ) -> None:
        df = self.conformed(df)
        if self.spec.cluster_by:
            sort_columns = [
                name for name in (self.spec.partition_by, *self.spec.cluster_by) if name
            ]
            df = (
                df if arranged else df.repartitionByRange(*sort_columns)
            ).sortWithinPartitions(*sort_columns)
        if observation is not None:
            name = F.coalesce(
                F.col(self.spec.partition_by).cast("string"), F.lit(_NULL_PARTITION)
            )
            df = df.observe(
                observation, F.array_join(F.collect_set(name), " ").alias("partitions")
            )
        df.sparkSession.sql(
            f"INSERT {keyword} {self._target(mode)} SELECT * FROM {{rows}}", rows=df
        )

    def _target(self, overwrite_mode: str) -> str:
        return f"{self.name} WITH ('partitionOverwriteMode' = '{overwrite_mode}', 'compression' = '{_COMPRESSION}')"


class Warehouse:
    """A catalog namespace whose tables, markers and streaming checkpoints share one root directory."""

    def __init__(self, spark: SparkSession, namespace: str, root: str):
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(
                f"a namespace consists of letters, digits and underscores, not {namespace!r}"
            )
        self.spark = spark
        self.namespace = namespace
        self.root = qualify_path(spark, root)
        self.ledger = Ledger(spark, f"{self.root}/ledger")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {sql_literal(self.root)}"
        )
        location = unquote(spark.catalog.getDatabase(namespace).locationUri)
        if resolve_hadoop_path(spark, location)[1].toString() != unquote(self.root):
            raise ValueError(f"the namespace {namespace} already belongs to {location}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared directory."""
        namespace = f"hazemill_{uuid.uuid4().hex}"
        return cls(spark, namespace, f"{get_shared_folder(spark)}/{namespace}")

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it if necessary."""
        return Table(self, spec)

    def materialize_table(
        self, df: DataFrame, spec: TableSpec, arranged: bool = False
    ) -> DataFrame:
        """Overwrite a table with `df` and return a DataFrame that reads from it."""
        table = self.table(spec)
        table.replace(df, arranged)
        return table.read()

    def materialize_view(
        self, query: str, name: str, prerequisites: Sequence[str] = ()
    ) -> None:
        """Run the prerequisite DDL statements, then create or replace a view for `query` in the namespace.

        The statements are also saved under the warehouse root so that `view` can recreate
        the view in later sessions if the catalog is not persistent.
        """
        statements = [
            *prerequisites,
            f"CREATE OR REPLACE VIEW {self.namespace}.{name} AS {query}",
        ]
        for statement in statements:
            self.spark.sql(statement)
        write_text_file(self.spark, self._view_file(name), json.dumps(statements))

    def view(self, name: str) -> DataFrame:
        """Read a view, recreating it from its saved DDL if it is missing from the catalog."""
        if not self.spark.catalog.tableExists(f"{self.namespace}.{name}"):
            for statement in json.loads(
                self.spark.read.text(self._view_file(name)).first()[0]
            ):
                self.spark.sql(statement)
        return self.spark.table(f"{self.namespace}.{name}")

    def _view_file(self, name: str) -> str:
        return f"{self.root}/views/{self.namespace}.{name}.json"
