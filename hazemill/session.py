"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazemill.schemas import Schema, to_ddl

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Sorting readings takes about 10x their on-disk size, so Spark's default partition sizes cause spills.
TASK_SIZES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    # Lowered along with maxPartitionBytes so that many small files are still packed into one task.
    "spark.sql.files.openCostInBytes": "256k",
}
STORED_BYTES_PER_PARTITION = 8 << 20


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session that displays timestamps in UTC. Results do not depend on the session time zone."""
    builder = SparkSession.builder.appName("hazemill").config(
        "spark.sql.session.timeZone", "UTC"
    )
    if master:
        builder = builder.master(master)
        if _is_local(master):
            # In local mode, listing directories on the driver is faster than launching a task for each.
            builder = builder.config(
                "spark.sql.sources.parallelPartitionDiscovery.threshold", 100_000
            )
    return builder.config(map=settings or {}).getOrCreate()


def configure_task_sizes(spark: SparkSession, stored_bytes: int = 0) -> None:
    """Configure partitioning so that task count, rather than task size, scales with a readings table.

    The settings remain in the session because evaluation is lazy. Sizes that are already set are preserved.
    The initial shuffle partition count is only ever increased, and Spark coalesces small partitions.
    """
    for key, size in TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    num_partitions = stored_bytes // STORED_BYTES_PER_PARTITION
    if num_partitions > int(
        spark.conf.get(PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(PARTITIONS_SETTING, num_partitions)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="hazemill-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if urlparse(folder).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}_{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory. Unlike `checkpoint`, this compresses the data."""
    path = make_scratch_path(rows.sparkSession, purpose)
    rows.write.option("parquet.block.size", 16 << 20).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the context, clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without requiring a Python worker."""
    rows = list(rows)
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
