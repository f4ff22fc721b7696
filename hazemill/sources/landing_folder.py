"""Read a landing directory with one Parquet file per site and fetch, such as a single-node loader produces."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazemill.functions.conditions import is_in_null_safe
from hazemill.schemas import LANDING_FILE, READING, to_ddl
from hazemill.session import create_local_df
from hazemill.sources.markers import list_names

# Characters not allowed in Hadoop paths. Writers map each to U+F000 plus its code point, as Samba and Cygwin do.
_RESERVED_CHARS = "\0/:\\"
_REPLACEMENT_CHARS = "".join(
    chr(0xF000 + ord(character)) for character in _RESERVED_CHARS
)


def escape_file_name(file_name: Column) -> Column:
    """Escape reserved characters in `file_name` for storage. `read_landing_folder` restores the original name."""
    return F.translate(file_name, _RESERVED_CHARS, _REPLACEMENT_CHARS)


def _parse_files(files_df: DataFrame) -> DataFrame:
    """Replace each file's binary `content` with its parsed `readings`, or null if any part fails to parse."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(READING)))

    def parse_readings(content: pa.Scalar) -> pa.ListArray:
        try:
            table = (
                pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                .read()
                .select(schema.names)
                .cast(schema)
            )
        except (pa.ArrowException, OSError, KeyError):
            return pa.nulls(1, pa.list_(pa.struct(schema)))
        rows = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in table.columns], fields=schema
        )
        return pa.ListArray.from_arrays([0, len(rows)], rows)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                yield batch.slice(index, 1).drop_columns("content").append_column(
                    "readings", parse_readings(content)
                )

    return files_df.mapInArrow(parse_batches, to_ddl(LANDING_FILE))


def read_landing_folder(
    spark: SparkSession, folder: str, known_files_df: DataFrame | None = None
) -> DataFrame:
    """Return one row in the `landing_files` schema for each file whose `file_name` is not in `known_files_df`.

    Known files are not opened. `readings` is null if a file is not valid Parquet with the raw columns.
    The files contain no site or time range; `operators.landing.triage_files` parses those from the file name.
    """
    listing_df = create_local_df(
        spark,
        [(name,) for name in list_names(spark, folder)],
        {"stored_name": "string"},
    )
    new_files_df = listing_df.select(
        F.translate("stored_name", _REPLACEMENT_CHARS, _RESERVED_CHARS).alias(
            "file_name"
        )
    )
    if known_files_df is not None:
        new_files_df = new_files_df.join(known_files_df, "file_name", "left_anti")

    # Spark reports URI-encoded file names. Escape literal plus signs so they are not decoded as spaces.
    stored_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    files_df = (
        spark.read.format("binaryFile")
        .load(folder)
        .select(
            F.translate(stored_name, _REPLACEMENT_CHARS, _RESERVED_CHARS).alias(
                "file_name"
            ),
            F.col("modificationTime").alias("uploaded_at"),
            "content",
        )
    )
    # Unlike a join, a file name filter enables file pruning. The collected list is no larger than the listing above.
    hashes = [
        name_hash
        for (name_hash,) in new_files_df.select(F.xxhash64("file_name")).collect()
    ]
    pruned_df = (
        files_df.withColumn("_hash", F.xxhash64("file_name"))
        .where(is_in_null_safe("_hash", hashes))
        .drop("_hash")
    )
    # Spark's scan skips hidden and empty files, so the left join returns them with null readings.
    return new_files_df.join(_parse_files(pruned_df), "file_name", "left")
