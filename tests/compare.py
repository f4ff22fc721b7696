"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazemill.plans.sql import load_sql
from hazemill.schemas import SOURCES


def get_dataset_path(name: str) -> str:
    """Return the directory of a shared test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a DuckDB statement against the source tables in `source_dir`."""
    with duckdb.connect() as connection:
        for name in SOURCES:
            if (Path(source_dir) / f"{name}.parquet").exists():
                connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(
                    name
                )
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(name: str, source_dir: str) -> pa.Table:
    """Run the library's named SQL file in DuckDB."""
    return run_sql(load_sql(name), source_dir)


def _canonicalize(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    fields = list(zip(table.column_names, types, strict=True))
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match. Floats use a 1e-9 tolerance, and null never equals NaN."""
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            is_equal &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            is_equal = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ],
                dtype=bool,
            )
        mismatches = np.flatnonzero(~is_equal)[:2]
        assert (
            is_equal.all()
        ), f"{name}: {actual.take(mismatches).to_pylist()} instead of {expected.take(mismatches).to_pylist()}"
