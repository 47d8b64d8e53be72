"""Helpers for comparing Spark results with DuckDB SQL results on the same dataset."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlake.definitions import expand_shared_ctes

TABLES = (
    "trip_records",
    "trip_redeliveries",
    "deliveries",
    "zone_lookup",
    "vendor_lookup",
    "payment_lookup",
    "task_attempts",
    "quality_rules",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a self-contained SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
                table
            )
        return pa.table(conn.sql(sql))


def query_pandas(data_dir: str, query: str):
    """Run SQL that may use shared CTEs such as `valid_trips` and return a pandas DataFrame."""
    return run_sql(data_dir, expand_shared_ctes(query)).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not left.equals(right):
            diff_index = next(
                index for index in range(len(left)) if left[index] != right[index]
            )
            diff_rows = [
                table.slice(diff_index, 1).to_pylist()[0]
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{field.name} differs:\n{diff_rows[0]}\n{diff_rows[1]}"
            )
