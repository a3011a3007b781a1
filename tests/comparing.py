"""Helpers for comparing Spark results against DuckDB."""

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tierseries.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def _column_types(table: pa.Table) -> list:
    return [
        (f.name, "list" if pa.types.is_list(f.type) else f.type) for f in table.schema
    ]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return sorted_table.to_pandas(date_as_object=False)
