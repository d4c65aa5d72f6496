"""Helpers for comparing results with each other and with the reference SQL queries."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from barlab.plans.catalog import build_sql
from barlab.schemas import BAR_KEY, INPUT_SCHEMAS
from barlab.sources.tables import get_input_path


def run_reference_sql(name: str, data_dir) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.read_parquet(get_input_path(str(data_dir), table)).create_view(table)
        return conn.sql(build_sql(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def to_sorted_pandas(data: DataFrame | pa.Table, *sort_cols: str) -> pd.DataFrame:
    """Convert to pandas and sort by ``sort_cols`` (symbol and date by default)."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pandas().sort_values(list(sort_cols or BAR_KEY), ignore_index=True)


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
