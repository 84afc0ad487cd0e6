"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthmart.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if name in statement:
                # Create a table, not a view: DuckDB would otherwise rely on Parquet statistics, which omit NaN.
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create(name)
        return pa.table(connection.sql(statement))


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that column names, types and rows match, comparing doubles within the relative ``tolerance``."""
    left = _sort_table(actual)
    right = _sort_table(expected)
    assert [(field.name, field.type) for field in left.schema] == [
        (field.name, field.type) for field in right.schema
    ]
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        if left[name].type == pa.float64():
            assert (
                left[name].is_null().equals(right[name].is_null())
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                left[name], right[name], rtol=tolerance, atol=1e-12, err_msg=name
            )
        elif not left[name].equals(right[name]):
            row_index = next(
                i for i, (a, b) in enumerate(zip(left[name], right[name])) if a != b
            )
            raise AssertionError(
                f"{left.slice(row_index, 1).to_pylist()} != {right.slice(row_index, 1).to_pylist()}"
            )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _sort_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    # Sort by doubles last and at reduced precision, so that rounding error does not reorder rows.
    scalar_columns = {
        name: column
        for name, column in columns.items()
        if not pa.types.is_nested(column.type)
    }
    sort_keys = {
        name: column
        for name, column in scalar_columns.items()
        if column.type != pa.float64()
    }
    sort_keys |= {
        name: column.cast(pa.float32())
        for name, column in scalar_columns.items()
        if name not in sort_keys
    }
    return pa.table(columns).take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
