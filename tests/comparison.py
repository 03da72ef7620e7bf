"""Order-independent result comparison, with a tolerance for floating-point columns only."""

import contextlib
import io
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def to_multiset(rows: DataFrame | Iterable[dict | tuple]) -> Counter:
    """Count the occurrences of each row, keyed by the tuple of its values."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow().to_pylist()
    return Counter(
        tuple(row.values() if isinstance(row, dict) else row) for row in rows
    )


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan with expression IDs stripped from column names."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return re.sub(r"#\d+L?", "", stdout.getvalue())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the result of `sql`."""
    actual = _normalize_table(df.toArrow())
    expected = _normalize_table(run_sql(sql, data_dir))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.null_count == expected_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones from timestamps and sort by all columns, floating-point columns last."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    keys = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in keys]
    )
