"""Helpers for comparing a job's output with its reference SQL, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TABLES = (
    "market_snapshots",
    "feed_files",
    "tick_history",
    "legacy_ticks",
    "daily_history",
    "bar_exports",
    "basket_history",
    "ticker_lists",
)


def run_sql(sql: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``data_dir``, with optional per-table overrides."""
    with duckdb.connect() as conn:
        for table in TABLES:
            if table in overrides:
                conn.register(table, overrides[table])
            else:
                conn.execute(
                    f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
                )
        return pa.table(conn.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, comparing floats within a tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            tolerance = 2e-7 if field.type == pa.float32() else 1e-9
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                1e-12,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatch_indices = np.flatnonzero(
            ~is_equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        sample_indices = mismatch_indices[:3]
        assert not mismatch_indices.size, (
            f"{field.name} differs in {mismatch_indices.size} rows: "
            f"{actual.take(sample_indices).to_pylist()} != {expected.take(sample_indices).to_pylist()}"
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]
