"""Helpers for comparing results as row multisets, as files, or against a DuckDB query."""

from collections import Counter
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.sources.extracts import EXTRACT_SPECS


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB connection with one view per extract in the directory."""
    connection = duckdb.connect()
    for name in EXTRACT_SPECS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def bag(rows: DataFrame) -> Counter:
    """Collect the rows into a multiset of tuples for order-independent comparison."""
    return Counter(tuple(row) for row in rows.collect())


def read_all_files(directory: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def assert_matches_sql(rows: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match, ignoring row order and small float errors."""
    actual = rows.toArrow()
    expected = create_duckdb_connection(data_dir).sql(query).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(*pair), (
                f"{actual.slice(row_index, 1).to_pylist()} should be "
                f"{expected.slice(row_index, 1).to_pylist()}"
            )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
