"""Helpers for collecting and comparing Spark and DuckDB query results."""

from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from reelmart.sources.schema import CHANGELOG_SPECS, SNAPSHOT_SPECS


def collect_rows(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples (scalars for one column), with decimals as strings."""
    rows = (df.select(*columns) if columns else df).collect()
    row_tuples = [
        tuple(str(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    return [row[0] if len(row) == 1 else row for row in row_tuples]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect the given columns into a dict indexed by the key column, which must be unique."""
    rows = collect_rows(df, key, *columns)
    by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def run_duckdb_query(folder: Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for spec in (*SNAPSHOT_SPECS, *CHANGELOG_SPECS):
            path = folder / f"{spec.name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(spec.name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert two DataFrames or Arrow tables match in columns, types and rows, duplicates included."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = _rows(actual)
    expected_rows = _rows(expected.select(actual.column_names))
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (
        not extra and not missing
    ), f"extra {list(extra)[:3]}, missing {list(missing)[:3]}"
    assert not ordered or actual_rows == expected_rows, "the rows are in another order"


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: from_arrow_type(
            field.type, prefer_timestamp_ntz=True
        ).simpleString()
        for field in table.schema
    }


def _rows(table: pa.Table) -> list[tuple]:
    return [
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in table.to_pylist()
    ]
