"""Test helpers for writing small input tables and comparing results against DuckDB queries."""

import math
import uuid
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fitloom.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def write_tables(folder, **tables) -> str:
    """Write dict rows to Parquet tables and return the directory. Omitted tables are empty; omitted columns are null."""
    for table_name in TABLE_SCHEMAS:
        append_table_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_table_file(folder, table_name, rows) -> None:
    """Append rows to a table as a new Parquet file."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def read_table_rows(data_dir, table_name) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir, sql) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows, key) -> dict:
    """Index rows by the key column, asserting that its values are unique."""
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def column_values(rows, column_name) -> list:
    return [row[column_name] for row in rows]


def write_shuffled_tables(data_dir, folder, *table_names) -> str:
    """Copy the named tables with their rows reordered and split across three files, and return the output directory."""
    write_tables(folder)
    for table_name in table_names:
        rows = read_table_rows(data_dir, table_name)[::-1]
        for offset in range(3):
            append_table_file(folder, table_name, rows[offset::3])
    return str(folder)


def assert_matches_sql(df, data_dir, sql) -> None:
    assert_same_rows(collect_rows(df), run_sql(data_dir, sql))


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for floating-point rounding."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert _values_match(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} differs from {expected_row}"


def _sort_key(row):
    values = [
        _normalise_value(value) for value in row.values() if not isinstance(value, list)
    ]
    doubles = [value for value in values if isinstance(value, float)]
    return [repr(value) for value in values if not isinstance(value, float)], doubles


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and _normalise_value(got) == _normalise_value(
        wanted
    )
