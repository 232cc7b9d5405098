"""Helpers for comparing Spark results with DuckDB and with each other."""

import math
from datetime import datetime
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run `sql` in DuckDB, with a view for every table in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            location = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{location}')"
            )
        return pa.table(connection.sql(sql))


def _to_arrow(data) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def to_records(data) -> list[dict]:
    """Convert a DataFrame or Arrow table to a list of dicts with naive UTC timestamps."""

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return [
        {name: strip_timezone(value) for name, value in row.items()}
        for row in _to_arrow(data).to_pylist()
    ]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(f.type).split("[")[0].removeprefix("large_")) for f in table.schema
    ]


def _sorted_records(table: pa.Table) -> list[dict]:
    double_columns = [name for name, dtype in _column_types(table) if dtype == "double"]

    def sort_key(row):
        exact_values = [
            repr(value) for name, value in row.items() if name not in double_columns
        ]
        return exact_values, [
            (row[name] is None, float(f"{row[name] or 0:.6g}"))
            for name in double_columns
        ]

    return sorted(to_records(table), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    for actual_row, expected_row in zip(
        _sorted_records(actual), _sorted_records(expected)
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def index_by_key(data, *key_columns: str) -> dict:
    """Index rows by a key that must be unique. A single-column key is a scalar, not a tuple."""
    records = to_records(data)
    records_by_key = {itemgetter(*key_columns)(row): row for row in records}
    assert len(records_by_key) == len(records), f"{key_columns} is not unique"
    return records_by_key


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that are shuffled in the physical plan of `df`."""

    def seq_to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    names = set()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            names |= {column.name() for column in seq_to_list(node.output())}
        stack += seq_to_list(node.children())
    return names
