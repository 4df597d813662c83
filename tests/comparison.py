"""Compare a job's result with its reference SQL query, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from farestage.plans.sql import render_statement

TABLES = (
    "tickets",
    "ticket_uploads",
    "ticket_file_lines",
    "stored_pairs",
    "report_requests",
    "pair_searches",
    "route_stages",
    "bus_fares",
    "documents",
    "embeddings",
)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT[]": "array<bigint>",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(data_dir, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection.execute(query).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir, statement_name: str) -> None:
    """Assert that ``result_df`` matches the columns, types and rows of the named SQL statement."""
    assert_matches_query(result_df, data_dir, render_statement(statement_name))


def assert_matches_query(result_df: DataFrame, data_dir, query: str) -> None:
    """Assert that ``result_df`` matches the columns, types and rows of a DuckDB query."""
    duckdb_schema = run_sql(data_dir, f"DESCRIBE FROM ({query})")
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} differs from {expected_dtypes}"
    assert_same_rows(result_df.collect(), run_sql(data_dir, query))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
