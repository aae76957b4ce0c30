"""Helpers for comparing Spark and DuckDB results as multisets of tuples."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.specs import build_sql_statement

# Maps DuckDB types to Spark types. DuckDB uses a wider type than Spark for integer sums.
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def to_multiset(rows, *columns: str) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset, rounding floats to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = (rows.selectExpr(*columns) if columns else rows).collect()
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows_equal(actual: Counter, expected: Counter, message: str = "") -> None:
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (unexpected, missing) == ([], []), message


def connect_duckdb(source_dir: str, *query_names: str) -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB, register source tables as views and materialize the named library queries."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    for query_name in query_names:
        connection.execute(
            f"CREATE TABLE {query_name} AS {build_sql_statement(query_name)}"
        )
    return connection


def fetch_sql_rows(query_name: str, source_dir: str) -> list[tuple]:
    return (
        connect_duckdb(source_dir).execute(build_sql_statement(query_name)).fetchall()
    )


def assert_matches_sql(result: DataFrame, query_name: str, source_dir: str) -> int:
    """Assert that the schema and rows match those of the named SQL query, and return the row count."""
    expected = connect_duckdb(source_dir).execute(build_sql_statement(query_name))
    types = [
        (column, str(sql_type).lower()) for column, sql_type, *_ in expected.description
    ]
    assert result.dtypes == [
        (column, _SPARK_TYPES.get(sql_type, sql_type)) for column, sql_type in types
    ]
    rows = expected.fetchall()
    assert_rows_equal(
        to_multiset(result), to_multiset(rows), f"{query_name} on {source_dir}"
    )
    return len(rows)


def normalize_stored_rows(df: DataFrame) -> Counter:
    """Return a stored table's rows as a multiset, replacing run timestamps with is-null flags."""
    run_timestamp_cols = {
        "dw_update_timestamp",
        "dw_create_timestamp",
        "create_timestamp",
    }
    return to_multiset(
        df, *(f"{c} IS NULL" if c in run_timestamp_cols else c for c in df.columns)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
