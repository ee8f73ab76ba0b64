"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same files."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from casewatch.sources.schemas import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        location = Path(data_dir) / f"{table}.parquet"
        if location.exists():
            pattern = location / "*.parquet" if location.is_dir() else location
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')")
    return connection


def fetch_sql_rows(data_dir: Path | str, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(query).fetchall()


def bag(rows) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""

    def normalize_value(value):
        if isinstance(value, float):
            return f"{value:.10g}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize_value, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_matches_sql(result_df: DataFrame, data_dir: Path | str, query: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    expected_schema = fetch_sql_rows(data_dir, f"DESCRIBE {query}")
    assert result_df.dtypes == [
        (name, SPARK_TYPES[duckdb_type]) for name, duckdb_type, *_ in expected_schema
    ]
    actual = bag(result_df)
    expected = bag(fetch_sql_rows(data_dir, query))
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}, missing: {missing[:5]}"
    return actual.total()
