"""Compare results as multisets of rows, where null equals null and NaN equals NaN."""

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starwright import schemas
from starwright.statements import ISSUED_KEYS, get_statements
from tests.support.tables import Row


def collect_rows(df: DataFrame) -> list[Row]:
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each value tuple in the given columns, or of each scalar for a single column."""
    return Counter(
        tuple(row) if len(row) > 1 else row[0] for row in df.select(*columns).collect()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def query(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over a folder of plain Parquet tables."""
    with duckdb.connect() as connection:
        for table in schemas.FOLDER_TABLES:
            if table in sql:
                connection.execute(
                    f"CREATE TABLE {table} AS FROM '{folder}/{table}.parquet'"
                )
        return connection.sql(sql).to_arrow_table()


def _normalize_row(row: Row) -> tuple:
    return tuple(
        (name, "NaN" if value != value else value)
        for name, value in sorted(row.items())
    )


def assert_same_rows(actual: Iterable[Row], expected: Iterable[Row]) -> None:
    """Assert that both inputs hold the same multiset of rows, reporting a sample of any differences."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_row, rows)) for rows in (actual, expected)
    )
    unexpected, missing = (
        sorted(diff, key=repr)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"
        )


def assert_matches_sql(job: str, result_df: DataFrame, folder: str) -> None:
    """Assert that a job's result matches the columns, types and rows of its reference SQL statement.

    Generated surrogate keys must be unique and non-null; existing keys returned by the statement must be preserved.
    """
    actual = result_df.toArrow()
    expected = query(folder, get_statements()[job])
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    rows = actual.to_pylist()
    if key_column := ISSUED_KEYS.get(job):
        assert len({row[key_column] for row in rows} - {None}) == len(rows)
        existing_keys = set(expected[key_column].to_pylist())
        rows = [
            row if row[key_column] in existing_keys else {**row, key_column: None}
            for row in rows
        ]
    assert_same_rows(rows, expected.to_pylist())
