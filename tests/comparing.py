"""Run Spark jobs and their reference SQL queries, and compare the results."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from tests.builders import TABLE_SCHEMAS
from wardledger import cross_checks
from wardledger.catalog import JOBS

# Job output schemas that downstream consumers depend on.
_RESULT_COLUMNS_TEXT = Path(__file__).with_name("result_columns.txt").read_text()
RESULT_COLUMNS = dict(line.split(": ") for line in _RESULT_COLUMNS_TEXT.splitlines())


class DuckDBReference:
    """Run reference SQL on staging tables in DuckDB, materializing each statement only once."""

    def __init__(self, folder):
        self.connection = duckdb.connect()
        for table in TABLE_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")

    def rows(self, name, query=None):
        for table, sql in cross_checks.resolve_statements(name).items():
            self.connection.execute(f"CREATE TABLE IF NOT EXISTS {table} AS {sql}")
        result = self.connection.sql(query or f"SELECT * FROM {name}")
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_row_sort_key
    )


def run_jobs(spark, folder, job_names):
    """Return a completed future of each job's rows. Small jobs mostly wait, so run concurrently."""

    def run_job(name):
        result = JOBS[name](spark, folder)
        schema = ", ".join(f"{column} {dtype}" for column, dtype in result.dtypes)
        assert schema == RESULT_COLUMNS.get(name, schema)
        return collect_rows(result)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def _row_sort_key(row):
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a rounding tolerance for floats."""
    assert len(actual) == len(expected)
    if not expected:
        return
    assert set(actual[0]) == set(expected[0])
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    sort_columns = sorted(expected[0], key=lambda name: name in float_columns)

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: _row_sort_key(row[name] for name in sort_columns)
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        approx_columns = [
            name for name in float_columns if expected_row[name] is not None
        ]
        assert actual_row == expected_row | {
            name: pytest.approx(expected_row[name], 1e-9, 1e-9)
            for name in approx_columns
        }
