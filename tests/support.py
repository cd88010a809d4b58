"""Test helpers for running queries, comparing results and temporarily overriding session config."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame

from spreadscout.queries import QUERIES
from spreadscout.session import ROWS_PER_TASK_KEY

# Force small inputs through the large-data code paths: many blocks, salting, no broadcast joins.
LARGE_DATA_CONF = {
    ROWS_PER_TASK_KEY: "40",
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def session_conf(spark, conf):
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_rows(df, *columns):
    """Collect rows as tuples of the given columns, or of all columns if none are given."""
    return [tuple(row) for row in df.select(*(columns or ["*"])).collect()]


def collect_sorted_values(df, column):
    """Collect the values of one column in sorted order."""
    return sorted(value for (value,) in collect_rows(df, column))


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{actual[:8]} != {expected[:8]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_columns_and_rows(df):
    return df.columns, collect_rows(df)


def run_selected_queries(request, spark, data_dir):
    """Run the queries a fixture's selected tests need and return completed futures by query name.

    Query names come from each test's `name` parameter. Small queries spend most of their time in
    single-threaded planning, so several run concurrently.
    """
    query_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    }

    def run_query(name):
        return collect_columns_and_rows(QUERIES[name](spark, str(data_dir)))

    with ThreadPoolExecutor(5) as executor:
        return {name: executor.submit(run_query, name) for name in sorted(query_names)}


def assert_matches_sql(result, sql, data_dir):
    (columns, rows), (expected_columns, expected_rows) = result, run_sql(sql, data_dir)
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _values_match(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return found == wanted


def _sort_key(row):
    def is_number(value):
        return isinstance(value, int | float) and not isinstance(value, bool)

    rounded_key = [
        f"{value + 0.0:.5e}" if is_number(value) else repr(value) for value in row
    ]
    return rounded_key, [value for value in row if is_number(value)]
