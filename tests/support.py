"""Helpers for building small inputs and comparing results regardless of row order."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow.parquet as pq

from courseloom.schemas import TABLE_SCHEMAS

RECORD_DEFAULTS = {
    "site_id": 1,
    "term_id": "202601",
    "subject": "CS",
    "number": "1210",
    "title": "Intro",
    "crn": 10001,
    "sec": "A",
    "max_enrollment": 40,
    "current_enrollment": 35,
    "building": "HALL",
    "room": "101",
    "instructor": "Doe, J",
    "start_time": "08:30",
    "end_time": "09:20",
    "days": "M W",
}


def make_record(**overrides):
    """Build an enrollment record from the defaults, with ``overrides`` applied."""
    return {**RECORD_DEFAULTS, **overrides}


def table(spark, name, rows):
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_tuples(df):
    """Collect a DataFrame as a list of tuples."""
    return [tuple(row.values()) for row in collect_dicts(df)]


def read_output_text(output_dir):
    """Concatenate the Spark part files in a directory, in file name order."""
    return "".join(
        file.read_text(encoding="utf-8") for file in sorted(output_dir.glob("part-*"))
    )


def read_table_rows(data_dir, name):
    """Read an input table as a list of dicts, without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir, statement):
    """Run a DuckDB statement against the input tables and return the rows as dicts."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert two DataFrames or lists of dicts have the same columns and rows, in any row order."""
    actual_counts, expected_counts = (
        Counter(
            _to_hashable(row)
            for row in (data if isinstance(data, list) else collect_dicts(data))
        )
        for data in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected, such as {extra[:2]}\n"
            f"{len(missing)} missing, such as {missing[:2]}"
        )


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark, settings):
    """Temporarily override configuration on the shared Spark session."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_hashable(value):
    if value is None or isinstance(value, (str, int)):
        return value
    if isinstance(value, dict):
        return tuple(value), tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime):
        return value.timestamp()
    return round(value, 9) if isinstance(value, float) else value
