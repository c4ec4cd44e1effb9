"""Compare each query that has a SQL equivalent with the result of that SQL in DuckDB."""

from importlib.resources import files

import pytest

from courseloom import queries
from courseloom.queries import sql
from tests.support import assert_same_rows, run_duckdb_query

QUERIES_WITH_SQL = {
    name: query
    for name, query in queries.get_query_registry().items()
    if files(sql).joinpath(f"{name}.sql").is_file()
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES_WITH_SQL[name](spark, data_dir),
        run_duckdb_query(data_dir, sql.statement(name)),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_data(odd_dir, name):
    assert run_duckdb_query(odd_dir, sql.statement(name))
