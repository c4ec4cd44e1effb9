"""Compare corpus queries with their reference SQL in DuckDB, on sample and edge-case data."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from courseloom.llm import queries, sql
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1),
        prose(1).upper(),
        f"{prose(2, 10)}\n\n{prose(1)}\n",
    ] * 2
    pq.write_table(documents(spark, texts).toArrow(), corpus_dir / "documents.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS, id="groups"
        ),
        pytest.param(queries.deduplicated_lines, sql.DEDUPLICATED_LINES, id="lines"),
    ],
)
def test_query_matches_reference_sql(spark, request, corpus, query, statement):
    corpus_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(corpus_dir, "documents.parquet"))).create_view(
            "documents"
        )
        result = conn.sql(statement)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(query(spark, corpus_dir), expected)
