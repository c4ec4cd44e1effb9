"""Test that HTML parsing limits Arrow batches to a few megabytes, regardless of partition size."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col

from courseloom.functions.elements import extract_html_elements
from courseloom.operators import navigation
from courseloom.reports.changes import listing_changes
from courseloom.session import ARROW_BATCH_BYTES, ARROW_BATCH_SETTING
from tests.support import session_settings, table, collect_tuples


def test_html_parser_receives_bounded_batches(spark):
    @arrow_udf("bigint")
    def get_batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.array([batch.nbytes] * len(batch), pa.int64())

    spark.conf.unset(ARROW_BATCH_SETTING)
    html_expr = "'<a>' || id || '</a>' || repeat('x', 100000) AS html"
    pages_df = spark.range(150, numPartitions=1).selectExpr(html_expr)
    rows = collect_tuples(
        pages_df.select(
            extract_html_elements(col("html"), "a")["text"], get_batch_bytes("html")
        )
    )
    assert [texts for texts, _ in rows] == [[str(number)] for number in range(150)]
    assert max(size for _, size in rows) < 2 * ARROW_BATCH_BYTES


@pytest.fixture
def is_bounded(spark):
    spark.conf.unset(ARROW_BATCH_SETTING)
    return lambda: spark.conf.get(ARROW_BATCH_SETTING) == str(ARROW_BATCH_BYTES)


def test_listing_titles_are_parsed_in_bounded_batches(spark, is_bounded):
    terms_df = spark.range(1).selectExpr(
        "id AS site_id", "'1' term_id", "array(id) listing_page_ids"
    )
    navigation.get_term_descriptions(terms_df, table(spark, "page_captures", []))
    assert is_bounded()


def test_site_map_is_parsed_in_bounded_batches(spark, is_bounded):
    navigation.build_site_map(table(spark, "page_captures", []))
    assert is_bounded()


def test_session_batch_size_overrides_default_limit(spark, is_bounded):
    with session_settings(spark, {ARROW_BATCH_SETTING: "1000000"}):
        navigation.build_site_map(table(spark, "page_captures", []))
        assert spark.conf.get(ARROW_BATCH_SETTING) == "1000000"
    navigation.build_site_map(table(spark, "page_captures", []))
    assert is_bounded()


def test_changed_listings_are_parsed_in_bounded_batches(spark, is_bounded):
    listing_changes(table(spark, "page_captures", []))
    assert is_bounded()
