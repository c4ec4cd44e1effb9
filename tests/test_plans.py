"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from courseloom.operators import navigation
from courseloom.queries import pages
from courseloom.sources.tables import read_table
from tests.support import get_final_plan


def test_current_captures_prunes_html_column(spark, odd_dir):
    assert "html" not in get_final_plan(pages.current_captures(spark, odd_dir))


@pytest.mark.parametrize(
    "query", [pages.extract_course_descriptions, pages.latest_term]
)
def test_each_page_is_parsed_once(spark, odd_dir, query):
    assert get_final_plan(query(spark, odd_dir)).count("elements(") == 1


def test_site_map_uses_one_scan_and_one_shuffle(spark, odd_dir):
    plan = get_final_plan(
        navigation.build_site_map(read_table(spark, odd_dir, "page_captures"))
    )
    assert [
        plan.count(node) for node in ("FileScan", "Exchange", "ArrowEvalPython")
    ] == [1, 1, 1]
