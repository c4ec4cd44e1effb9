"""Test that every published file is discoverable from the site ID alone, even after a rerun."""

import json
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql.functions import col

from courseloom.functions.urls import percent_encode
from courseloom.plans.crawl import Crawl
from courseloom.plans.hosting import publish_for_hosting
from courseloom.queries import publishing
from tests.plain_crawl import ReferenceCrawl, expected_terms_after_refresh
from tests.support import assert_same_rows, collect_tuples

MID_CRAWL_TIME = datetime(2026, 3, 8, 0, 2, tzinfo=UTC)


def test_term_ids_are_percent_encoded(spark):
    term_ids = ["202601", "", "a b+*~-._/%7E", "é🙂"]
    df = spark.createDataFrame([[term_id] for term_id in term_ids], "id string")
    encoded_df = df.select(percent_encode(col("id")))
    assert collect_tuples(encoded_df) == [(quote(term_id, ""),) for term_id in term_ids]


def test_index_resolves_published_files_after_rerun(spark, odd_dir, tmp_path):
    def read_via_index(site_id, kind, term_id=None):
        index = json.loads((tmp_path / f"{site_id}/index.json").read_bytes())
        [path] = [
            entry["path"]
            for entry in index
            if (entry["kind"], entry["term_id"]) == (kind, term_id)
        ]
        return json.loads((tmp_path / path).read_bytes())

    crawl = Crawl.read(spark, odd_dir)
    reference = ReferenceCrawl(odd_dir)
    publish_for_hosting(crawl.fetched_before(MID_CRAWL_TIME), str(tmp_path))
    report_df = publish_for_hosting(crawl, str(tmp_path)).select(
        "site_id", "term_id", "status"
    )
    assert_same_rows(
        report_df, [{**term.key, "status": term.status} for term in reference.terms]
    )

    assert all(
        read_via_index(site["site_id"], "terms") == reference.term_list(site)
        for site in reference.sites
    )
    for term, _ in expected_terms_after_refresh(
        ReferenceCrawl(odd_dir, before=MID_CRAWL_TIME), reference
    ):
        site_id = term.key["site_id"]
        assert read_via_index(site_id, "subjects", term.term_id) == term.subjects
        courses = [
            item["course"] for item in read_via_index(site_id, "catalog", term.term_id)
        ]
        course_ids = [course.pop("id") for course in courses]
        assert course_ids == sorted(course_ids)
        for section in (s for course in courses for s in course["sections"]):
            del section["id"]
        assert_same_rows([{**term.key, **course} for course in courses], term.documents)


def test_index_entry_counts_match_reference(spark, data_dir):
    def make_entry(site_id, kind, term_id, items, n_sections=None):
        file_stem = kind if term_id is None else f"{kind}_{quote(term_id, '')}"
        location = dict(
            site_id=site_id,
            kind=kind,
            term_id=term_id,
            path=f"{site_id}/{file_stem}.json",
        )
        return dict(location, format="array", n_items=len(items), n_sections=n_sections)

    crawl = ReferenceCrawl(data_dir)
    expected = [
        make_entry(site["site_id"], "terms", None, crawl.term_list(site))
        for site in crawl.sites
    ]
    for term in crawl.sound:
        site_id, n_sections = term.key["site_id"], sum(
            len(doc["sections"]) for doc in term.documents
        )
        expected.append(make_entry(site_id, "subjects", term.term_id, term.subjects))
        expected.append(
            make_entry(site_id, "catalog", term.term_id, term.documents, n_sections)
        )
    assert_same_rows(publishing.publish_for_hosting(spark, data_dir), expected)
