"""Compare queries on captured pages with a pure-Python reference run on the same tables."""

from collections import defaultdict
from itertools import pairwise
from operator import itemgetter

import pytest

from courseloom.queries import pages, publishing, quality
from tests import plain_crawl as plain
from tests.support import assert_same_rows, read_table_rows


@pytest.fixture(scope="module")
def crawl(data_dir):
    return plain.ReferenceCrawl(data_dir)


@pytest.fixture(scope="module")
def captures(data_dir):
    return [
        row
        for row in read_table_rows(data_dir, "page_captures")
        if row["http_status"] == 200
    ]


def select_fields(row, *names):
    return {name: row[name] for name in names}


def test_select_page_elements(spark, data_dir):
    expected = [
        {
            "page_id": page["page_id"],
            "pos": pos,
            "attrs": [
                {"name": name, "value": value}
                for name, value in sorted(link.attrs.items())
            ],
            "text": plain.text_of(link),
            "first_child_text": plain.first_child_text(link),
        }
        for page in read_table_rows(data_dir, "pages")
        for pos, link in enumerate(plain.tree(page["html"]).below("a"), 1)
    ]
    assert_same_rows(pages.select_page_elements(spark, data_dir), expected)


def test_extract_terms(spark, data_dir, captures):
    expected = [
        {**select_fields(page, "site_id", "page_id"), "pos": pos, **term}
        for page in captures
        for pos, term in enumerate(plain.parse_term_options(page["html"]), 1)
    ]
    assert_same_rows(pages.extract_terms(spark, data_dir), expected)


def test_extract_subjects(spark, data_dir, captures):
    expected = [
        {
            **select_fields(page, "site_id", "page_id"),
            "term_id": page["url"].partition("term_in=")[2].partition("&")[0],
            "pos": pos,
            **subject,
        }
        for page in captures
        for pos, subject in enumerate(plain.parse_options(page["html"], "subj_id"), 1)
    ]
    assert_same_rows(pages.extract_subjects(spark, data_dir), expected)


def test_classify_listing_cells(spark, data_dir, captures):
    expected = [
        {
            "page_id": page["page_id"],
            "pos": pos,
            "kind": kind,
            "valid": bool(parts) if kind == "heading" else None,
            **dict(zip(["subject", "number", "title"], parts or [None] * 3)),
        }
        for page in captures
        for pos, (kind, parts, _) in enumerate(
            plain.parse_listing_cells(page["html"]), 1
        )
    ]
    assert_same_rows(pages.classify_listing_cells(spark, data_dir), expected)


def test_extract_course_descriptions(spark, data_dir, captures):
    expected = [
        {**select_fields(page, "site_id", "page_id"), **description}
        for page in captures
        for description in plain.descriptions(page["html"])
    ]
    assert_same_rows(pages.extract_course_descriptions(spark, data_dir), expected)


def test_extract_enrollment_links(spark, data_dir, crawl):
    expected = [
        {
            "site_id": site["site_id"],
            "index_pos": pos,
            "label": label,
            "csv_url": csv_url,
        }
        for site in crawl.sites
        for pos, (label, csv_url) in enumerate(crawl.links(site), 1)
    ]
    assert_same_rows(pages.extract_enrollment_links(spark, data_dir), expected)


def test_last_link_per_label(spark, data_dir, crawl):
    expected = [
        {"site_id": site["site_id"], "label": label, "csv_url": csv_url}
        for site in crawl.sites
        for label, csv_url in dict(crawl.links(site)).items()
    ]
    assert_same_rows(pages.last_link_per_label(spark, data_dir), expected)


def test_latest_term(spark, data_dir, crawl):
    def get_latest(terms):
        values = (
            (terms[0]["id"], terms[0]["label"], None)
            if terms
            else (None, None, "no_terms")
        )
        return dict(zip(["term_id", "label", "error"], values))

    expected = [
        {"site_id": site["site_id"], **get_latest(crawl.term_list(site))}
        for site in crawl.sites
    ]
    assert_same_rows(pages.latest_term(spark, data_dir), expected)


def test_match_terms(spark, data_dir, crawl):
    expected = [
        {"site_id": site["site_id"], **match}
        for site in crawl.sites
        for match in crawl.matches(site)
    ]
    assert_same_rows(pages.match_terms(spark, data_dir), expected)


def test_export_terms(spark, data_dir, crawl):
    expected = [
        {"site_id": site["site_id"], "terms": crawl.term_list(site)}
        for site in crawl.sites
    ]
    assert_same_rows(pages.export_terms(spark, data_dir), expected)


def test_export_subjects(spark, data_dir, crawl):
    expected = [{**term.key, "subjects": term.subjects} for term in crawl.terms]
    assert_same_rows(pages.export_subjects(spark, data_dir), expected)


def test_resolve_manifest(spark, data_dir, crawl):
    entries = set()

    def add_entries(site, kind, *site_pages):
        entries.update(
            (site["site_id"], kind, page["url"], page["page_id"]) for page in site_pages
        )

    for site in crawl.sites:
        add_entries(site, "terms", crawl.catalog_page(site))
        index_urls = [url for url in site["index_urls"] if url is not None]
        add_entries(site, "index", *[crawl.page(site, url) for url in index_urls])
        for match in crawl.matches(site):
            download = crawl.downloads.get((site["site_id"], match["csv_url"]), {})
            entries.add(
                (site["site_id"], "csv", match["csv_url"], download.get("file_id"))
            )
    for term in crawl.terms:
        add_entries(term.site, "subjects", term.subject_page)
        add_entries(term.site, "listing", *term.listings)
    expected = [
        {
            **dict(site_id=site_id, kind=kind, url=url, capture_id=capture_id),
            "fatal": kind in ("listing", "csv") and capture_id is None,
        }
        for site_id, kind, url, capture_id in entries
    ]
    assert_same_rows(pages.resolve_manifest(spark, data_dir), expected)


def test_load_course_descriptions(spark, data_dir, crawl):
    expected = [
        {
            **term.key,
            **select_fields(
                row, "subject_pos", "pos", "subject", "number", "description"
            ),
        }
        for term in crawl.terms
        for row in term.described
        if not term.missing
    ]
    assert_same_rows(pages.load_course_descriptions(spark, data_dir), expected)


def test_validate_terms(spark, data_dir, crawl):
    expected = [
        {
            **term.key,
            "csv_url": term.csv_url,
            "n_subjects": len(term.subjects),
            "missing_listings": term.missing,
            "file_id": term.file_id,
            "status": term.status,
        }
        for term in crawl.terms
    ]
    assert_same_rows(publishing.validate_terms(spark, data_dir), expected)


def test_edge_case_data_covers_every_term_status(odd_dir):
    statuses = {term.status for term in plain.ReferenceCrawl(odd_dir).terms}
    assert statuses == {
        "ok",
        "missing_listing",
        "missing_csv",
        "bad_header",
        "corrupt_csv",
    }


def test_publish_all_terms(spark, data_dir, crawl):
    published_df = publishing.publish_all_terms(spark, data_dir).drop(
        "course_id", "section_ids"
    )
    assert_same_rows(
        published_df, [document for term in crawl.sound for document in term.documents]
    )


def test_publish_latest_term(spark, data_dir, crawl):
    expected = [
        {
            **select_fields(
                document,
                "site_id",
                "term_id",
                "subject",
                "number",
                "title",
                "description",
            ),
            "n_sections": len(document["sections"]),
            "n_blocks": sum(
                len(day["blocks"])
                for section in document["sections"]
                for day in section["days"]
            ),
        }
        for term in crawl.sound
        for document in term.documents
        if crawl.term_list(term.site)[0]["id"] == term.term_id
    ]
    assert_same_rows(
        publishing.publish_latest_term(spark, data_dir).drop("course_id"), expected
    )


def test_merge_terms_into_archive(spark, data_dir, crawl):
    archived = defaultdict(list)
    for site_id, term_id, *values in map(
        dict.values, read_table_rows(data_dir, "enrollment")
    ):
        archived[site_id, term_id].append(values)
    loaded = {tuple(term.key.values()): term.records for term in crawl.sound}
    outcomes = {
        (True, True): "replaced",
        (False, True): "inserted",
        (True, False): "kept",
    }
    expected = [
        {
            **dict(zip(["site_id", "term_id"], key)),
            "outcome": outcomes[key in archived, key in loaded],
            "n_rows": len(records),
            "n_crns": len({values[3] for values in records} - {None}),
            "enrolled": sum(values[6] or 0 for values in records),
        }
        for key, records in {**archived, **loaded}.items()
        if records
    ]
    assert_same_rows(publishing.merge_terms_into_archive(spark, data_dir), expected)


def test_reconcile_titles(spark, data_dir, crawl):
    def compare_titles(term, subject, number, title):
        matches = [
            row
            for row in term.described
            if (row["subject"], row["number"]) == (subject, number)
        ]
        if not matches:
            return {"listing_title": None, "status": "unlisted"}
        short, full = (
            text.strip(" ").encode().lower() for text in (title, matches[0]["title"])
        )
        status = (
            "same"
            if full == short
            else "truncated" if full.startswith(short) else "different"
        )
        return {"listing_title": matches[0]["title"], "status": status}

    expected = [
        {
            **term.key,
            **dict(zip(["subject", "number", "title"], course)),
            **compare_titles(term, *course),
        }
        for term in crawl.sound
        for course in {values[:3] for values in term.records}
        if None not in course
    ]
    assert_same_rows(quality.reconcile_titles(spark, data_dir), expected)


def test_term_freshness(spark, data_dir, crawl):
    attempts = defaultdict(list)
    for name, id_column in [("page_captures", "page_id"), ("csv_downloads", "file_id")]:
        for row in read_table_rows(data_dir, name):
            url = id_column, row["site_id"], row["url"]
            attempts[url].append((row["fetched_at"], row[id_column]))

    expected = []
    for term in crawl.terms:
        page_keys = {
            ("page_id", page["url"], page["page_id"])
            for page in (term.subject_page, *term.listings)
        }
        fetch_times, n_stale = [], 0
        for id_column, url, capture_id in {
            *page_keys,
            ("file_id", term.csv_url, term.file_id),
        }:
            url_attempts = attempts[id_column, term.key["site_id"], url]
            fetch_times += [
                time for time, attempt_id in url_attempts if attempt_id == capture_id
            ]
            n_stale += capture_id is not None and max(url_attempts)[1] != capture_id
        if fetch_times:
            time_range = dict(oldest_at=min(fetch_times), newest_at=max(fetch_times))
            expected.append(
                {
                    **term.key,
                    "n_captures": len(fetch_times),
                    "n_stale": n_stale,
                    **time_range,
                }
            )
    assert_same_rows(quality.term_freshness(spark, data_dir), expected)


def test_listing_changes(spark, data_dir, captures):
    def parse_courses(page):
        rows = reversed(plain.descriptions(page["html"]))
        return {
            (row["subject"], row["number"]): (row["title"], row["description"])
            for row in rows
        }

    expected = []
    sorted_captures = sorted(
        captures, key=itemgetter("site_id", "url", "fetched_at", "page_id")
    )
    for before, after in pairwise(sorted_captures):
        if select_fields(before, "site_id", "url") != select_fields(
            after, "site_id", "url"
        ):
            continue
        old = parse_courses(before)
        new = parse_courses(after)
        for code in {*old, *new}:
            if code[0] and old.get(code) != new.get(code):
                titles, descriptions = zip(
                    old.get(code, [None] * 2), new.get(code, [None] * 2)
                )
                change = (
                    "added"
                    if code not in old
                    else "changed" if code in new else "removed"
                )
                expected.append(
                    {
                        **select_fields(after, "site_id", "url", "page_id"),
                        **dict(
                            previous_page_id=before["page_id"],
                            subject=code[0],
                            number=code[1],
                        ),
                        **dict(change=change, old_title=titles[0], new_title=titles[1]),
                        **dict(
                            old_description=descriptions[0],
                            new_description=descriptions[1],
                        ),
                    }
                )
    assert_same_rows(quality.listing_changes(spark, data_dir), expected)
