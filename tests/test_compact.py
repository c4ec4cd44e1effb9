"""Test that compaction retains every content version and unresolved failure, and drops the rest."""

from collections import defaultdict
from datetime import UTC, datetime

from courseloom.plans.compact import compact_captures
from courseloom.plans.crawl import Crawl
from courseloom.queries import publishing
from courseloom.sources.tables import read_table
from tests.support import assert_same_rows, read_table_rows, table, collect_tuples

TABLE_NAMES = ["page_captures", "csv_downloads", "csv_lines"]


def expected_retained_attempts(kind, attempts, contents):
    attempts_by_url = defaultdict(list)
    for capture_id, site_id, url, fetched_at, status, *_ in (
        row.values() for row in attempts
    ):
        attempts_by_url[site_id, url].append((fetched_at, capture_id, status))
    for (site_id, url), url_attempts in attempts_by_url.items():
        successes = sorted(attempt for attempt in url_attempts if attempt[2] == 200)
        roles = {
            x: "failure"
            for x in url_attempts
            if not any(x[0] <= success[0] for success in successes)
        }
        for earlier, later in zip(successes, [*successes[1:], None]):
            if not later or contents[earlier[1]] != contents[later[1]]:
                roles[earlier] = "version" if later else "current"
        for (fetched_at, capture_id, status), role in roles.items():
            attempt = dict(
                site_id=site_id, url=url, fetched_at=fetched_at, http_status=status
            )
            n_chars = sum(map(len, contents[capture_id]))
            yield dict(
                kind=kind, capture_id=capture_id, **attempt, role=role, n_chars=n_chars
            )


def test_compaction_matches_reference_on_full_tables(spark, data_dir):
    pages, downloads, lines = (read_table_rows(data_dir, name) for name in TABLE_NAMES)
    lines_by_file = defaultdict(list)
    for file_id, _, line in sorted(tuple(row.values()) for row in lines):
        lines_by_file[file_id].append(line)
    html_by_page = {page["page_id"]: [page["html"] or ""] for page in pages}
    expected = [
        *expected_retained_attempts("page", pages, html_by_page),
        *expected_retained_attempts("csv", downloads, lines_by_file),
    ]
    assert_same_rows(publishing.compact_captures(spark, data_dir), expected)


def test_compaction_respects_line_order_ignores_numbering_gaps_and_is_idempotent(
    spark, tmp_path
):
    files = {
        1: {0: "a", 1: "b"},
        2: {5: "a", 9000: "b"},
        3: {0: "b", 1: "a"},
        4: {},
        5: {},
    }
    now = datetime(2026, 3, 1, tzinfo=UTC)
    pages = [
        (1, 1, "u", now, 200, None),
        (2, 1, "u", now, 200, ""),
        (3, 1, "u", now, None, None),
    ]
    downloads = [(file_id, 1, "u", now, 200) for file_id in files] + [
        (6, 1, "v", now, 404)
    ]
    lines = [(file_id, *line) for file_id in files for line in files[file_id].items()]
    tables = [
        table(spark, name, rows)
        for name, rows in zip(TABLE_NAMES, [pages, downloads, lines])
    ]
    roles_df = compact_captures(Crawl(None, *tables), f"{tmp_path}/once")
    assert sorted(collect_tuples(roles_df)) == [
        ("csv", 2, "version"),
        ("csv", 3, "version"),
        ("csv", 5, "current"),
        ("csv", 6, "failure"),
        ("page", 2, "current"),
    ]
    compacted_tables = [
        read_table(spark, f"{tmp_path}/once", name) for name in TABLE_NAMES
    ]
    assert sorted(collect_tuples(compacted_tables[2])) == lines[2:]
    assert_same_rows(
        compact_captures(Crawl(None, *compacted_tables), f"{tmp_path}/twice"), roles_df
    )
