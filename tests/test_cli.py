"""Test that each CLI command runs its job on the given directories and reports the outcome."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from courseloom import cli
from courseloom.queries import sql
from tests.plain_crawl import ReferenceCrawl
from tests.support import read_output_text, run_duckdb_query


@pytest.fixture(scope="module")
def crawl(odd_dir):
    return ReferenceCrawl(odd_dir)


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys):
    def run_command(*args):
        cli.main([*map(str, args), "--data", odd_dir, "--out", str(tmp_path / "out")])
        lines = [line.split(": ") for line in capsys.readouterr().out.splitlines()]
        return {name: int(count) for name, count in lines}

    return run_command


def test_publish_selected_sites(run, crawl, tmp_path):
    statuses = Counter(term.status for term in crawl.terms if term.key["site_id"] <= 3)
    assert run("publish", "--sites", 1, 2, 3) == statuses
    assert len(list(tmp_path.glob("out/terms/site_id=*"))) == 3
    for output in ("catalog", "subjects"):
        assert (
            len(list(tmp_path.glob(f"out/{output}/site_id=*/term_id=*")))
            == statuses["ok"]
        )


def test_publish_latest_reports_status_for_every_site(run, crawl):
    def expected_status(site):
        listed_terms = crawl.term_list(site)
        status_by_term = {
            term.term_id: term.status for term in crawl.terms if term.site is site
        }
        return (
            status_by_term.get(listed_terms[0]["id"], "unmatched")
            if listed_terms
            else "no_terms"
        )

    assert run("publish-latest") == Counter(map(expected_status, crawl.sites))


def test_publish_single_term(run, crawl, tmp_path):
    term = max(crawl.sound, key=lambda t: len(t.documents))
    term_args = [
        "--site",
        term.key["site_id"],
        "--term",
        term.term_id,
        "--csv-url",
        term.csv_url,
    ]
    assert run("publish-term", *term_args) == {"ok": 1}
    [partition_dir] = tmp_path.glob("out/catalog/site_id=*/term_id=*")
    assert len(json.loads(read_output_text(partition_dir))) == len(term.documents)


def test_load_preserves_other_sites(run):
    def load_and_count(*sites):
        counts = run("load", "--sites", *sites)
        return counts["records"], counts["descriptions"]

    first_counts = load_and_count(1, 2)
    total_counts = load_and_count(3, 4)
    assert (
        0 < first_counts[0] < total_counts[0] and 0 < first_counts[1] < total_counts[1]
    )
    assert load_and_count(1, 2, 3, 4) == total_counts


def test_publish_static(run, crawl, tmp_path):
    statuses = Counter(term.status for term in crawl.terms if term.key["site_id"] == 2)
    assert run("publish-static", "--sites", 2) == statuses
    assert [index.parent.name for index in tmp_path.glob("out/*/index.json")] == ["2"]


def test_load_multiline_and_compact(run):
    assert {"ok", "unclosed_quote"} <= set(run("load-multiline"))
    assert set(run("compact")) == {"current", "version", "failure"}


def test_backfill_is_idempotent(run, tmp_path):
    assert run("backfill") == {
        "published": len(list(tmp_path.glob("out/catalog/*/term_id=*")))
    }
    assert run("backfill") == {"published": 0}


def test_quarantine(run, odd_dir):
    invalid_lines = run_duckdb_query(odd_dir, sql.statement("quarantine_csv_lines"))
    assert run("quarantine") == Counter(line["reason"] for line in invalid_lines)


def test_merge(run, crawl):
    outcomes = Counter(run("merge"))
    loaded_terms = [term for term in crawl.sound if term.records]
    assert outcomes["inserted"] + outcomes["replaced"] == len(loaded_terms)


def test_update_seats_is_idempotent(run):
    assert set(run("update-seats")) == {"inserted", "updated", "unchanged"}
    assert set(run("update-seats")) == {"unchanged"}


def test_export(run, crawl, tmp_path):
    run("export", "sites", "--split-by", "site_id", "--order-by", "site_name")
    [site] = json.loads(read_output_text(tmp_path / "out" / "site_id=1"))
    assert {"site_id": 1, **site} == crawl.sites[0]


def test_stream(run, tmp_path):
    run("stream", "crawl-runs")
    assert len(list(tmp_path.glob("out/crawl-runs/runs/*/_SUCCESS"))) == 1


def test_query(run, crawl, tmp_path):
    run("query", "latest_term")
    assert len(pq.read_table(tmp_path / "out")) == len(crawl.sites)
