"""Test publishing from a directory of captured files. The site and its files are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from courseloom import cli
from courseloom.operators.enrollment_csv import REQUIRED_HEADERS
from courseloom.plans import raw_files
from tests.support import read_output_text, table, collect_tuples

HEADER = ",".join(REQUIRED_HEADERS)
CATALOG_LISTING_HTML = "<table class=datadisplaytable><td class=nttitle>CS 1210 - Intro<td class=ntdefault>"
# Path -> (kind, URL, content), ordered from oldest to newest capture.
SAMPLE_FILES = {
    "terms": (
        "page",
        "//",
        "<select id=term_input_id><option value=202601>Spring</select>",
    ),
    "index": (
        "page",
        "index",
        "<h2>Current Enrollment Counts Spring</h2>"
        "<a href=counts>Click here to view in comma-delimited format</a>",
    ),
    "_subjects": (
        "page",
        "/202601/",
        "<select id=subj_id><option value=CS>Computing</select>",
    ),
    "old listing": ("page", "/202601/CS", CATALOG_LISTING_HTML + "Old."),
    "listing": ("page", "/202601/CS", CATALOG_LISTING_HTML + "New."),
    "unneeded": ("page", "/202601/ART", ""),
    "old counts": ("csv", "counts", HEADER),
    "counts": (
        "csv",
        "counts",
        f"{HEADER}\r\nCS,1210,Intro,1,A,30,20,HALL,1,Doe,9:00,10:00,M\r\n",
    ),
}


@pytest.fixture
def publish(spark, tmp_path, capsys):
    def run_publish(**overrides):
        index_rows = []
        for number, (path, (kind, url, content)) in enumerate(SAMPLE_FILES.items()):
            folder = tmp_path / ("pages" if kind == "page" else "csv")
            folder.mkdir(exist_ok=True)
            if (content := overrides.get(path, content)) is not None:
                (folder / path).write_bytes(content.encode())
            index_rows.append(
                (kind, path, number, 1, url, datetime(2026, 3, 1 + number, tzinfo=UTC))
            )
        spark.createDataFrame(index_rows, raw_files.INDEX_SCHEMA).write.parquet(
            f"{tmp_path}/index.parquet"
        )
        sites_df = table(
            spark, "sites", [(1, "College", "/{term}/{subject}", ["index"])]
        )
        sites_df.write.parquet(f"{tmp_path}/sites.parquet")
        cli_args = [
            "--data",
            tmp_path,
            "--captures",
            tmp_path,
            "--out",
            tmp_path / "out",
        ]
        cli.main(["publish-files", *map(str, cli_args)])
        missing_df = raw_files.open_missing_files_table(spark, f"{tmp_path}/out").read()
        return capsys.readouterr().out.strip(), [
            url for [url] in collect_tuples(missing_df.select("url"))
        ]

    return run_publish


def test_publishes_latest_files(publish, tmp_path):
    assert publish(unneeded=None) == ("ok: 1", [])
    [item] = json.loads(
        read_output_text(tmp_path / "out/catalog/site_id=1/term_id=202601")
    )
    assert item["course"]["description"] == "New."
    assert [day["day"] for day in item["course"]["sections"][0]["days"]] == ["M"]


@pytest.mark.parametrize(
    ("changed", "outcome"),
    [
        ({"listing": None}, ("missing_listing: 1", ["/202601/CS"])),
        ({"counts": None, "listing": ""}, ("missing_csv: 1", ["counts"])),
        ({"counts": ""}, ("bad_header: 1", [])),
    ],
)
def test_missing_file_is_not_treated_as_empty_or_replaced_by_older_capture(
    publish, changed, outcome
):
    assert publish(**changed) == outcome
