"""Publish directly from a folder of raw captured files.

The folder holds HTML files under ``pages/``, CSV files under ``csv/``, and ``index.parquet`` with a
row for each successful fetch. In that index, ``kind`` is 'page' or 'csv', ``path`` is relative to
that kind's folder, and ``capture_id`` is unique within the kind.
"""

from pyspark.sql import DataFrame, SparkSession

from courseloom.operators import navigation
from courseloom.operators.captures import get_latest_per_url
from courseloom.plans import publish
from courseloom.plans.crawl import Crawl
from courseloom.schemas import SITE_URL_KEY
from courseloom.sinks.stored_table import VersionedTable
from courseloom.sources.files import read_lines, read_pages
from courseloom.workspace import run_concurrently, stage_as_parquet

INDEX_SCHEMA = "kind string, path string, capture_id bigint, site_id bigint, url string, fetched_at timestamp"


def open_missing_files_table(spark: SparkSession, destination: str) -> VersionedTable:
    """Open the table of indexed captures that each site's last run needed but had no file for."""
    schema = "site_id bigint, kind string, url string, capture_id bigint"
    return VersionedTable(spark, f"{destination}/absent_files", schema, ["site_id"])


def publish_from_files(
    sites: DataFrame, folder: str, destination: str, json_format: str = "array"
) -> DataFrame:
    """Run ``publish_all_terms`` on the files under ``folder``. Returns each term's status."""
    crawl, missing = read_crawl(sites, folder)
    report = publish.publish_all_terms(crawl, destination, json_format)
    if not missing.isEmpty():
        manifest = navigation.build_run_manifest(
            sites, crawl.site_map, crawl.csv_downloads
        )
        required = manifest.selectExpr(
            *SITE_URL_KEY, "if(kind = 'csv', 'csv', 'page') AS kind"
        )
        missing = missing.join(required, [*SITE_URL_KEY, "kind"], "left_semi")
    open_missing_files_table(sites.sparkSession, destination).replace(
        missing, keys=sites
    )
    return report


def read_crawl(sites: DataFrame, folder: str) -> tuple[Crawl, DataFrame]:
    """Return a crawl of each URL's latest capture, and the latest captures whose file is missing.

    A missing file leaves its URL without a capture: there is no fallback to an older one.
    """
    spark = sites.sparkSession
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index.parquet")
    index = index.join(sites, "site_id", "left_semi")

    def get_latest_captures(kind: str, id_column: str) -> DataFrame:
        latest = get_latest_per_url(
            index.filter(index["kind"] == kind), "capture_id", "path"
        )
        columns = [
            f"capture_id AS {id_column}",
            *SITE_URL_KEY,
            "fetched_at",
            "200 AS http_status",
        ]
        return latest.selectExpr(*columns, "path")

    downloads = stage_as_parquet(get_latest_captures("csv", "file_id"))
    csv_index = downloads.select("file_id", "path")
    pages, lines = run_concurrently(
        spark,
        lambda: stage_as_parquet(
            read_pages(
                spark, f"{folder}/pages", get_latest_captures("page", "page_id"), True
            )
        ),
        lambda: stage_as_parquet(
            read_lines(spark, f"{folder}/csv", csv_index, True, allow_missing=True)
        ),
    )
    missing_file_ids = lines.filter("line IS NULL").select("file_id")
    crawl = Crawl(
        sites,
        pages.filter("html IS NOT NULL"),
        downloads.join(missing_file_ids, "file_id", "left_anti").drop("path"),
        lines.filter("line IS NOT NULL"),
    )
    missing_pages = pages.filter("html IS NULL").selectExpr(
        "'page'", *SITE_URL_KEY, "page_id"
    )
    missing_csvs = downloads.join(missing_file_ids, "file_id").selectExpr(
        "'csv'", *SITE_URL_KEY, "file_id"
    )
    return crawl, missing_pages.union(missing_csvs).toDF(
        "kind", *SITE_URL_KEY, "capture_id"
    )
