"""Compaction of crawl tables that preserves every content version and the published output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    expr,
    lit,
    row_number,
    sha2,
    substring,
)

from courseloom.operators.captures import (
    FAILED_CONDITION,
    get_latest_per_url,
    filter_successful,
    with_previous_capture,
)
from courseloom.operators.enrollment_csv import LINES_PER_STRIPE
from courseloom.operators.pruning import filter_by_keys
from courseloom.operators.skew import lookup_join
from courseloom.plans.crawl import Crawl
from courseloom.schemas import SITE_URL_KEY
from courseloom.workspace import run_concurrently, stage_as_parquet


def compact_captures(crawl: Crawl, destination: str) -> DataFrame:
    """Write compacted copies of the crawl's three tables under ``destination``.

    The output tables must not already exist. The source tables are not modified.

    Returns the ``kind, capture_id, role`` of the retained attempts: each URL's 'current' success,
    each earlier 'version' that differs from the next success, and each 'failure' that no success
    has superseded. Contents are compared by digest.
    """

    def write_retained(
        df: DataFrame, retained: DataFrame, id_column: str, table_name: str
    ) -> None:
        retained_rows = filter_by_keys(df, retained.select(id_column), [id_column])
        retained_rows.write.parquet(f"{destination}/{table_name}.parquet")

    def compact_pages() -> DataFrame:
        digest = sha2(coalesce("html", lit("")), 256)
        retained = _assign_retention_roles(
            crawl.page_captures.withColumn("content", digest).drop("html"), "page_id"
        )
        write_retained(crawl.page_captures, retained, "page_id", "page_captures")
        return retained.selectExpr("'page' AS kind", "page_id AS capture_id", "role")

    def compact_downloads() -> DataFrame:
        attempts = crawl.csv_downloads.join(
            _compute_file_digests(crawl.csv_lines), "file_id", "left"
        )
        retained = _assign_retention_roles(attempts, "file_id")
        write_retained(crawl.csv_downloads, retained, "file_id", "csv_downloads")
        write_retained(crawl.csv_lines, retained, "file_id", "csv_lines")
        return retained.selectExpr("'csv' AS kind", "file_id AS capture_id", "role")

    pages, downloads = run_concurrently(
        crawl.csv_lines.sparkSession, compact_pages, compact_downloads
    )
    return pages.unionByName(downloads)


def _assign_retention_roles(attempts: DataFrame, id_column: str) -> DataFrame:
    """Return the id and ``role`` of each attempt to retain, using the digest in ``content``."""
    attempts = stage_as_parquet(attempts)
    current = get_latest_per_url(filter_successful(attempts), id_column)
    with_previous = with_previous_capture(
        filter_successful(attempts), id_column, "content"
    )
    changes = with_previous.filter(
        "previous IS NOT NULL AND content IS DISTINCT FROM previous.content"
    )
    last_successes = current.selectExpr(*SITE_URL_KEY, "fetched_at AS succeeded_at")
    failures = lookup_join(
        attempts.filter(FAILED_CONDITION), last_successes, SITE_URL_KEY, "left"
    )
    unresolved_failures = failures.filter(
        "succeeded_at IS NULL OR succeeded_at < fetched_at"
    )
    return stage_as_parquet(
        current.selectExpr(id_column, "'current' AS role")
        .union(changes.selectExpr(f"previous.{id_column}", "'version'"))
        .union(unresolved_failures.selectExpr(id_column, "'failure'"))
    )


def _compute_file_digests(lines: DataFrame) -> DataFrame:
    """Compute a 120-bit ``content`` digest for each non-empty file.

    The digest sums the hashes of the lines, each hashed with its rank, so it depends on line order
    but not on gaps in ``line_no``. Ranks are computed per stripe (a range of line numbers), so that
    no single task processes all of a large file.
    """
    stripe_key = ["file_id", "stripe"]
    striped = lines.withColumn("stripe", expr(f"line_no div {LINES_PER_STRIPE}"))
    running_count = F.sum("count").over(Window.partitionBy("file_id").orderBy("stripe"))
    offsets = (
        striped.groupBy(*stripe_key)
        .count()
        .withColumn("before", running_count - col("count"))
    )
    rank_in_stripe = row_number().over(
        Window.partitionBy(*stripe_key).orderBy("line_no")
    )
    ranked = striped.withColumn("place", rank_in_stripe).join(offsets, stripe_key)
    hashed = ranked.selectExpr(
        "file_id", "sha2((before + place) || ':' || line, 256) AS digest"
    )
    digest_parts = [
        conv(substring("digest", pos, 15), 16, 10).cast("decimal(19)")
        for pos in (1, 16)
    ]
    return hashed.groupBy("file_id").agg(
        array(*map(F.sum, digest_parts)).alias("content")
    )
