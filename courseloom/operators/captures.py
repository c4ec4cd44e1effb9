"""Deduplicate repeated fetches of a URL and look up the captures required by a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, struct, when

from courseloom.operators.pruning import prefilter_by_key
from courseloom.operators.skew import (
    repartition_for_compute,
    lookup_join,
    with_previous_row,
)
from courseloom.schemas import SITE_URL_KEY

FAILED_CONDITION = "http_status IS DISTINCT FROM 200"


def filter_successful(captures: DataFrame) -> DataFrame:
    """Return captures with HTTP status 200, regardless of content."""
    return captures.filter("http_status = 200")


def get_latest_per_url(
    captures: DataFrame, id_column: str, *extra_columns: str
) -> DataFrame:
    """Return ``fetched_at``, the id and ``extra_columns`` of the latest capture per site and URL.

    Ties are broken by highest id. Partial aggregation means each task shuffles one capture per URL,
    however often it was fetched.
    """
    latest = F.max(struct("fetched_at", id_column, *extra_columns)).alias("newest")
    return captures.groupBy(*SITE_URL_KEY).agg(latest).select(*SITE_URL_KEY, "newest.*")


def get_current_captures(
    captures: DataFrame, id_column: str, *extra_columns: str
) -> DataFrame:
    """Return the latest successful capture per site and URL, ignoring any later failures."""
    return get_latest_per_url(
        filter_successful(captures), id_column, *extra_columns
    ).drop("fetched_at")


def build_capture_report(
    page_captures: DataFrame, csv_downloads: DataFrame
) -> DataFrame:
    """Return each fetched URL's attempt count, failure count and current capture (null if none)."""
    common_columns = [*SITE_URL_KEY, "fetched_at", "http_status"]
    pages = page_captures.selectExpr(
        "'page' AS kind", "page_id AS capture_id", *common_columns
    )
    files = csv_downloads.selectExpr(
        "'csv' AS kind", "file_id AS capture_id", *common_columns
    )
    is_failed = expr(FAILED_CONDITION)
    latest_success = F.max(when(~is_failed, struct("fetched_at", "capture_id")))
    by_url = pages.unionByName(files).groupBy("kind", *SITE_URL_KEY)
    return by_url.agg(
        latest_success["capture_id"].alias("capture_id"),
        latest_success["fetched_at"].alias("fetched_at"),
        count("*").alias("attempts"),
        count_if(is_failed).alias("failures"),
    )


def with_previous_capture(
    captures: DataFrame, id_column: str, *extra_columns: str
) -> DataFrame:
    """Add ``previous``: the id and ``extra_columns`` of the preceding capture of the same URL."""
    return with_previous_row(
        captures, SITE_URL_KEY, ["fetched_at", id_column], [id_column, *extra_columns]
    )


def resolve_manifest(manifest: DataFrame, current_captures: DataFrame) -> DataFrame:
    """Left join each manifest URL to its current capture; nulls indicate a missing input."""
    return lookup_join(manifest, current_captures, SITE_URL_KEY, "left")


def with_html(page_refs: DataFrame, page_captures: DataFrame) -> DataFrame:
    """Add ``html`` by joining successful captures on ``page_id``.

    ``page_refs`` is read more than once, so it should be cheap to recompute. HTML is far larger in
    memory than on disk and slow to parse, so it is repartitioned across all tasks, never broadcast.
    """
    pages = prefilter_by_key(
        filter_successful(page_captures), page_refs, "page_id"
    ).select("page_id", "html")
    return (
        repartition_for_compute(pages, "page_id")
        .hint("merge")
        .join(page_refs, "page_id")
    )
