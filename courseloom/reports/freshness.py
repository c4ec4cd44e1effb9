"""Freshness of term inputs. When a fetch fails, a run silently falls back to an older capture."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from courseloom.operators.captures import FAILED_CONDITION
from courseloom.operators.skew import lookup_join
from courseloom.schemas import SITE_URL_KEY, TERM_KEY


def term_freshness(
    inputs: DataFrame, page_captures: DataFrame, csv_downloads: DataFrame
) -> DataFrame:
    """Return the capture count and fetch time range for each term in ``Crawl.inputs``.

    Terms without captures are omitted. ``n_stale`` counts captures whose URL has a more recent
    failed fetch.
    """
    page_ids_expr = (
        "explode(array_union(listing_page_ids, array(subject_page_id))) AS capture_id"
    )
    pages = inputs.selectExpr(*TERM_KEY, "'page_id' AS kind", page_ids_expr)
    files = inputs.selectExpr(*TERM_KEY, "'file_id' AS kind", "file_id AS capture_id")
    freshness = _get_capture_freshness(page_captures, "page_id").unionByName(
        _get_capture_freshness(csv_downloads, "file_id")
    )
    term_captures = lookup_join(
        pages.unionByName(files), freshness, ["kind", "capture_id"]
    )
    return term_captures.groupBy(*TERM_KEY).agg(
        count("*").alias("n_captures"),
        count_if("is_stale").alias("n_stale"),
        F.min("fetched_at").alias("oldest_at"),
        F.max("fetched_at").alias("newest_at"),
    )


def _get_capture_freshness(captures: DataFrame, id_column: str) -> DataFrame:
    attempt = struct("fetched_at", col(id_column).alias("capture_id"))
    latest_per_url = captures.groupBy(*SITE_URL_KEY).agg(
        F.max(attempt).alias("tried"),
        F.max(when(~expr(FAILED_CONDITION), attempt)).alias("served"),
    )
    return latest_per_url.selectExpr(
        f"'{id_column}' AS kind", "served.*", "tried > served AS is_stale"
    )
