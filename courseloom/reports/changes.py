"""Change detection between consecutive captures of the same URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, lit, sort_array

from courseloom.operators import enrollment_csv
from courseloom.operators.captures import (
    filter_successful,
    with_html,
    with_previous_capture,
)
from courseloom.operators.extract import extract_course_descriptions
from courseloom.operators.normalize import HAS_REGISTRATION, explode_blocks
from courseloom.operators.skew import lookup_join
from courseloom.schemas import SITE_URL_KEY
from courseloom.workspace import materialize, stage_as_parquet


def csv_header_drift(csv_downloads: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Report each download's ``missing`` and ``extra`` columns and whether its header ``changed``."""
    headers = filter_successful(csv_downloads).join(
        enrollment_csv.extract_file_headers(csv_lines), "file_id", "left"
    )
    cleaned_headers = headers.withColumn(
        "names", F.expr("coalesce(array_remove(names, ''), array())")
    )
    required_headers = lit(enrollment_csv.REQUIRED_HEADERS)
    return with_previous_capture(cleaned_headers, "file_id", "names").select(
        *SITE_URL_KEY,
        "file_id",
        sort_array(array_except(required_headers, "names")).alias("missing"),
        sort_array(array_except("names", required_headers)).alias("extra"),
        F.expr("names != previous.names AS changed"),
    )


def csv_download_diff(csv_downloads: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Find sections added, dropped or changed between consecutive valid downloads of a URL.

    Meetings are compared per block, which avoids collecting all of a section's blocks into one row.
    """
    lines = materialize(enrollment_csv.bind_enrollment_columns(csv_lines).drop("line"))
    valid_files = enrollment_csv.validate_files(
        filter_successful(csv_downloads), lines
    ).filter("reason IS NULL")
    capture_pairs = _explode_capture_pairs(
        with_previous_capture(valid_files, "file_id"), "file_id"
    )
    records = lines.filter(HAS_REGISTRATION).withColumnRenamed("file_id", "capture")
    block_versions = explode_blocks(lookup_join(records, capture_pairs, ["capture"]))

    section_key = [*SITE_URL_KEY, "file_id", "previous_file_id", "crn", "sec"]
    block_key = ["day", "building", "room", "instructor", "start_time", "end_time"]
    count_exprs = {
        "old_seats": "if(is_new, NULL, max_enrollment)",
        "new_seats": "if(is_new, max_enrollment, NULL)",
        "old_students": "if(is_new, NULL, current_enrollment)",
        "new_students": "if(is_new, current_enrollment, NULL)",
    }
    diff_exprs = {**count_exprs, "in_old": "NOT is_new", "in_new": "is_new"}
    max_aggs = [F.max(name).alias(name) for name in diff_exprs]
    annotated = block_versions.withColumns(
        {name: F.expr(expr) for name, expr in diff_exprs.items()}
    )
    blocks = annotated.groupBy(*section_key, *block_key).agg(*max_aggs)
    sections = blocks.groupBy(*section_key).agg(
        *max_aggs, F.expr("max(in_old != in_new) AS moved")
    )
    change_expr = """CASE
        WHEN NOT in_old THEN 'added'
        WHEN NOT in_new THEN 'dropped'
        WHEN moved OR NOT (old_seats <=> new_seats AND old_students <=> new_students) THEN 'changed'
        END AS change"""
    meetings_changed_expr = "if(in_old AND in_new, moved, NULL) AS meetings_changed"
    diff = sections.selectExpr(
        *section_key, change_expr, *count_exprs, meetings_changed_expr
    )
    return diff.filter("change IS NOT NULL")


def listing_changes(page_captures: DataFrame) -> DataFrame:
    """Find courses added, removed or changed between consecutive captures of a listing page.

    Most captures are byte-identical to the previous one, so those pairs are skipped before parsing.
    """
    pages = filter_successful(page_captures)
    digests = pages.selectExpr(
        *SITE_URL_KEY, "fetched_at", "page_id", "sha2(html, 256) AS digest"
    )
    with_previous = with_previous_capture(digests, "page_id", "digest")
    capture_pairs = _explode_capture_pairs(
        with_previous.filter("digest IS DISTINCT FROM previous.digest"), "page_id"
    )

    pages_to_parse = capture_pairs.selectExpr("capture AS page_id").distinct()
    entries = extract_course_descriptions(
        with_html(pages_to_parse, page_captures)
    ).filter("subject != ''")
    first_entry = F.expr("min_by(struct(title, description), pos) AS entry")
    courses = entries.groupBy(col("page_id").alias("capture"), "subject", "number").agg(
        first_entry
    )

    course_key = [*SITE_URL_KEY, "page_id", "previous_page_id", "subject", "number"]
    by_course = lookup_join(courses, capture_pairs, ["capture"]).groupBy(*course_key)
    entry_pairs = by_course.agg(
        F.expr("max(if(is_new, NULL, entry)) AS old"),
        F.expr("max(if(is_new, entry, NULL)) AS new"),
    )
    return entry_pairs.filter("old IS DISTINCT FROM new").selectExpr(
        *course_key,
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
            ELSE 'changed' END AS change""",
        *["old.title AS old_title", "new.title AS new_title"],
        *["old.description AS old_description", "new.description AS new_description"],
    )


def _explode_capture_pairs(captures: DataFrame, id_column: str) -> DataFrame:
    """Explode each pair of consecutive captures into one row per ``capture``, flagged ``is_new``."""
    explode_expr = f"""inline(array(
        named_struct('capture', {id_column}, 'is_new', true),
        named_struct('capture', previous.{id_column}, 'is_new', false)))"""
    capture_pairs = captures.filter("previous IS NOT NULL").selectExpr(
        *SITE_URL_KEY,
        id_column,
        f"previous.{id_column} AS previous_{id_column}",
        explode_expr,
    )
    return stage_as_parquet(capture_pairs)
