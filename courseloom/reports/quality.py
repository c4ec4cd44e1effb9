"""Reports on data the catalog silently defaults, drops or duplicates, so sources can be fixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    octet_length,
    trim,
    when,
)

from courseloom.functions.meetings import DAY_LETTERS, is_meeting_time
from courseloom.functions.text import lower_ascii
from courseloom.operators.normalize import HAS_CODE, HAS_COURSE_KEY, HAS_REGISTRATION
from courseloom.operators.skew import lookup_join, filter_duplicate_candidates
from courseloom.schemas import (
    COURSE_KEY,
    COURSE_CODE_KEY,
    REGISTRATION_KEY,
    SECTION_KEY,
    TERM_KEY,
)
from courseloom.workspace import materialize


def enrollment_quality_report(enrollment: DataFrame) -> DataFrame:
    """Count records per term that are duplicated, missing keys, defaulted or over capacity."""
    failure_conditions = {
        "no_course_key": ~expr(HAS_COURSE_KEY),
        "no_section_key": ~expr(HAS_REGISTRATION),
        "bad_time": ~(
            is_meeting_time(col("start_time")) & is_meeting_time(col("end_time"))
        ),
        "no_days": expr("coalesce(trim(days), '') = ''"),
        "odd_days": col("days").rlike(f"[^ {DAY_LETTERS}]"),
        "overfull": expr("current_enrollment > max_enrollment"),
    }
    row_count = col("count")
    record_counts = enrollment.groupBy(*enrollment.columns).count()
    return record_counts.groupBy(*TERM_KEY).agg(
        F.sum(row_count).alias("n_rows"),
        F.sum(row_count - 1).alias("repeated"),
        *[
            F.sum(when(condition, row_count).otherwise(0)).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )


def catalog_defects(enrollment: DataFrame) -> DataFrame:
    """Return one row per section and ``defect``, with the section's record count.

    'omitted' means a null course key and 'no_meetings' a null CRN or section label. 'split' means
    the section also appears with different counts, and 'shared_crn' that another course uses its CRN.
    """
    record_counts = materialize(
        enrollment.groupBy(*SECTION_KEY).agg(count("*").alias("n_rows"))
    )
    null_key_expr = f"""explode(array(
        if({HAS_COURSE_KEY}, NULL, 'omitted'), if({HAS_REGISTRATION}, NULL, 'no_meetings')))"""
    null_key_defects = record_counts.selectExpr(
        *SECTION_KEY, f"{null_key_expr} AS defect", "n_rows"
    )

    candidates = materialize(
        filter_duplicate_candidates(
            record_counts.filter(HAS_REGISTRATION), REGISTRATION_KEY
        )
    )
    listing_key = [*COURSE_KEY, "crn", "sec"]
    listing_counts = candidates.groupBy(*listing_key).count()
    split_sections = listing_counts.filter("count > 1").selectExpr(
        *listing_key, "'split' AS split"
    )
    course_counts = listing_counts.groupBy(*REGISTRATION_KEY).agg(
        count("count").alias("n_courses")
    )
    shared_crns = course_counts.filter("n_courses > 1").selectExpr(
        *REGISTRATION_KEY, "'shared_crn' AS shared"
    )
    flagged = lookup_join(
        candidates, split_sections, listing_key, "left", null_safe=True
    )
    flagged = lookup_join(flagged, shared_crns, REGISTRATION_KEY, "left")
    duplicate_defects = flagged.selectExpr(
        *SECTION_KEY, "explode(array(split, shared)) AS defect", "n_rows"
    )
    return null_key_defects.unionByName(duplicate_defects).filter("defect IS NOT NULL")


def description_coverage(enrollment: DataFrame, course_desc: DataFrame) -> DataFrame:
    """Reconcile scraped descriptions with the schedule for each course code in either table."""
    enrollment_by_course = enrollment.filter(HAS_CODE).groupBy(*COURSE_CODE_KEY)
    descriptions_by_course = course_desc.filter(HAS_CODE).groupBy(*COURSE_CODE_KEY)
    title_counts = enrollment_by_course.agg(count_distinct("title").alias("n_titles"))
    description_stats = descriptions_by_course.agg(
        count("*").alias("n_descriptions"),
        count_distinct("description").alias("n_texts"),
        F.max(octet_length("description")).alias("longest"),
    )
    status_expr = """CASE
        WHEN n_titles IS NULL THEN 'unscheduled'
        WHEN n_descriptions IS NULL THEN 'missing'
        WHEN n_texts > 1 THEN 'conflicting'
        WHEN n_descriptions > 1 THEN 'repeated'
        WHEN longest = 0 THEN 'blank'
        ELSE 'ok' END AS status"""
    count_columns = ["n_titles", "n_descriptions", "n_texts"]
    joined = title_counts.join(description_stats, COURSE_CODE_KEY, "full")
    return joined.selectExpr(*COURSE_CODE_KEY, *count_columns, status_expr).fillna(
        0, subset=count_columns
    )


def reconcile_titles(enrollment: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Compare each course's CSV title with the first listing page title for its code.

    Ignores ASCII case and leading or trailing spaces. CSV titles are truncated at the source, so
    a prefix match is reported as 'truncated'.
    """
    first_title = expr("min_by(title, struct(subject_pos, pos)) AS listing_title")
    listing_titles = descriptions.groupBy(*COURSE_CODE_KEY).agg(first_title)
    courses = enrollment.filter(HAS_COURSE_KEY).select(*COURSE_KEY).distinct()
    csv_title, listing_title = (
        lower_ascii(trim(name)) for name in ("title", "listing_title")
    )
    status = (
        when(isnull("listing_title"), "unlisted")
        .when(listing_title == csv_title, "same")
        .when(listing_title.startswith(csv_title), "truncated")
        .otherwise("different")
    )
    return lookup_join(courses, listing_titles, COURSE_CODE_KEY, "left").withColumn(
        "status", status
    )
