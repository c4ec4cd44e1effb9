"""Teaching load and scheduling conflicts for named instructors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, count_distinct

from courseloom.functions.intervals import covered_seconds
from courseloom.functions.meetings import mask_to_days
from courseloom.functions.text import is_named_instructor
from courseloom.operators.columns import filter_not_null
from courseloom.operators.normalize import HAS_REGISTRATION
from courseloom.operators.skew import lookup_join
from courseloom.operators.timetables import (
    INTERVAL_COLUMNS,
    SECTION_PAIR_COLUMNS,
    find_overlapping_pairs,
    get_section_meetings,
    collect_weekly_times,
)
from courseloom.schemas import REGISTRATION_KEY, TERM_KEY

INSTRUCTOR_KEY = [*TERM_KEY, "instructor"]


def instructor_conflicts(enrollment: DataFrame) -> DataFrame:
    """Find section pairs that put an instructor in two rooms at once, with the affected ``days``."""
    location_columns = ["building", "room"]
    instructor_records = enrollment.filter(is_named_instructor(col("instructor")))
    bookings = get_section_meetings(
        filter_not_null(instructor_records, *location_columns)
    ).selectExpr(*INSTRUCTOR_KEY, *location_columns, *INTERVAL_COLUMNS, "crn", "sec")
    section_structs = "struct(a.crn, a.sec), struct(b.crn, b.sec)"
    ordered_pairs = find_overlapping_pairs(
        bookings.distinct(), INSTRUCTOR_KEY, location_columns
    ).selectExpr(
        *INSTRUCTOR_KEY,
        "day_mask",
        f"least({section_structs}) AS a",
        f"greatest({section_structs}) AS b",
    )
    pair_columns = [
        col(source).alias(name) for name, source in SECTION_PAIR_COLUMNS.items()
    ]
    days = mask_to_days(bit_or("day_mask")).alias("days")
    return (
        ordered_pairs.filter("a != b").groupBy(*INSTRUCTOR_KEY, *pair_columns).agg(days)
    )


def instructor_load(enrollment: DataFrame) -> DataFrame:
    """Aggregate sections, courses, students and weekly teaching time and days per term and instructor.

    Each co-instructor is credited with a section's full enrollment. Overlapping meeting time is
    counted once.
    """
    keyed_records = enrollment.filter(HAS_REGISTRATION)
    instructor_records = keyed_records.filter(is_named_instructor(col("instructor")))
    section_sizes = keyed_records.groupBy(*REGISTRATION_KEY).agg(
        F.max("current_enrollment").alias("size")
    )
    assignments = lookup_join(
        instructor_records.select(*REGISTRATION_KEY, "instructor").distinct(),
        section_sizes,
        REGISTRATION_KEY,
    )
    section_totals = assignments.groupBy(*INSTRUCTOR_KEY).agg(
        count("*").alias("n_sections"), F.sum("size").alias("students")
    )
    course_counts = instructor_records.groupBy(*INSTRUCTOR_KEY).agg(
        count_distinct("subject", "number").alias("n_courses")
    )
    by_instructor = get_section_meetings(instructor_records).groupBy(*INSTRUCTOR_KEY)
    teaching_time = by_instructor.agg(
        collect_weekly_times().alias("times"), bit_or("day_mask").alias("days")
    ).select(
        *INSTRUCTOR_KEY,
        covered_seconds(col("times")).alias("weekly_seconds"),
        bit_count("days").cast("bigint").alias("teaching_days"),
    )
    measures = [
        "n_sections",
        "n_courses",
        "students",
        "weekly_seconds",
        "teaching_days",
    ]
    load = section_totals.join(course_counts, INSTRUCTOR_KEY).join(
        teaching_time, INSTRUCTOR_KEY, "left"
    )
    return load.select(*INSTRUCTOR_KEY, *measures).fillna(0, subset=measures)
