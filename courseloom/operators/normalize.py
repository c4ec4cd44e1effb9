"""Normalization of flat enrollment records into courses, sections and per-day meeting blocks.

Nulls compare equal during deduplication, but never match in a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from courseloom.functions.documents import surrogate_id
from courseloom.functions.meetings import explode_days, parse_meeting_time
from courseloom.operators.columns import filter_not_null
from courseloom.operators.skew import (
    ROWS_PER_SHARD,
    fan_out_join,
    lookup_join,
    split_hot_keys,
    estimate_task_count,
)
from courseloom.schemas import (
    BLOCK_FIELDS,
    COURSE_KEY,
    COURSE_CODE_KEY,
    REGISTRATION_KEY,
    SECTION_KEY,
    TERM_KEY,
)

HAS_COURSE_KEY = "subject IS NOT NULL AND number IS NOT NULL AND title IS NOT NULL"
HAS_REGISTRATION = "crn IS NOT NULL AND sec IS NOT NULL"
HAS_CODE = "subject != '' AND number != ''"


def course_id() -> Column:
    """Return the surrogate id of a row's course. The natural key includes the title."""
    return surrogate_id("course", *COURSE_KEY)


def section_id() -> Column:
    """Return the surrogate id of a row's section. The natural key includes both seat counts."""
    return surrogate_id("section", *SECTION_KEY)


def distinct_courses(enrollment: DataFrame) -> DataFrame:
    """Return one row per term, subject, number and title, with its ``course_id``."""
    courses = enrollment.select(*COURSE_KEY).distinct()
    return courses.select(
        *TERM_KEY, course_id().alias("course_id"), "subject", "number", "title"
    )


def distinct_sections(enrollment: DataFrame) -> DataFrame:
    """Return one row per course, CRN, section label and pair of counts, with its ``section_id``."""
    sections = enrollment.select(*SECTION_KEY).distinct()
    return sections.select(
        *TERM_KEY, section_id().alias("section_id"), *SECTION_KEY[len(TERM_KEY) :]
    )


def link_sections(sections: DataFrame) -> DataFrame:
    """Add ``course_id`` to sections; ``linked`` is false if the course key contains a null.

    The id is derived from key columns that a section already has, so no join is needed.
    """
    is_linked = expr(HAS_COURSE_KEY)
    return sections.select(
        *TERM_KEY,
        "section_id",
        when(is_linked, course_id()).alias("course_id"),
        *SECTION_KEY[len(TERM_KEY) :],
        is_linked.alias("linked"),
    )


def with_clean_times(records: DataFrame) -> DataFrame:
    """Normalize ``start_time`` and ``end_time`` to ``HH:mm:ss`` format."""
    return records.withColumns(
        {name: parse_meeting_time(col(name)) for name in ("start_time", "end_time")}
    )


def explode_blocks(records: DataFrame) -> DataFrame:
    """Explode each record into one row per meeting ``day``, with normalized times."""
    return (
        with_clean_times(records)
        .withColumn("day", explode_days(col("days")))
        .drop("days")
    )


def distinct_blocks(enrollment: DataFrame) -> DataFrame:
    """Return the distinct per-day meeting blocks of each CRN and section label."""
    return explode_blocks(enrollment).select(*TERM_KEY, *BLOCK_FIELDS, "day").distinct()


def partition_by_crn(
    enrollment: DataFrame, records_per_crn: int = ROWS_PER_SHARD
) -> tuple[DataFrame, DataFrame | None]:
    """Repartition by CRN into bounded tasks, returning records of hot CRNs (if any) separately."""
    cold_records, hot_records = split_hot_keys(
        enrollment, REGISTRATION_KEY, records_per_crn
    )
    n_partitions = estimate_task_count(enrollment.sparkSession, enrollment.count())
    return cold_records.repartition(n_partitions, *REGISTRATION_KEY), hot_records


def build_block_table(
    enrollment: DataFrame, records_per_crn: int = ROWS_PER_SHARD
) -> DataFrame:
    """Run ``distinct_blocks`` on bounded partitions rather than on compressed file splits."""
    cold_records, hot_records = partition_by_crn(enrollment, records_per_crn)
    blocks = distinct_blocks(cold_records)
    return (
        blocks
        if hot_records is None
        else blocks.unionByName(distinct_blocks(hot_records))
    )


def link_blocks(
    enrollment: DataFrame, records_per_task: int = ROWS_PER_SHARD
) -> DataFrame:
    """Join each section to all blocks with the same CRN and section label, regardless of course.

    For CRNs with few records, a single shuffle serves both the deduplication and the join.
    """
    records = enrollment.filter(HAS_REGISTRATION)
    cold_records, hot_records = split_hot_keys(
        records, REGISTRATION_KEY, records_per_task
    )
    partitioned = cold_records.repartition(*REGISTRATION_KEY)
    sections = distinct_sections(partitioned)
    blocks = distinct_blocks(partitioned)
    joined = sections.hint("merge").join(blocks, REGISTRATION_KEY)
    if hot_records is not None:
        hot_joined = fan_out_join(
            distinct_sections(hot_records),
            distinct_blocks(hot_records),
            REGISTRATION_KEY,
        )
        joined = joined.unionByName(hot_joined)
    return joined.select(*sections.columns, *blocks.drop(*REGISTRATION_KEY).columns)


def attach_descriptions(courses: DataFrame, course_desc: DataFrame) -> DataFrame:
    """Join courses to every description row for their subject and number, defaulting to ''.

    A left join is avoided because it could not split the skewed partition caused by a description
    that was scraped many times.
    """
    matched = lookup_join(courses, course_desc, COURSE_CODE_KEY)
    described_codes = course_desc.select(*COURSE_CODE_KEY).distinct()
    unmatched = lookup_join(courses, described_codes, COURSE_CODE_KEY, "left_anti")
    with_default = unmatched.withColumn("description", lit(""))
    return matched.unionByName(with_default, allowMissingColumns=True)


def section_counts(enrollment: DataFrame, *measures: Column) -> DataFrame:
    """Return ``seats`` and ``students`` for each section with no null key columns, for reporting.

    Unlike in the catalog, records that differ in title or counts are merged into one section,
    using the maximum of each count. ``measures`` are additional aggregates over its records.
    """
    group_keys = [*COURSE_CODE_KEY, "crn", "sec"]
    counts = F.max("max_enrollment").alias("seats"), F.max("current_enrollment").alias(
        "students"
    )
    return (
        filter_not_null(enrollment, *group_keys)
        .groupBy(*group_keys)
        .agg(*counts, *measures)
    )
