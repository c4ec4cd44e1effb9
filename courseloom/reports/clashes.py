"""Time conflicts that determine which courses a student can take together.

Sections of a course with identical timetables are interchangeable, so they are grouped into one
offering whose ``weight`` is the section count. This avoids comparing sections pairwise.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from courseloom.operators.columns import filter_not_null
from courseloom.operators.skew import fan_out_join, lookup_join
from courseloom.operators.timetables import (
    INTERVAL_COLUMNS,
    find_overlapping_pairs,
    get_section_meetings,
    collect_weekly_times,
)
from courseloom.schemas import COURSE_CODE_KEY, REGISTRATION_KEY, TERM_KEY
from courseloom.workspace import stage_as_parquet


def course_time_clashes(enrollment: DataFrame) -> DataFrame:
    """Count total and clashing section pairs for each pair of clashing courses in a subject."""
    subject_key = [*TERM_KEY, "subject"]
    sections = _get_keyed_section_records(enrollment).distinct()
    sections_with_counts = lookup_join(
        sections, _count_sections_per_course(sections), COURSE_CODE_KEY
    )
    clashes = _find_clashing_offerings(
        sections_with_counts, enrollment, subject_key, "number"
    )
    by_course_pair = clashes.groupBy(
        *subject_key,
        col("a.number").alias("number_a"),
        col("b.number").alias("number_b"),
        expr("a.n_sections * b.n_sections").alias("n_pairs"),
    )
    clash_counts = by_course_pair.agg(expr("sum(a.weight * b.weight) AS n_clashing"))
    return clash_counts.withColumn("unavoidable", expr("n_clashing = n_pairs"))


def conflict_free_schedules(enrollment: DataFrame) -> DataFrame:
    """Count total and conflict-free schedules for each term's top three courses by section count.

    Uses inclusion-exclusion instead of enumerating schedules: start from the total, subtract those
    with each clash, add back those with each pair of clashes, and subtract those with all three.
    """
    sections = _get_keyed_section_records(enrollment).distinct()
    rank_window = Window.partitionBy(*TERM_KEY).orderBy(
        desc("n_sections"), "subject", "number"
    )
    ranked = _count_sections_per_course(sections).withColumn(
        "place", row_number().over(rank_window)
    )
    top_courses = stage_as_parquet(ranked.filter("place <= 3"))
    course_struct = "struct(place, subject || ' ' || number AS code, n_sections)"
    baskets = (
        top_courses.groupBy(*TERM_KEY)
        .agg(expr(f"sort_array(collect_list({course_struct})) AS picks"))
        .filter("size(picks) = 3")
        .selectExpr(
            *TERM_KEY,
            "picks.code AS basket",
            "aggregate(picks.n_sections, 1L, (ways, n) -> ways * n) AS n_schedules",
        )
    )

    top_course_sections = lookup_join(
        _get_keyed_section_records(enrollment), top_courses, COURSE_CODE_KEY
    ).distinct()
    clashes = stage_as_parquet(
        _find_clashing_offerings(top_course_sections, enrollment, TERM_KEY, "place")
    )
    n_conflict_free = expr("n_schedules + coalesce(correction, 0) AS n_conflict_free")
    with_corrections = baskets.join(
        _compute_clash_corrections(clashes, baskets), TERM_KEY, "left"
    )
    return with_corrections.select(*baskets.columns, n_conflict_free)


def _compute_clash_corrections(clashes: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return each term's ``correction``: the negated count of schedules with at least one clash."""
    single_clashes = lookup_join(clashes, baskets, TERM_KEY).selectExpr(
        *TERM_KEY,
        "-a.weight * b.weight * (n_schedules div (a.n_sections * b.n_sections)) AS ways",
    )

    symmetric_pairs_expr = (
        "inline(array(struct(a AS offer, b AS rival), struct(b AS offer, a AS rival)))"
    )
    by_offering = clashes.selectExpr(*TERM_KEY, symmetric_pairs_expr).groupBy(
        *TERM_KEY, "offer"
    )
    double_clashes = by_offering.agg(
        expr("sum(if(rival.place = offer.place % 3 + 1, rival.weight, 0)) AS in_next"),
        expr("sum(rival.weight) AS in_both"),
    ).selectExpr(*TERM_KEY, "offer.weight * in_next * (in_both - in_next) AS ways")

    def get_clashes_between(rank_a: int, rank_b: int) -> DataFrame:
        pair_clashes = clashes.filter(f"a.place = {rank_a} AND b.place = {rank_b}")
        return pair_clashes.selectExpr(
            *TERM_KEY, f"a AS pick{rank_a}", f"b AS pick{rank_b}"
        )

    two_hop_paths = fan_out_join(
        get_clashes_between(1, 2), get_clashes_between(2, 3), [*TERM_KEY, "pick2"]
    )
    triple_clashes = lookup_join(
        two_hop_paths, get_clashes_between(1, 3), [*TERM_KEY, "pick1", "pick3"]
    ).selectExpr(*TERM_KEY, "-pick1.weight * pick2.weight * pick3.weight AS ways")
    signed_counts = reduce(
        DataFrame.unionByName, [single_clashes, double_clashes, triple_clashes]
    )
    return signed_counts.groupBy(*TERM_KEY).agg(F.sum("ways").alias("correction"))


def _get_keyed_section_records(enrollment: DataFrame) -> DataFrame:
    key_columns = [*COURSE_CODE_KEY, "crn", "sec"]
    return filter_not_null(enrollment, *key_columns).select(*key_columns)


def _count_sections_per_course(sections: DataFrame) -> DataFrame:
    return sections.groupBy(*COURSE_CODE_KEY).agg(count("*").alias("n_sections"))


def _find_clashing_offerings(
    sections: DataFrame, enrollment: DataFrame, keys: list[str], course_column: str
) -> DataFrame:
    """Return distinct clashing offering pairs (``a``, ``b``) of different courses within ``keys``."""
    timetables = (
        get_section_meetings(enrollment)
        .groupBy(*REGISTRATION_KEY)
        .agg(collect_weekly_times().alias("week"))
    )
    by_offering = lookup_join(sections, timetables, REGISTRATION_KEY).groupBy(
        *keys, course_column, "n_sections", "week"
    )
    meetings = by_offering.agg(count("*").alias("weight")).selectExpr(
        *[*keys, course_column, "n_sections", "weight"],
        "unhex(md5(string(week))) AS timetable",
        "inline(week)",
    )
    offering_columns = [
        col(side).dropFields(*INTERVAL_COLUMNS).alias(side) for side in ("a", "b")
    ]
    return (
        find_overlapping_pairs(meetings, keys, [course_column])
        .select(*keys, *offering_columns)
        .distinct()
    )
