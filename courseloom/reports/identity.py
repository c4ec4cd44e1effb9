"""Entity resolution for course codes that are cross-listed or renumbered over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from courseloom.functions.text import also_offered_codes
from courseloom.operators import graphs
from courseloom.operators.columns import filter_not_null
from courseloom.operators.mentions import build_mention_graph, with_listed_flag
from courseloom.operators.normalize import HAS_CODE
from courseloom.operators.skew import lookup_join, filter_duplicate_candidates
from courseloom.operators.timetables import IS_MEETING, explode_day_mask, with_intervals
from courseloom.reports.history import build_term_calendar
from courseloom.schemas import SITE_COURSE_KEY, TERM_KEY
from courseloom.workspace import materialize

_SITE_KEY = ["site_id"]


def cross_listing_groups(enrollment: DataFrame) -> DataFrame:
    """Group courses that share a room, instructor and time in any term, directly or transitively.

    Each group is labeled with its smallest course code.
    """
    booking_key = ["term_id", "building", "room", "instructor", "starts", "ends"]
    complete_records = filter_not_null(
        enrollment, "subject", "number", "building", "room", "instructor"
    )
    meetings = with_intervals(complete_records).filter(IS_MEETING)
    candidates = filter_duplicate_candidates(
        meetings, [*_SITE_KEY, *booking_key]
    ).select(
        *_SITE_KEY,
        *booking_key,
        explode_day_mask(col("day_mask")).alias("day"),
        struct("subject", "number").alias("node"),
    )
    components = _components_with_sizes(
        graphs.star_edges(candidates.distinct(), _SITE_KEY, [*booking_key, "day"])
    )
    return components.selectExpr(
        *_SITE_KEY,
        "node.*",
        "label.subject AS group_subject",
        "label.number AS group_number",
        "size AS group_size",
    )


def declared_cross_listings(course_desc: DataFrame) -> DataFrame:
    """Extract "also offered as" references from descriptions and check whether they are mutual.

    ``status`` is 'mutual' if the other course references this one, 'one_sided' if it has a
    description but no such reference, and 'unlisted' if it has no description in that term.
    """
    edges = materialize(
        build_mention_graph(course_desc, also_offered_codes).filter("src != dst")
    )
    reverse_edges = edges.selectExpr(
        *TERM_KEY, "dst AS src", "src AS dst", "true AS mutual"
    )
    flagged_edges = lookup_join(
        with_listed_flag(edges, course_desc),
        reverse_edges,
        [*TERM_KEY, "src", "dst"],
        "left",
    )
    return flagged_edges.selectExpr(
        *[
            *TERM_KEY,
            "src.*",
            "dst.subject AS other_subject",
            "dst.number AS other_number",
        ],
        "CASE WHEN mutual THEN 'mutual' WHEN listed THEN 'one_sided' ELSE 'unlisted' END AS status",
    )


def course_lineage(course_desc: DataFrame) -> DataFrame:
    """Return each course with the original course number and size of its lineage.

    A course succeeds another in the same subject if it starts in the term after the other ends and
    they share a description across those two terms. A lineage is a connected component of the
    resulting graph.
    """
    descriptions = course_desc.filter(HAS_CODE)
    term_ranges = descriptions.groupBy(*SITE_COURSE_KEY).agg(
        F.min("term_id").alias("first_term"), F.max("term_id").alias("last_term")
    )
    courses = materialize(
        term_ranges.withColumn("node", struct("first_term", "number", "subject"))
    )

    # Key each succession by description and later term; it needs an ending and a starting course.
    boundaries_expr = """inline(array(
        named_struct('term_id', first_term, 'ending', false),
        named_struct('term_id', last_term, 'ending', true)))"""
    boundaries = lookup_join(
        courses.selectExpr(*SITE_COURSE_KEY, "node", boundaries_expr),
        build_term_calendar(descriptions),
        TERM_KEY,
    )
    boundaries = boundaries.withColumn("term_no", expr("term_no + int(ending)"))
    interior_boundaries = boundaries.filter("term_no BETWEEN 2 AND site_terms")
    candidates = lookup_join(
        descriptions.filter("description != ''"),
        interior_boundaries,
        [*SITE_COURSE_KEY, "term_id"],
    )
    has_start_and_end = expr("min(ending) != max(ending)")
    edges = graphs.star_edges(
        candidates, _SITE_KEY, ["subject", "term_no", "description"], has_start_and_end
    )
    return courses.join(
        _components_with_sizes(edges), [*_SITE_KEY, "node"], "left"
    ).selectExpr(
        *SITE_COURSE_KEY,
        "first_term",
        "last_term",
        "coalesce(label.number, number) AS origin_number",
        "coalesce(size, 1) AS lineage_size",
    )


def _components_with_sizes(edges: DataFrame) -> DataFrame:
    components = materialize(graphs.connected_components(edges, _SITE_KEY))
    sizes = components.groupBy(*_SITE_KEY, "label").agg(count("*").alias("size"))
    return lookup_join(components, sizes, [*_SITE_KEY, "label"])
