"""Reports on the prerequisite graph parsed from each term's course descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from courseloom.functions.text import prerequisite_codes
from courseloom.operators import graphs
from courseloom.operators.columns import filter_not_null
from courseloom.operators.mentions import build_mention_graph, with_listed_flag
from courseloom.operators.skew import lookup_join
from courseloom.schemas import TERM_KEY

_EDGE_COLUMNS = ["src.*", "dst.subject AS needs_subject", "dst.number AS needs_number"]


def build_prerequisite_graph(course_desc: DataFrame) -> DataFrame:
    """Build distinct edges from course ``src`` to prerequisite ``dst``, treating "and"/"or" alike."""
    return build_mention_graph(course_desc, prerequisite_codes)


def prerequisite_edges(course_desc: DataFrame) -> DataFrame:
    """Return each course's direct prerequisites and whether they are ``listed`` in that term."""
    edges = with_listed_flag(build_prerequisite_graph(course_desc), course_desc)
    return edges.selectExpr(*TERM_KEY, *_EDGE_COLUMNS, "listed")


def prerequisite_availability(
    enrollment: DataFrame, course_desc: DataFrame
) -> DataFrame:
    """Report when each prerequisite of a scheduled course was last offered.

    ``last_offered`` is the latest earlier term in which it was offered, or null if there is none.
    ``offered_alongside`` is true if it is offered in the same term as the course.
    """
    course_struct = struct("subject", "number").alias("course")
    offerings = (
        filter_not_null(enrollment, "subject", "number")
        .select(*TERM_KEY, course_struct)
        .distinct()
    )
    course_terms = offerings.groupBy("site_id", "course").agg(
        collect_list("term_id").alias("terms")
    )

    def with_offered_terms(edges: DataFrame, node_column: str) -> DataFrame:
        node_terms = course_terms.withColumnRenamed("course", node_column)
        return lookup_join(
            edges.drop("terms"), node_terms, ["site_id", node_column], "left"
        )

    is_offered_expr = "coalesce(array_contains(terms, term_id), false)"
    scheduled_edges = with_offered_terms(
        build_prerequisite_graph(course_desc), "src"
    ).filter(is_offered_expr)
    return with_offered_terms(scheduled_edges, "dst").selectExpr(
        *TERM_KEY,
        *_EDGE_COLUMNS,
        "array_max(filter(terms, term -> term < term_id)) AS last_offered",
        f"{is_offered_expr} AS offered_alongside",
    )


def prerequisite_closure(course_desc: DataFrame) -> DataFrame:
    """Return each course's transitive prerequisites, excluding itself, with the minimum ``hops``."""
    paths = graphs.shortest_paths(build_prerequisite_graph(course_desc), TERM_KEY)
    return paths.selectExpr(*TERM_KEY, *_EDGE_COLUMNS, "hops")


def prerequisite_levels(course_desc: DataFrame) -> DataFrame:
    """Return the depth of each course's longest prerequisite chain, or null if it reaches a cycle."""
    depths = graphs.longest_path_depths(build_prerequisite_graph(course_desc), TERM_KEY)
    return depths.select(*TERM_KEY, "node.*", "depth", "on_cycle")
