"""Course mentions in descriptions, as edges between structs of ``subject`` and ``number``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, struct

from courseloom.functions.text import split_course_code
from courseloom.operators.normalize import HAS_CODE
from courseloom.operators.skew import lookup_join
from courseloom.schemas import TERM_KEY


def build_mention_graph(
    course_desc: DataFrame, extract_codes: Callable[[Column], Column]
) -> DataFrame:
    """Return distinct per-term edges from course ``src`` to each ``dst`` in its descriptions."""
    code = explode(extract_codes(col("description")))
    mentions = course_desc.filter(HAS_CODE).withColumn("code", code)
    source = struct("subject", "number")
    target = split_course_code(col("code"))
    return mentions.select(
        *TERM_KEY, source.alias("src"), target.alias("dst")
    ).distinct()


def with_listed_flag(edges: DataFrame, course_desc: DataFrame) -> DataFrame:
    """Add a ``listed`` flag that is true if ``dst`` has a description in the same term."""
    listed_courses = course_desc.selectExpr(
        *TERM_KEY, "struct(subject, number) AS dst", "true AS listed"
    )
    return lookup_join(
        edges, listed_courses.distinct(), [*TERM_KEY, "dst"], "left"
    ).fillna({"listed": False})
