"""Seat demand metrics: section fill rates and fill times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, unix_micros, when

from courseloom.operators.normalize import section_counts
from courseloom.operators.polls import poll_sequence, usable_polls
from courseloom.schemas import COURSE_CODE_KEY, REGISTRATION_KEY, TERM_KEY

_FILL_RATE_EXPR = "if(seats > 0, students / seats, NULL) AS fill_rate"
_MICROS_PER_HOUR = 3_600_000_000


def seat_fill_rollup(enrollment: DataFrame) -> DataFrame:
    """Roll up sections, seats and students at each ``grain``: subject, term, site and all."""
    sections = section_counts(enrollment).fillna(0, subset=["seats", "students"])
    measures = {
        "n_sections": "count(*)",
        "seats": "sum(seats)",
        "students": "sum(students)",
        "open_seats": "sum(greatest(seats - students, 0))",
        "full_sections": "count_if(seats > 0 AND students >= seats)",
    }
    subject_totals = sections.groupBy(*TERM_KEY, "subject").agg(
        *[expr(measure).alias(name) for name, measure in measures.items()]
    )
    totals = subject_totals.rollup(*TERM_KEY, "subject").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    grain_expr = """CASE
        WHEN subject IS NOT NULL THEN 'subject'
        WHEN term_id IS NOT NULL THEN 'term'
        WHEN site_id IS NOT NULL THEN 'site'
        ELSE 'all' END AS grain"""
    return totals.selectExpr(grain_expr, "*", _FILL_RATE_EXPR)


def top_demand_courses(enrollment: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each term's ``top_n`` courses by fill rate, excluding sections without seats."""
    sections = section_counts(enrollment).filter("seats > 0")
    courses = sections.groupBy(*COURSE_CODE_KEY).agg(
        F.sum("seats").alias("seats"), expr("sum(coalesce(students, 0)) AS students")
    )
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    rank_window = Window.partitionBy(*TERM_KEY).orderBy(
        desc("fill_rate"), desc("students"), "subject", "number"
    )
    ranked = courses.selectExpr("*", _FILL_RATE_EXPR).withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter(col("place") <= top_n).select(
        *TERM_KEY, "place", "subject", "number", "seats", "students", "fill_rate"
    )


def section_fill_times(seat_polls: DataFrame) -> DataFrame:
    """Compute when each polled section first filled and how many hours it was full.

    A section that is full at one poll is treated as full until the next poll.
    """
    elapsed_micros = unix_micros("polled_at") - unix_micros("previous.polled_at")
    full_micros = when(col("previous.is_full"), elapsed_micros).otherwise(0)
    return (
        poll_sequence(usable_polls(seat_polls))
        .groupBy(*REGISTRATION_KEY)
        .agg(
            count("*").alias("n_polls"),
            F.max("current_enrollment").alias("peak_students"),
            F.min(when(col("is_full"), col("polled_at"))).alias("first_full_at"),
            (F.sum(full_micros) / _MICROS_PER_HOUR).alias("hours_full"),
        )
    )
