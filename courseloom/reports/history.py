"""Course history across terms.

Term ids sort chronologically. Every window partition here has at most one row per term, so its
size is bounded by the number of terms.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
)

from courseloom.operators.columns import filter_not_null
from courseloom.operators.normalize import HAS_CODE, section_counts
from courseloom.operators.skew import lookup_join
from courseloom.schemas import COURSE_CODE_KEY, SEASON_CODES, SITE_COURSE_KEY, TERM_KEY


def build_term_calendar(df: DataFrame) -> DataFrame:
    """Return each term with its per-site ordinal ``term_no`` and term count ``site_terms``."""
    site_window = Window.partitionBy("site_id")
    return (
        df.select(*TERM_KEY)
        .distinct()
        .select(
            *TERM_KEY,
            row_number()
            .over(site_window.orderBy("term_id"))
            .cast("bigint")
            .alias("term_no"),
            count("*").over(site_window).alias("site_terms"),
        )
    )


def description_history(course_desc: DataFrame) -> DataFrame:
    """Return each version of a course's description with its effective term range.

    The longest description is used for each term. A term in which the course is absent does not
    close a version, and reverting to an earlier description starts a new version.
    """
    longest_description = expr(
        "min(struct(-length(description), description)).description AS description"
    )
    descriptions = (
        course_desc.filter(HAS_CODE).groupBy(*COURSE_CODE_KEY).agg(longest_description)
    )
    course_window = Window.partitionBy(*SITE_COURSE_KEY).orderBy("term_id")
    is_changed = ~col("description").eqNullSafe(lag("description").over(course_window))
    flagged = descriptions.withColumns(
        {"reworded": is_changed, "next_term": lead("term_id").over(course_window)}
    )
    versioned = flagged.withColumn(
        "version", count_if("reworded").over(course_window).cast("int")
    )
    return versioned.groupBy(*SITE_COURSE_KEY, "version", "description").agg(
        F.min("term_id").alias("first_term"),
        F.max("term_id").alias("last_term"),
        count("*").alias("n_terms"),
        max_by("next_term", "term_id").alias("replaced_in"),
    )


def course_changes_by_year(enrollment: DataFrame) -> DataFrame:
    """Compare each course's section and student counts with the same season a year earlier.

    A term is compared only if its site has sections in both years.
    """
    valid_records = filter_not_null(
        enrollment, "subject", "number", "crn", "sec"
    ).filter(col("term_id").rlike(r"\A[0-9]{6}\z"))
    next_year_term_expr = "format_string('%06d', try_cast(term_id AS int) + 100)"
    periods_expr = f"""inline(array(
        named_struct('term_id', term_id, 'is_prior', false),
        named_struct('term_id', {next_year_term_expr}, 'is_prior', true)))"""
    terms = (
        valid_records.select(*TERM_KEY).distinct().selectExpr("site_id", periods_expr)
    )
    comparable_terms = terms.groupBy(*TERM_KEY).count().filter("count = 2")

    totals = (
        section_counts(valid_records)
        .groupBy(*COURSE_CODE_KEY)
        .agg(count("*").alias("sections"), expr("sum(coalesce(students, 0)) AS total"))
    )
    period_totals = totals.selectExpr(
        *SITE_COURSE_KEY, "sections", "total", periods_expr
    )
    year_over_year = period_totals.groupBy(*COURSE_CODE_KEY).agg(
        expr("sum(if(is_prior, 0, sections)) AS n_sections"),
        expr("sum(if(is_prior, 0, total)) AS students"),
        expr("sum(if(is_prior, sections, 0)) AS prior_sections"),
        expr("sum(if(is_prior, total, 0)) AS prior_students"),
    )
    return lookup_join(
        year_over_year, comparable_terms, TERM_KEY, "left_semi"
    ).selectExpr(
        *COURSE_CODE_KEY,
        """CASE WHEN prior_sections = 0 THEN 'new' WHEN n_sections = 0 THEN 'dropped'
            ELSE 'continued' END AS status""",
        *["n_sections", "students", "prior_sections", "prior_students"],
        "if(prior_students > 0, (students - prior_students) / prior_students, NULL) AS growth",
    )


def course_offering_patterns(enrollment: DataFrame) -> DataFrame:
    """Summarize each course's offerings by season, longest gap and terms since last offered."""
    offerings = (
        filter_not_null(enrollment, "subject", "number")
        .select(*COURSE_CODE_KEY)
        .distinct()
    )
    with_term_no = lookup_join(offerings, build_term_calendar(enrollment), TERM_KEY)
    previous_term_no = lag("term_no").over(
        Window.partitionBy(*SITE_COURSE_KEY).orderBy("term_no")
    )
    with_gaps = with_term_no.withColumn(
        "gap", coalesce(col("term_no") - previous_term_no - 1, lit(0))
    )
    season_counts = [
        count_if(col("term_id").endswith(code)).alias(f"n_{season}")
        for season, code in SEASON_CODES.items()
    ]
    return with_gaps.groupBy(*SITE_COURSE_KEY).agg(
        F.min("term_id").alias("first_term"),
        F.max("term_id").alias("last_term"),
        count("*").alias("n_terms"),
        *season_counts,
        F.max("gap").alias("longest_gap"),
        F.min(col("site_terms") - col("term_no")).alias("terms_since"),
    )
