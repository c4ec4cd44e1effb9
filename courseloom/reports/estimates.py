"""Statistics across all sites, computed from fixed-size sketches that each task builds locally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from courseloom.functions.meetings import clean_days
from courseloom.operators.normalize import section_counts, with_clean_times

# Sketches hold 2**15 hashes: exact up to that cardinality, with a 0.55% standard error above it.
SKETCH_BITS = 15
PERCENTILE_ACCURACY = 10_000

_DISTINCT_COUNT_COLUMNS = {
    "courses": ["subject", "number"],
    "instructors": ["instructor"],
    "rooms": ["building", "room"],
}


def approx_catalog_counts(
    enrollment: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate distinct courses, instructors and rooms per ``term_id``, plus a grand total row.

    The grand total has a null ``term_id``. A theta sketch depends only on the set of input values,
    not on row order, duplicates or partitioning.
    """

    def build_hash_expr(columns: list[str]) -> str:
        all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
        return f"if({all_not_null}, xxhash64(site_id, {', '.join(columns)}), NULL)"

    term_sketches = enrollment.groupBy("term_id").agg(
        count("*").alias("n_rows"),
        *[
            theta_sketch_agg(expr(build_hash_expr(columns)), sketch_bits).alias(name)
            for name, columns in _DISTINCT_COUNT_COLUMNS.items()
        ],
    )
    total_sketches = term_sketches.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *[
            theta_union_agg(name, sketch_bits).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ],
    )
    sketches = term_sketches.unionByName(total_sketches, allowMissingColumns=True)
    return sketches.withColumns(
        {name: theta_sketch_estimate(name) for name in _DISTINCT_COUNT_COLUMNS}
    )


def approx_section_sizes(enrollment: DataFrame) -> DataFrame:
    """Return the section count and approximate p50, p90 and p99 section size per subject code."""
    by_subject = section_counts(enrollment).filter("students >= 0").groupBy("subject")
    return by_subject.agg(
        count("*").alias("n_sections"),
        percentile_approx("students", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias(
            "sizes"
        ),
    ).selectExpr(
        "subject", "n_sections", "sizes[0] AS p50", "sizes[1] AS p90", "sizes[2] AS p99"
    )


def frequent_meeting_patterns(
    enrollment: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Find standard time slots: day and time patterns in at least ``min_percent`` of all records.

    Counts are exact. Raw values are pre-aggregated before they are normalized.
    """
    pattern_columns = ["days", "start_time", "end_time"]
    raw_counts = enrollment.groupBy(*pattern_columns).count()
    cleaned = with_clean_times(raw_counts).withColumn("days", clean_days(col("days")))
    pattern_counts = cleaned.groupBy(*pattern_columns).agg(
        F.sum("count").alias("est_rows")
    )
    n_rows = enrollment.agg(count("*")).scalar()
    return pattern_counts.filter(col("est_rows") * 100 >= n_rows * min_percent)
