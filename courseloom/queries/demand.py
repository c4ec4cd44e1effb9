"""Queries on enrollment and seat demand: totals, trends, estimates and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from courseloom.models import forecasts
from courseloom.reports import demand, estimates, history
from courseloom.sources.tables import read_table


def seat_fill_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sections, seats, students and open seats by subject, term, site and overall."""
    return demand.seat_fill_rollup(read_table(spark, data_dir, "enrollment"))


def top_demand_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten courses in highest demand in each term."""
    return demand.top_demand_courses(read_table(spark, data_dir, "enrollment"))


def section_fill_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each section first filled and how long it stayed full."""
    return demand.section_fill_times(read_table(spark, data_dir, "seat_polls"))


def course_changes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each course's section and student counts with the same season a year earlier."""
    return history.course_changes_by_year(read_table(spark, data_dir, "enrollment"))


def approx_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of courses, instructors and rooms, per term and overall."""
    return estimates.approx_catalog_counts(read_table(spark, data_dir, "enrollment"))


def approx_section_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of class size per subject code."""
    return estimates.approx_section_sizes(read_table(spark, data_dir, "enrollment"))


def forecast_course_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each course's enrollment in the latest term from earlier terms."""
    return forecasts.forecast_course_enrollment(
        read_table(spark, data_dir, "enrollment")
    )


def predict_full_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each section in the latest term fills."""
    return forecasts.predict_full_sections(read_table(spark, data_dir, "enrollment"))
