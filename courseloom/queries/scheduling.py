"""Queries on weekly room, instructor and student schedules."""

from pyspark.sql import DataFrame, SparkSession

from courseloom.reports import clashes, estimates, instructors, rooms
from courseloom.sources.tables import read_table


def room_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sections booked into the same room at overlapping times."""
    return rooms.room_conflicts(read_table(spark, data_dir, "enrollment"))


def room_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's utilization over the teaching week."""
    return rooms.room_utilization(read_table(spark, data_dir, "enrollment"))


def free_room_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekday intervals in which a room is free long enough for a class."""
    return rooms.free_room_slots(read_table(spark, data_dir, "enrollment"))


def campus_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sections and students in class for each hour of the week."""
    return rooms.campus_hourly_load(read_table(spark, data_dir, "enrollment"))


def instructor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instructors who are scheduled in two rooms at once."""
    return instructors.instructor_conflicts(read_table(spark, data_dir, "enrollment"))


def instructor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each instructor's courses, sections, students and weekly teaching time."""
    return instructors.instructor_load(read_table(spark, data_dir, "enrollment"))


def course_time_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of courses in the same subject whose sections overlap in time."""
    return clashes.course_time_clashes(read_table(spark, data_dir, "enrollment"))


def conflict_free_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflict-free schedules for each term's top three courses by section count."""
    return clashes.conflict_free_schedules(read_table(spark, data_dir, "enrollment"))


def frequent_meeting_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find day and time patterns that occur in at least one percent of all records."""
    return estimates.frequent_meeting_patterns(
        read_table(spark, data_dir, "enrollment")
    )
