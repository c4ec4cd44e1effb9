"""Weekly room and campus utilization reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    posexplode,
)

from courseloom.functions.intervals import covered_seconds, find_free_intervals
from courseloom.functions.meetings import DAY_LETTERS, format_clock_time
from courseloom.operators.normalize import HAS_REGISTRATION
from courseloom.operators.timetables import (
    INTERVAL_COLUMNS,
    IS_MEETING,
    SECTION_PAIR_COLUMNS,
    explode_day_mask,
    find_overlapping_pairs,
    get_section_meetings,
    collect_weekly_times,
    with_intervals,
)
from courseloom.schemas import REGISTRATION_KEY, ROOM_KEY, TERM_KEY

# The teaching week (Monday to Friday, 08:00 to 18:00) and the minimum class duration.
TEACHING_DAYS = "MTWRF"
DAY_START_SECONDS = 8 * 3600
DAY_END_SECONDS = 18 * 3600
MIN_CLASS_SECONDS = 50 * 60


def room_conflicts(enrollment: DataFrame) -> DataFrame:
    """Find section pairs that overlap in the same room, with their longest overlap per day.

    ``same_class`` flags pairs with identical times and instructor, as in cross-listed courses.
    """
    bookings = _get_room_meetings(enrollment).select(
        *ROOM_KEY, "crn", "sec", *INTERVAL_COLUMNS, "instructor"
    )
    overlaps = find_overlapping_pairs(
        bookings.distinct(), ROOM_KEY, ["crn", "sec"]
    ).selectExpr(
        *ROOM_KEY,
        "day_mask",
        *[f"{source} AS {name}" for name, source in SECTION_PAIR_COLUMNS.items()],
        "least(a.ends, b.ends) - greatest(a.starts, b.starts) AS seconds",
        "(a.starts = b.starts AND a.ends = b.ends AND a.instructor = b.instructor) IS TRUE AS same",
    )
    daily_overlaps = overlaps.withColumn("day", explode_day_mask(col("day_mask")))
    return daily_overlaps.groupBy(*ROOM_KEY, "day", *SECTION_PAIR_COLUMNS).agg(
        F.max("seconds").alias("overlap_seconds"), bool_or("same").alias("same_class")
    )


def room_utilization(enrollment: DataFrame) -> DataFrame:
    """Compute each room's section count, weekly occupied seconds and teaching week utilization."""
    meetings = _get_room_meetings(enrollment)
    section_counts = meetings.groupBy(*ROOM_KEY).agg(
        count_distinct("crn", "sec").alias("n_sections")
    )
    daytime_seconds = covered_seconds(
        col("times"), TEACHING_DAYS, DAY_START_SECONDS, DAY_END_SECONDS
    )
    utilization = _collect_room_times(meetings).select(
        *ROOM_KEY,
        covered_seconds(col("times")).alias("busy_seconds"),
        (
            daytime_seconds
            / (len(TEACHING_DAYS) * (DAY_END_SECONDS - DAY_START_SECONDS))
        ).alias("daytime_share"),
    )
    return section_counts.join(utilization, ROOM_KEY)


def free_room_slots(
    enrollment: DataFrame, min_seconds: int = MIN_CLASS_SECONDS
) -> DataFrame:
    """Find each room's free intervals of at least ``min_seconds`` within the teaching week."""
    weekdays = posexplode(lit(list(TEACHING_DAYS))).alias("day_index", "day")
    room_days = _collect_room_times(_get_room_meetings(enrollment)).select(
        "*", weekdays
    )
    free_intervals = find_free_intervals(
        col("times"), col("day_index"), DAY_START_SECONDS, DAY_END_SECONDS, min_seconds
    )
    return room_days.select(*ROOM_KEY, "day", inline(free_intervals)).select(
        *ROOM_KEY,
        "day",
        format_clock_time(col("starts")).alias("free_from"),
        format_clock_time(col("ends")).alias("free_until"),
        expr("ends - starts AS free_seconds"),
    )


def campus_hourly_load(enrollment: DataFrame) -> DataFrame:
    """Count sections and students in session per term, day and hour, and flag each term's peak."""
    # Bit h is set if the meeting overlaps hour h, so one aggregation yields a section's weekly hours.
    hour_mask_expr = (
        "shiftleft(2, int((ends - 1) div 3600)) - shiftleft(1, int(starts div 3600))"
    )
    records = with_intervals(enrollment.filter(HAS_REGISTRATION))
    with_hour_mask = records.withColumn(
        "hours", expr(f"if({IS_MEETING}, {hour_mask_expr}, 0)")
    )
    daily_mask_exprs = [
        f"bit_or(hours * getbit(day_mask, {bit})) AS {day}"
        for bit, day in enumerate(DAY_LETTERS)
    ]
    sections = with_hour_mask.groupBy(*REGISTRATION_KEY).agg(
        expr("coalesce(max(current_enrollment), 0) AS students"),
        *map(expr, daily_mask_exprs),
    )
    section_days = sections.unpivot(
        [*TERM_KEY, "students"], list(DAY_LETTERS), "day", "hours"
    ).filter("hours != 0")
    totals_by_mask = section_days.groupBy(*TERM_KEY, "day", "hours").agg(
        count("*").alias("n_sections"), F.sum("students").alias("students")
    )
    in_session = totals_by_mask.selectExpr(
        "*", "explode(sequence(0, 23)) AS hour"
    ).filter("getbit(hours, hour) = 1")
    hourly_load = in_session.groupBy(*TERM_KEY, "day", "hour").agg(
        F.sum("n_sections").alias("n_sections"), F.sum("students").alias("students")
    )
    peak_students = F.max("students").over(Window.partitionBy(*TERM_KEY))
    return hourly_load.withColumn("is_peak", col("students") == peak_students)


def _get_room_meetings(enrollment: DataFrame) -> DataFrame:
    return get_section_meetings(
        enrollment.filter("building IS NOT NULL AND room IS NOT NULL")
    )


def _collect_room_times(meetings: DataFrame) -> DataFrame:
    return meetings.groupBy(*ROOM_KEY).agg(collect_weekly_times().alias("times"))
