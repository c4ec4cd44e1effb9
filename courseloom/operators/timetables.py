"""Operators that treat meetings as weekly intervals to find overlaps and measure time coverage.

A meeting has a ``day_mask`` and runs from ``starts`` to ``ends``, in seconds since midnight.
Encoding the days as a bitmask avoids shuffling one row per day.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    sequence,
    sort_array,
    split,
    struct,
)

from courseloom.functions.meetings import (
    time_to_hhmmss,
    days_to_mask,
    mask_to_days,
    hhmmss_to_seconds,
)
from courseloom.operators.columns import compute_once
from courseloom.operators.normalize import HAS_REGISTRATION
from courseloom.operators.skew import fan_out_join, split_hot_keys
from courseloom.workspace import materialize

INTERVAL_COLUMNS = ["starts", "ends", "day_mask"]
IS_MEETING = "day_mask > 0 AND 0 < starts AND starts < ends"
BUCKET_SECONDS = 3600
MEETINGS_PER_TASK = 5000

# Maps the report columns that identify a pair of sections to their source struct fields.
SECTION_PAIR_COLUMNS = {
    "crn_a": "a.crn",
    "sec_a": "a.sec",
    "crn_b": "b.crn",
    "sec_b": "b.sec",
}


def with_intervals(records: DataFrame) -> DataFrame:
    """Add ``starts``, ``ends`` and ``day_mask`` to all records, even those with no valid meeting."""
    parsed = compute_once(
        records,
        starts=time_to_hhmmss(col("start_time")),
        ends=time_to_hhmmss(col("end_time")),
        day_mask=days_to_mask(col("days")),
    )
    return parsed.withColumns(
        {name: hhmmss_to_seconds(col(name)) for name in ("starts", "ends")}
    )


def get_section_meetings(enrollment: DataFrame) -> DataFrame:
    """Return records of registered sections with valid days and a known start before the end."""
    return with_intervals(enrollment.filter(HAS_REGISTRATION)).filter(IS_MEETING)


def explode_day_mask(mask: Column) -> Column:
    """Explode a non-empty day mask into one day letter per set bit."""
    return explode(split(mask_to_days(mask), ""))


def collect_weekly_times() -> Column:
    """Aggregate meetings into a sorted array of distinct intervals for ``functions.intervals``.

    The array grows with the number of distinct times, not with the number of sections.
    """
    return sort_array(collect_set(struct(*INTERVAL_COLUMNS)))


def find_overlapping_pairs(
    meetings: DataFrame,
    keys: list[str],
    owner_columns: list[str],
    meetings_per_task: int = MEETINGS_PER_TASK,
) -> DataFrame:
    """Return each pair of distinct, overlapping meetings with the same key and different owners.

    Each pair appears once, with ``keys``, the shared days as ``day_mask``, and the meetings' other
    columns in structs ``a`` and ``b``, where ``a`` has the smaller owner. Back-to-back meetings do
    not overlap.

    Hot keys (more than ``meetings_per_task`` meetings) are split across tasks. Their meetings are
    deduplicated by owner and interval before the join, and only the overlapping intervals are
    expanded back to meetings.
    """
    regular_meetings, hot_meetings = split_hot_keys(
        materialize(meetings), keys, meetings_per_task
    )
    pairs = _bucketed_overlap_join(
        regular_meetings, keys, owner_columns, DataFrame.join
    )
    if hot_meetings is None:
        return pairs

    intervals = materialize(
        hot_meetings.select(*keys, *owner_columns, *INTERVAL_COLUMNS).distinct()
    )
    hot_pairs = _bucketed_overlap_join(intervals, keys, owner_columns, fan_out_join)
    meeting = _as_struct(hot_meetings, keys, owner_columns).alias("meeting")
    for side in ("a", "b"):
        keyed_meetings = hot_meetings.select(
            *keys, _as_struct(intervals, keys, owner_columns).alias(side), meeting
        )
        expanded = fan_out_join(keyed_meetings, hot_pairs, [*keys, side])
        hot_pairs = expanded.drop(side).withColumnRenamed("meeting", side)
    return pairs.unionByName(hot_pairs)


def _bucketed_overlap_join(
    meetings: DataFrame, keys: list[str], owner_columns: list[str], join_fn: Callable
) -> DataFrame:
    """Self-join meetings on hourly buckets to find overlapping pairs.

    Two intervals overlap if and only if one starts during the other, so each meeting is only
    compared with those that start in a bucket it spans.
    """
    meeting = _as_struct(meetings, keys, owner_columns)
    first_bucket, last_bucket = (
        expr(f"{seconds} div {BUCKET_SECONDS}") for seconds in ("starts", "(ends - 1)")
    )
    by_start_bucket = meetings.select(
        *keys, first_bucket.alias("bucket"), meeting.alias("late")
    )
    by_spanned_bucket = meetings.select(
        *keys,
        explode(sequence(first_bucket, last_bucket)).alias("bucket"),
        meeting.alias("early"),
    )
    pairs = (
        join_fn(by_start_bucket, by_spanned_bucket, [*keys, "bucket"])
        .withColumn("day_mask", expr("early.day_mask & late.day_mask"))
        .filter("day_mask > 0 AND late.starts < early.ends")
        .filter(
            "early.starts < late.starts OR early.starts = late.starts AND early < late"
        )
        .filter(" OR ".join(f"early.{name} != late.{name}" for name in owner_columns))
    )
    return pairs.selectExpr(
        *keys, "day_mask", "least(early, late) AS a", "greatest(early, late) AS b"
    )


def _as_struct(
    meetings: DataFrame, keys: list[str], owner_columns: list[str]
) -> Column:
    return struct(
        *owner_columns,
        *[name for name in meetings.columns if name not in [*keys, *owner_columns]],
    )
