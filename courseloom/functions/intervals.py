"""Interval operations on weekly meeting times: arrays of ``starts, ends, day_mask`` structs.

Arrays must be sorted by ``starts``. Times are seconds since midnight, and a day is its index in
``meetings.DAY_LETTERS``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    getbit,
    greatest,
    least,
    lit,
    struct,
    when,
)

from courseloom.functions.meetings import DAY_LETTERS

SECONDS_PER_DAY = 24 * 3600


def covered_seconds(
    intervals: Column,
    days: str = DAY_LETTERS,
    window_start: int = 0,
    window_end: int = SECONDS_PER_DAY,
) -> Column:
    """Sum the seconds within the daily window on ``days`` that at least one meeting covers."""

    def add_interval(acc: Column, interval: Column) -> Column:
        end = greatest(acc["until"], least(interval["ends"], lit(window_end)))
        start = least(greatest(interval["starts"], acc["until"]), end)
        return struct(end.alias("until"), (acc["total"] + end - start).alias("total"))

    def add_day(total: Column, day: Column) -> Column:
        initial = struct(
            _seconds_literal(window_start).alias("until"), total.alias("total")
        )
        return aggregate(_filter_by_day(intervals, day), initial, add_interval)["total"]

    return aggregate(
        lit([DAY_LETTERS.index(day) for day in days]), _seconds_literal(0), add_day
    )


def find_free_intervals(
    intervals: Column, day: Column, window_start: int, window_end: int, shortest: int
) -> Column:
    """Return ``starts, ends`` for each gap of at least ``shortest`` seconds in the day's window."""

    def append_gap(acc: Column, gap_end: Column) -> Column:
        gap = struct(acc["until"].alias("starts"), gap_end.alias("ends"))
        is_long_enough = gap_end - acc["until"] >= max(shortest, 1)
        return when(is_long_enough, array_append(acc["gaps"], gap)).otherwise(
            acc["gaps"]
        )

    def add_interval(acc: Column, interval: Column) -> Column:
        gaps = append_gap(acc, least(interval["starts"], lit(window_end)))
        busy_until = greatest(acc["until"], interval["ends"])
        return struct(busy_until.alias("until"), gaps.alias("gaps"))

    empty_gaps = array().cast("array<struct<starts:bigint,ends:bigint>>")
    initial = struct(
        _seconds_literal(window_start).alias("until"), empty_gaps.alias("gaps")
    )
    return aggregate(
        _filter_by_day(intervals, day),
        initial,
        add_interval,
        lambda acc: append_gap(acc, _seconds_literal(window_end)),
    )


def _filter_by_day(intervals: Column, day: Column) -> Column:
    return F.filter(intervals, lambda interval: getbit(interval["day_mask"], day) == 1)


def _seconds_literal(value: int) -> Column:
    return lit(value).cast("bigint")
