"""Parsing and formatting of the meeting times and days entered by registrars."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    explode,
    floor,
    lit,
    lpad,
    octet_length,
    replace,
    split,
    trim,
    when,
)

# Catalog placeholders for a meeting with no valid time and for one with no days.
UNKNOWN_TIME = "00:00:00"
UNKNOWN_DAY = "X"

# Day letters from Monday to Sunday. Bit i of a day mask corresponds to DAY_LETTERS[i].
DAY_LETTERS = "MTWRFSU"

_CLOCK_TIME_PATTERN = r"\A *(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])? *\z"


def is_meeting_time(text: Column) -> Column:
    """Check whether ``text`` is a 24-hour ``H:mm`` or ``H:mm:ss`` time. False for null."""
    return text.isNotNull() & text.rlike(_CLOCK_TIME_PATTERN)


def parse_meeting_time(text: Column) -> Column:
    """Normalize a time to ``HH:mm:ss``. Unparseable values, such as "TBA", become midnight."""
    trimmed = trim(text)
    with_seconds = when(_has_seconds(trimmed), trimmed).otherwise(
        concat(trimmed, lit(":00"))
    )
    return when(text.rlike(_CLOCK_TIME_PATTERN), lpad(with_seconds, 8, "0")).otherwise(
        UNKNOWN_TIME
    )


def time_to_hhmmss(text: Column) -> Column:
    """Parse a time like ``parse_meeting_time``, but to an HHmmss integer: "8:30" gives 83000."""
    trimmed = trim(text)
    digits = replace(trimmed, lit(":")).cast("int")
    scale = when(_has_seconds(trimmed), 1).otherwise(100)
    return when(text.rlike(_CLOCK_TIME_PATTERN), digits * scale).otherwise(0)


def hhmmss_to_seconds(hhmmss: Column) -> Column:
    """Convert an HHmmss integer to seconds since midnight."""
    hours = floor(hhmmss / 10_000)
    minutes = floor(hhmmss / 100) % 100
    return hours * 3600 + minutes * 60 + hhmmss % 100


def format_clock_time(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    parts = floor(seconds / 3600), floor(seconds % 3600 / 60), seconds % 60
    return concat_ws(":", *[lpad(part.cast("string"), 2, "0") for part in parts])


def clean_days(days: Column) -> Column:
    """Remove spaces from day letters. They are not validated, so "TBA" counts as three days."""
    letters = replace(days, lit(" "))
    return when(letters != "", letters).otherwise(UNKNOWN_DAY)


def explode_days(days: Column) -> Column:
    """Explode the cleaned days into one row per character."""
    return explode(split(clean_days(days), ""))


def days_to_mask(days: Column) -> Column:
    """Encode the valid day letters in ``days`` as a bitmask, ignoring other characters."""
    return sum(
        days.contains(day).cast("int") * (1 << bit)
        for bit, day in enumerate(DAY_LETTERS)
    )


def mask_to_days(mask: Column) -> Column:
    """Decode a day bitmask into day letters, ordered from Monday to Sunday."""
    days = [
        when(mask.bitwiseAND(1 << bit) != 0, day) for bit, day in enumerate(DAY_LETTERS)
    ]
    return concat_ws("", *days)


def _has_seconds(time_text: Column) -> Column:
    return octet_length(time_text) > len("HH:mm")
