"""Cleaning and parsing of catalog text: headings, descriptions, labels, codes and words."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
)

# Headings generated by the registration software: the prefix of an enrollment page's heading, and
# a course heading such as "MTH 1215 - Calculus". The whitespace classes are explicit because
# Java's \s, . and $ each match different characters from those a heading allows.
ENROLLMENT_HEADING = "Current Enrollment Counts"
COURSE_HEADING_PATTERN = (
    r"\A([A-Z]{2,4})[ \t\n\f\r]+([0-9]{4})[ \t\n\f\r]*-[ \t\n\f\r]*([^\n]+)\z"
)

# A course code as it appears in free text, such as "MTH 1215".
COURSE_CODE_PATTERN = "[A-Z]{2,4} [0-9]{4}"

LETTERS_AND_DIGITS = r"\p{L}\p{Nd}"


def trim_white_space(text: Column) -> Column:
    """Strip all Unicode whitespace, including no-break spaces, from both ends."""
    return regexp_extract(text, r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?", 0)


def clean_description(text: Column) -> Column:
    """Trim a description and replace each newline with a space. Repeated spaces are preserved."""
    return replace(trim_white_space(text), lit("\n"), lit(" "))


def clean_term_label(heading: Column) -> Column:
    """Extract the term label from an enrollment page's heading, removing only the leading prefix."""
    return trim_white_space(regexp_replace(heading, rf"\A{ENROLLMENT_HEADING} ", ""))


def parse_course_heading(text: Column) -> Column:
    """Split a heading into ``valid, subject, number, title``; the parts are null if invalid."""
    is_valid = text.rlike(COURSE_HEADING_PATTERN)
    parts = [
        when(is_valid, regexp_extract(text, COURSE_HEADING_PATTERN, group)).alias(name)
        for group, name in enumerate(["subject", "number", "title"], start=1)
    ]
    return struct(is_valid.alias("valid"), *parts)


def is_named_instructor(name: Column) -> Column:
    """Check that ``name`` is an actual name rather than a blank or "Staff" placeholder."""
    return ~name.rlike(r"(?i)\A *+(?:staff)? *\z")


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_words(text: Column, char_class: str = LETTERS_AND_DIGITS) -> Column:
    """Tokenize text into maximal runs of the regex class ``char_class``, preserving case."""
    return regexp_extract_all(text, lit(f"[{char_class}]+"), 0)


def extract_distinct_words(text: Column, char_class: str) -> Column:
    """Return the distinct lowercased tokens from ``extract_words``.

    The text is tokenized first because lowercasing can turn a letter into a non-letter.
    """
    lowercased = lower(array_join(extract_words(text, char_class), " "))
    return array_remove(array_distinct(split(lowercased, " ")), "")


def prerequisite_codes(description: Column) -> Column:
    """Extract the course codes that follow the first mention of prerequisites in a description."""
    return _extract_course_codes(
        regexp_extract(description, "(?is)prerequisite(.*)", 1)
    )


def also_offered_codes(description: Column) -> Column:
    """Extract the course codes between each "Also offered as" and the end of its sentence."""
    sentences = regexp_extract_all(description, lit("(?i)also offered as([^.]*)"), 1)
    return _extract_course_codes(array_join(sentences, "."))


def split_course_code(code: Column) -> Column:
    """Split a code such as "MTH 1215" into ``subject`` and ``number``."""
    subject, number = (substring_index(code, " ", part) for part in (1, -1))
    return struct(subject.alias("subject"), number.alias("number"))


def remove_course_codes(text: Column) -> Column:
    """Replace course codes with a space so that they do not leak the subject label to a model."""
    return regexp_replace(text, COURSE_CODE_PATTERN, " ")


def _extract_course_codes(text: Column) -> Column:
    return regexp_extract_all(
        text, lit(f"(?<![A-Za-z0-9]){COURSE_CODE_PATTERN}(?![A-Za-z0-9])"), 0
    )
