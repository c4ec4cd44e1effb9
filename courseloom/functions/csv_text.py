"""Parsing for the enrollment CSV dialect: one record per line, comma-delimited, no quote escaping.

Spark's CSV parser requires one schema for all lines and guesses at malformed quotes. Here each
file has its own header and malformed quotes must be reported, so lines are split with a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    element_at,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    when,
)

from courseloom.functions.text import lower_ascii

# A quote with a non-comma character on both sides cannot delimit a field. Starting the match at
# the quote is about a third faster than trying every character that could precede one.
_STRAY_QUOTE_PATTERN = r"""(?x) "
    (?<= [^,]" )                  # after something other than a comma
    (?<! \G" )                    # that is not the right neighbour of the last stray quote
    ( [^,] )
"""
_FIELD_PATTERN = r"""(?x) \G
    (?: " (?= [^"]* ", ) )?+      # skip the opening quote of a cleanly quoted field
    (   (?<= " ) [^"]*            # the inside of that field
      | " [^"]* " [^,]*           # text goes on after the closing quote: kept with its quotes
      | " [^"]* \z                # the quote never closes
      | [^,]*                     # no quotes
    )
    (?: "?, | (?<! \G ) \z )
"""
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def repair_csv_quotes(line: Column) -> Column:
    """Remove stray quotes in a single left-to-right pass.

    Matches do not overlap and the pass is not repeated, so some stray quotes can remain:
    ``"Plan "B" Lab"`` becomes ``"Plan B" Lab"``.
    """
    return regexp_replace(line, _STRAY_QUOTE_PATTERN, "$1")


def split_csv_line(line: Column) -> Column:
    """Split a repaired line into untrimmed fields. Empty fields are returned as ''."""
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)


def has_unclosed_quote(fields: Column) -> Column:
    """Check whether the fields from ``split_csv_line`` end with an unclosed quote."""
    return element_at(fields, -1).rlike(r'\A"[^"]*+\z')


def normalize_header_names(fields: Column) -> Column:
    """Trim and lowercase header fields. Return an empty array if a quote is unclosed."""

    def to_lowercase(name: Column) -> Column:
        # Unicode case tables take seconds to load on each executor, and few headers need them.
        is_ascii = length(name) == octet_length(name)
        return when(is_ascii, lower_ascii(name)).otherwise(lower(name))

    names = transform(fields, lambda name: trim(to_lowercase(name)))
    return when(has_unclosed_quote(fields), array()).otherwise(names)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits, with optional sign and surrounding spaces, as a bigint; null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
