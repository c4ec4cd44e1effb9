"""Column expressions for working through a text inside its row, in time linear in its length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    decode,
    encode,
    get,
    lit,
    log2,
    sequence,
    size,
    substring,
    transform,
)

_UTF32_BOM = "\ufeff".encode("utf-32-be")


def null_to_empty(text: Column | str) -> Column:
    """The text, or '' for null."""
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, computing ``value`` once.

    An expression that a lambda mentions is otherwise computed again for each array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def cumulative_sum(numbers: Column) -> Column:
    """For each element of an array of longs, the sum of it and all before it."""

    def add_earlier(sums: Column, step: Column) -> Column:
        reach = F.pow(2, step).cast("int")
        return transform(
            sums, lambda own, at: coalesce(own + get(sums, at - reach), own)
        )

    def doubled(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, add_earlier)

    return let(numbers.cast("array<bigint>"), doubled)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """The text under each ``start, end`` of an array: code points from 0, the end exclusive.

    ``substring`` would count from the beginning each time, so the cuts are made in UTF-32.
    """

    def cut(wide: Column, span: Column) -> Column:
        piece = substring(
            wide, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # The decoder drops one leading byte order mark, which must not be the text's own.
        return decode(concat(lit(_UTF32_BOM), piece), "UTF-32")

    return let(
        encode(text, "UTF-32"), lambda wide: transform(spans, lambda it: cut(wide, it))
    )
