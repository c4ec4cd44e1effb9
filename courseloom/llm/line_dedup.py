"""Corpus-wide deduplication of repeated sequences of lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from courseloom.llm.arrays import let
from courseloom.operators.pruning import sparse_lookup_join
from courseloom.operators.skew import lookup_join
from courseloom.workspace import materialize

WINDOW_LINES = 3
_DOCUMENT_KEY = ["doc_id", "text_hash"]
# Use two hashes, since a large corpus has enough windows for a single 64-bit hash to collide.
_WINDOW_KEY = ["window_hash", "window_check"]


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove from each ``text`` the lines covered by a duplicate window.

    Lines are split on LF and compared exactly. A window is ``window_lines`` consecutive lines,
    ignoring blank lines, which are dropped only between removed lines. A window's first occurrence,
    ordered by ``doc_id`` and then position, removes nothing; later occurrences are removed, even
    within the same document.

    All rows are returned, with ``n_removed_lines`` added or replaced; a text may become ''. Null
    texts and texts with too few lines are unchanged. Null ids sort first. Rows with the same id and
    text count as one document, and different texts with the same id are ordered by their hash.
    """
    keyed = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    windows = keyed.select(
        *_DOCUMENT_KEY, inline(_hash_line_windows(col("row.text"), window_lines))
    )
    covered_ranges = sort_array(collect_set(struct("first_line", "last_line"))).alias(
        "covered"
    )
    duplicates = (
        _find_duplicate_windows(materialize(windows))
        .groupBy(*_DOCUMENT_KEY)
        .agg(covered_ranges)
    )
    removal_ranges = materialize(
        duplicates.select(
            *_DOCUMENT_KEY, _merge_line_ranges(col("covered")).alias("cuts")
        )
    )

    joined = sparse_lookup_join(keyed, removal_ranges, _DOCUMENT_KEY)
    text = coalesce(_remove_line_ranges(col("row.text"), col("cuts")), "row.text")
    n_removed = aggregate(
        "cuts", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    row = col("row").withField("text", text)
    row = row.withField("n_removed_lines", coalesce(n_removed, lit(0)).cast("bigint"))
    return joined.select(row.alias("row")).select("row.*")


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return the hashes, ``first_line`` and ``last_line`` of each sliding window in a text."""

    def build_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, index: Column) -> Column:
            window = [lines[index + offset] for offset in range(window_lines)]
            hashes = [line["hash"] for line in window]
            return struct(
                xxhash64(*hashes).alias("window_hash"),
                xxhash64(lit(1), *hashes).alias("window_check"),
                first_line["number"].alias("first_line"),
                window[-1]["number"].alias("last_line"),
            )

        n_windows = greatest(size(lines) - window_lines + 1, lit(0))
        return transform(F.slice(lines, 1, n_windows), hash_window)

    def hash_nonblank_line(line: Column, line_number: Column) -> Column:
        hashed = struct(xxhash64(line).alias("hash"), line_number.alias("number"))
        return when(line.rlike(r"\S"), hashed)

    return let(
        array_compact(transform(split(text, "\n"), hash_nonblank_line)), build_windows
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window. Hot keys are aggregated map-side."""
    position = struct(*_DOCUMENT_KEY, "first_line")
    first_occurrences = windows.groupBy(*_WINDOW_KEY).agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    joined = lookup_join(
        windows, first_occurrences.filter("n > 1").drop("n"), _WINDOW_KEY
    )
    return joined.filter(position > col("first"))


def _merge_line_ranges(sorted_windows: Column) -> Column:
    """Merge sorted windows into disjoint, half-open line ranges ``[start, end)``."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(earlier["last_line"] + 1 < later["first_line"], lit(True))

    def merge(windows: Column) -> Column:
        start_windows = F.filter(
            windows, lambda window, i: has_gap(get(windows, i - 1), window)
        )
        end_windows = F.filter(
            windows, lambda window, i: has_gap(window, get(windows, i + 1))
        )
        return zip_with(
            start_windows["first_line"],
            end_windows["last_line"],
            lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
        )

    return let(sorted_windows, merge)


def _remove_line_ranges(text: Column, ranges: Column) -> Column:
    """Remove the given line ranges from the text. Return null if ``ranges`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = concat(array(lit(0)), ranges["end"])
        ends = concat(ranges["start"], array(size(lines)))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(segments), "\n")

    return when(ranges.isNotNull(), let(split(text, "\n"), join_remaining_lines))
