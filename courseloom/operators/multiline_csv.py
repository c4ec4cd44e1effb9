"""Parsing of enrollment CSV files in which a quoted field may span multiple lines.

Whether a line starts inside a quote depends on all preceding lines. However, each line's state
transition depends only on that line, and transitions compose. Stripes (ranges of lines) are thus
evaluated in parallel for both initial states, and only one small summary row per stripe is sorted
to determine which state applies.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from courseloom.functions.csv_text import (
    has_unclosed_quote,
    repair_csv_quotes,
    split_csv_line,
)
from courseloom.operators.columns import compute_once
from courseloom.operators.enrollment_csv import (
    LINES_PER_STRIPE,
    RECORD_COLUMNS,
    extract_file_headers,
    required_header_indices,
    cast_record_columns,
)
from courseloom.operators.skew import repartition_for_compute, lookup_join
from courseloom.workspace import materialize

_STRIPE_KEY = ["file_id", "stripe"]
_RECORD_KEY = ["file_id", "record_no"]


def bind_multiline_records(lines: DataFrame) -> DataFrame:
    """Parse lines like ``bind_enrollment_columns``, but return one row per record.

    Each row has the record's first ``line_no`` and its ``n_lines``. Lines are repaired individually
    and joined with LF. The reason 'unclosed_quote' means that the file ends inside the record.
    A header is always a single line.
    """
    headers = extract_file_headers(lines).select(
        "file_id",
        "header_no",
        size("names").alias("width"),
        required_header_indices().alias("header"),
    )
    headers = materialize(headers.withColumn("complete", ~array_contains("header", -1)))
    valid_headers = headers.filter("complete")
    valid_file_lines = lookup_join(
        lines, valid_headers.select("file_id", "header_no"), ["file_id"]
    )
    records = _assemble_records(
        _with_record_numbers(valid_file_lines.filter("line_no > header_no"))
    )

    with_header = lookup_join(records, valid_headers, ["file_id"])
    with_fields = compute_once(with_header, fields=split_csv_line(col("text")))
    reject_reason = when(isnull("text"), "unclosed_quote").when(
        expr("size(fields) != width"), "field_count"
    )
    typed_records = cast_record_columns(
        with_fields.withColumn("damage", reject_reason)
    ).selectExpr(
        "file_id",
        "record_no AS line_no",
        "n_lines",
        "false AS is_header",
        "damage AS reason",
        *RECORD_COLUMNS,
    )
    header_rows = headers.selectExpr(
        "file_id",
        "header_no AS line_no",
        "1L AS n_lines",
        "true AS is_header",
        "if(complete, NULL, 'bad_header') AS reason",
    )
    return typed_records.unionByName(header_rows, allowMissingColumns=True)


def _with_record_numbers(data_lines: DataFrame) -> DataFrame:
    """Return each repaired ``text`` with its record's first line number and ``ends_record``."""
    striped = data_lines.withColumn("stripe", expr(f"line_no div {LINES_PER_STRIPE}"))
    repaired = compute_once(
        repartition_for_compute(striped, *_STRIPE_KEY),
        text=repair_csv_quotes(col("line")),
    )
    text_by_state = [col("text"), concat(lit('"'), "text")]
    ends_in_quote = [has_unclosed_quote(split_csv_line(text)) for text in text_by_state]
    transition = array(*[flag.cast("int") for flag in ends_in_quote])
    stripe_window = Window.partitionBy(*_STRIPE_KEY).orderBy("line_no")
    lines = repaired.select(*_STRIPE_KEY, "line_no", "text", transition.alias("effect"))
    lines = _with_quote_states(lines, stripe_window)
    record_starts = [
        F.max(when(col("before")[state] == 0, col("line_no"))) for state in (0, 1)
    ]
    lines = materialize(
        lines.withColumn(
            "starts", array(*[start.over(stripe_window) for start in record_starts])
        )
    )

    file_window = Window.partitionBy("file_id").orderBy("stripe")
    stripes = lines.groupBy(*_STRIPE_KEY).agg(
        max_by("after", "line_no").alias("effect"),
        max_by("starts", "line_no").alias("starts"),
    )
    preceding_stripes = file_window.rowsBetween(Window.unboundedPreceding, -1)
    initial_states = _with_quote_states(stripes, file_window).select(
        *_STRIPE_KEY,
        expr("before[0] AS entry"),
        expr("max(starts[before[0]])").over(preceding_stripes).alias("open_since"),
    )
    return lines.join(initial_states, _STRIPE_KEY).selectExpr(
        "file_id",
        "line_no",
        "text",
        "coalesce(starts[entry], open_since) AS record_no",
        "after[entry] = 0 AS ends_record",
    )


def _with_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the quote states ``before`` and ``after`` each row, for each initial state of its window.

    State 1 means inside a quote. A row's ``effect`` maps each input state to an output state: it
    preserves, toggles or sets the state. A state can therefore be derived from the last row that
    set it and the number of toggles since.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    n_swaps = expr("count_if(effect[0] > effect[1])").over(preceding_rows)
    last_set = expr("last(if(effect[0] = effect[1], effect[0] + n_swaps, NULL), true)")
    before_expr = "transform(array(0, 1), start -> int((coalesce(last_set, start) + n_swaps) % 2))"
    return (
        df.withColumn("n_swaps", n_swaps)
        .withColumn("last_set", last_set.over(preceding_rows))
        .withColumn("before", expr(before_expr))
        .withColumn("after", expr("transform(before, state -> effect[state])"))
        .drop("effect", "n_swaps", "last_set")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return each record's ``n_lines`` and ``text``. Unclosed ones are counted, not collected."""
    is_single_line = expr("line_no = record_no AND ends_record")
    single_line_records = lines.filter(is_single_line & (col("text") != "")).withColumn(
        "n_lines", lit(1)
    )
    fragments = lines.filter(~is_single_line)
    spans = fragments.groupBy(*_RECORD_KEY).agg(
        count("*").alias("n_lines"), bool_or("ends_record").alias("is_closed")
    )
    closed_groups = lookup_join(
        fragments, spans.filter("is_closed"), _RECORD_KEY
    ).groupBy(*_RECORD_KEY, "n_lines")
    multiline_records = closed_groups.agg(_concat_in_line_order("text").alias("text"))
    unclosed_records = spans.filter("NOT is_closed").drop("is_closed")
    complete_records = multiline_records.unionByName(
        single_line_records.select(*multiline_records.columns)
    )
    return complete_records.unionByName(unclosed_records, allowMissingColumns=True)


def _concat_in_line_order(column: str) -> Column:
    return array_join(sort_array(collect_list(struct("line_no", column)))[column], "\n")
