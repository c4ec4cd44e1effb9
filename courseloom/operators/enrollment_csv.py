"""Parse raw CSV lines into typed enrollment records, using each file's own header.

Lines are rows of ``file_id, line_no, line``. A file's header is its lowest-numbered line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    size,
    transform,
    when,
)

from courseloom.functions.csv_text import (
    has_unclosed_quote,
    normalize_header_names,
    parse_integer,
    repair_csv_quotes,
    split_csv_line,
)
from courseloom.operators.columns import compute_once
from courseloom.operators.pruning import prefilter_by_key
from courseloom.operators.skew import repartition_for_compute, lookup_join

# Maps the registration software's header names (lowercased) to output column names.
HEADER_TO_COLUMN = {
    "subj": "subject",
    "#": "number",
    "title": "title",
    "comp numb": "crn",
    "sec": "sec",
    "max enrollment": "max_enrollment",
    "current enrollment": "current_enrollment",
    "bldg": "building",
    "room": "room",
    "instructor": "instructor",
    "start time": "start_time",
    "end time": "end_time",
    "days": "days",
}
REQUIRED_HEADERS = list(HEADER_TO_COLUMN)
RECORD_COLUMNS = list(HEADER_TO_COLUMN.values())
INTEGER_COLUMNS = ["crn", "max_enrollment", "current_enrollment"]

# Files are partitioned into stripes of consecutive line numbers, so a large file is parsed in
# parallel while a small one stays in a single task.
LINES_PER_STRIPE = 1024
STRIPES_PER_FILE = 65536


def extract_file_headers(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each non-empty file's ``header_no`` and header ``names``, plus any ``extra_aggs``."""
    first_lines = lines.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"),
        min_by("line", "line_no").alias("line"),
        *extra_aggs,
    )
    headers = compute_once(
        _with_fields(first_lines), names=normalize_header_names(col("fields"))
    )
    return headers.drop("line", "fields")


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into ``fields`` as name-value pairs; null if the line is ``corrupt``."""
    records = _split_lines_with_header(lines, col("names")).filter("NOT is_header")
    pairs = "zip_with(header, fields, (name, value) -> struct(name, nullif(value, '') AS value))"
    return records.selectExpr(
        "file_id",
        "line_no",
        f"CASE WHEN damage IS NULL THEN {pairs} END AS fields",
        "damage IS NOT NULL AS corrupt",
    )


def bind_enrollment_columns(
    lines: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Parse each line into a typed enrollment record, setting ``reason`` if it is invalid.

    If ``files`` is given, only lines with a matching ``file_id`` are read. Headers are kept and
    flagged ``is_header``, so header-only files still appear in the result. A file whose header
    lacks a required name yields only that line, with reason 'bad_header'.
    """
    has_required_headers = ~array_contains("header", -1)
    split_lines = _split_lines_with_header(lines, required_header_indices(), files)
    typed = cast_record_columns(
        split_lines.filter(has_required_headers | col("is_header"))
    )
    reason = when(
        col("is_header"), when(~has_required_headers, "bad_header")
    ).otherwise(col("damage"))
    line_columns = ["file_id", "line_no", "line", "is_header"]
    return typed.select(*line_columns, reason.alias("reason"), *RECORD_COLUMNS)


def required_header_indices() -> Column:
    """Return the zero-based index of each required header in ``names``, or -1 if it is missing."""
    return transform(
        lit(REQUIRED_HEADERS),
        lambda name: array_position("names", name).cast("int") - 1,
    )


def cast_record_columns(split_lines: DataFrame) -> DataFrame:
    """Add record columns from ``fields``, using the ``required_header_indices`` in ``header``.

    A null ``damage`` becomes 'bad_integer' if a CRN or enrollment count cannot be parsed.
    """
    ordered_fields = expr("transform(header, place -> nullif(get(fields, place), ''))")
    raw_columns = {
        name: expr(f"texts[{index}]") for index, name in enumerate(RECORD_COLUMNS)
    }
    int_columns = {name: parse_integer(raw_columns[name]) for name in INTEGER_COLUMNS}
    typed = compute_once(split_lines.withColumn("texts", ordered_fields), **int_columns)
    parse_failures = [
        raw_columns[name].isNotNull() & isnull(name) for name in INTEGER_COLUMNS
    ]
    parse_error = coalesce("damage", when(greatest(*parse_failures), "bad_integer"))
    string_columns = {
        name: column for name, column in raw_columns.items() if name not in int_columns
    }
    return typed.withColumns({**string_columns, "damage": parse_error})


def get_invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the raw, unrepaired lines that cause a file to be rejected, with the reason."""
    return parsed_lines.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line"
    )


def validate_files(files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Add each file's rejection ``reason`` and its ``line_no``; both are null for valid files.

    Any invalid line rejects the file, and the first is reported. Empty files get 'bad_header'.
    """
    by_file = parsed_lines.filter("is_header OR reason IS NOT NULL").groupBy("file_id")
    first_errors = by_file.agg(
        expr("min(struct(reason IS NULL, line_no, reason)) AS fault")
    )
    return lookup_join(files, first_errors, ["file_id"], "left").selectExpr(
        *files.columns,
        "CASE WHEN fault IS NULL THEN 'bad_header' ELSE fault.reason END AS reason",
        "CASE WHEN fault.reason IS NOT NULL THEN fault.line_no END AS line_no",
    )


def get_file_records(files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Return the records of the given accepted files, file columns first. Duplicates are kept."""
    records = parsed_lines.filter("NOT is_header").select(
        "file_id", "line_no", *RECORD_COLUMNS
    )
    joined = lookup_join(records, files, ["file_id"])
    return joined.select(*files.columns, "line_no", *RECORD_COLUMNS)


def _split_lines_with_header(
    lines: DataFrame, header_expr: Column, files: DataFrame | None = None
) -> DataFrame:
    """Return headers and non-empty lines with ``fields``, ``damage`` and their file's ``header``.

    ``header_expr`` is evaluated once per file from its ``names`` and replicated to each stripe.
    """
    stripe = expr(f"pmod(line_no div {LINES_PER_STRIPE}, {STRIPES_PER_FILE})")
    filtered = lines if files is None else prefilter_by_key(lines, files, "file_id")
    striped = filtered.withColumn("stripe", stripe)
    headers = extract_file_headers(striped, collect_set("stripe").alias("stripes"))
    if files is not None:
        headers = headers.join(files.select("file_id").distinct(), "file_id")
    stripe_headers = headers.withColumns(
        {"width": size("names"), "header": header_expr}
    ).select(
        "file_id", explode("stripes").alias("stripe"), "header_no", "width", "header"
    )
    partitioned = repartition_for_compute(striped, "file_id", "stripe")
    joined = partitioned.hint("merge").join(stripe_headers, ["file_id", "stripe"])
    flagged = joined.withColumn("is_header", expr("line_no = header_no"))
    parse_error = when(has_unclosed_quote(col("fields")), "unclosed_quote").when(
        expr("size(fields) != width"), "field_count"
    )
    return _with_fields(flagged.filter("is_header OR line != ''")).withColumn(
        "damage", parse_error
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return compute_once(lines, fields=split_csv_line(repair_csv_quotes(col("line"))))
