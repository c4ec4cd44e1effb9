"""Test multiline CSV parsing against a sequential reference. Malformed lines are synthetic."""

import random
from collections import defaultdict

from courseloom.operators.enrollment_csv import RECORD_COLUMNS, REQUIRED_HEADERS
from courseloom.queries import downloads
from tests import plain_crawl as plain
from tests.support import assert_same_rows, read_table_rows, table

HEADER = ",".join(REQUIRED_HEADERS)


def reference_records(lines):
    """Yield ``(line_no, n_lines, fields)`` per record; ``fields`` is None if it is unterminated."""
    buffer = []
    for line_no, line in lines:
        buffer.append((line_no, plain.repair_quotes(line)))
        fields = plain.split("\n".join(text for _, text in buffer))
        if fields is not None:
            if len(buffer) > 1 or line:
                yield buffer[0][0], len(buffer), fields
            buffer = []
    if buffer:
        yield buffer[0][0], len(buffer), None


def parse_typed_record(columns, fields):
    if fields is None or len(fields) != len(columns):
        return "field_count" if fields else "unclosed_quote", [None] * 13
    values = [fields[columns.index(name)] or None for name in REQUIRED_HEADERS]
    for index in (3, 5, 6):
        if values[index] is not None:
            if not plain.is_integer(values[index]):
                return "bad_integer", [None] * 13
            values[index] = int(values[index])
    return "ok", values


def build_expected_records(rows):
    lines_by_file = defaultdict(list)
    for file_id, *line in sorted(rows):
        lines_by_file[file_id].append(line)
    for file_id, [(_, header), *body] in lines_by_file.items():
        columns = [
            name.strip(" ").lower()
            for name in plain.split(plain.repair_quotes(header)) or []
        ]
        if set(REQUIRED_HEADERS) <= set(columns):
            records = [
                (start, n, *parse_typed_record(columns, fields))
                for start, n, fields in reference_records(body)
            ]
            accepted = all(status == "ok" for _, _, status, _ in records)
            for line_no, n_lines, status, values in records:
                metadata = dict(
                    file_id=file_id, line_no=line_no, n_lines=n_lines, status=status
                )
                yield dict(
                    metadata, accepted=accepted, **dict(zip(RECORD_COLUMNS, values))
                )


def test_load_multiline_csv_matches_reference_parser(spark, data_dir):
    rows = [tuple(row.values()) for row in read_table_rows(data_dir, "csv_lines")]
    assert_same_rows(
        downloads.load_multiline_csv(spark, data_dir),
        list(build_expected_records(rows)),
    )
