"""Test column expressions on hand-picked and generated text. All malformed input is synthetic."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, when

from courseloom.functions import csv_text, documents, intervals, meetings, text, urls
from tests import plain_crawl as plain
from tests.support import collect_dicts


def apply_column_function(spark, func, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["it"] for row in collect_dicts(df.select(func(col("value")).alias("it")))
    ]


def assert_expected_outputs(spark, func, cases):
    assert dict(zip(cases, apply_column_function(spark, func, cases))) == cases


def generate_all_lines(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_removes_unescaped_quotes_in_single_pass(spark):
    cases = {
        '"CS","The "Big" Idea","A"': '"CS","The Big Idea","A"',
        '"Say "Hi"","x"': '"Say Hi","x"',
        '"a","","b"': '"a","","b"',
        '"Plan "B" Lab"': '"Plan B" Lab"',
        '"a""b"': '"a"b"',
        '"a", "b"': '"a", b"',
    }
    assert_expected_outputs(spark, csv_text.repair_csv_quotes, cases)


def test_quote_repair_matches_reference_for_all_short_lines(spark):
    lines = generate_all_lines('",\n😀', 7)
    assert_expected_outputs(
        spark,
        csv_text.repair_csv_quotes,
        {line: plain.repair_quotes(line) for line in lines},
    )


def test_csv_split_matches_reference_for_short_and_long_lines(spark):
    def split_or_null(line):
        fields = csv_text.split_csv_line(line)
        return when(~csv_text.has_unclosed_quote(fields), fields)

    lines = [
        *generate_all_lines('",\n😀', 7),
        'a,"' + "b, " * 100_000 + '",c' + ",d" * 10_000,
    ]
    assert_expected_outputs(
        spark, split_or_null, {line: plain.split(line) for line in lines}
    )


def test_header_names_are_trimmed_and_lowercased(spark):
    cases = {' Subj ,"ÉTÉ",,\t#': ["subj", "été", "", "\t#"], 'Subj,"Title': []}
    assert_expected_outputs(
        spark,
        lambda line: csv_text.normalize_header_names(csv_text.split_csv_line(line)),
        cases,
    )


def test_parse_integer_accepts_only_ascii_digits_within_64_bits(spark):
    valid = {
        " +007 ": 7,
        "-0": 0,
        "9223372036854775807": 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "9223372036854775808",
        "1.0",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "１",
        "-",
        " ",
        "1L",
        None,
    ]
    assert_expected_outputs(
        spark, csv_text.parse_integer, {**valid, **dict.fromkeys(invalid)}
    )


TIME_CASES = {
    **dict.fromkeys(["8:30", "08:30", "08:30:00", "8:30:00", "  8:30 "], "08:30:00"),
    **{"23:59:59": "23:59:59", "0:01": "00:01:00", "9:05:07": "09:05:07"},
    **dict.fromkeys(
        ["TBA", "24:00", "8:60", "8:3", "0830", "8:30\n", "", None], "00:00:00"
    ),
}


def test_unparseable_times_default_to_midnight(spark):
    assert_expected_outputs(spark, meetings.parse_meeting_time, TIME_CASES)


def test_times_round_trip_through_seconds(spark):
    def round_trip(time):
        return meetings.format_clock_time(
            meetings.hhmmss_to_seconds(meetings.time_to_hhmmss(time))
        )

    assert_expected_outputs(spark, round_trip, TIME_CASES)


def test_explode_days_splits_characters_without_validation(spark):
    days = apply_column_function(
        spark, meetings.explode_days, ["M W", "  ", None, "TBA", "MM", "\t😀"]
    )
    assert days == list("MWXXTBAMM\t😀")


def test_day_mask_keeps_only_valid_days_in_weekday_order(spark):
    cases = {"U F M": "MFU", "TBA": "T", "mwf": "", "RR": "R"}
    assert_expected_outputs(
        spark, lambda days: meetings.mask_to_days(meetings.days_to_mask(days)), cases
    )


def test_course_heading_requires_full_match(spark):
    def make_heading(*parts):
        return dict(zip(["valid", "subject", "number", "title"], parts))

    invalid = [
        "CS 021 - X",
        "ABCDE 1210 - X",
        " CS 1210 - X",
        "CS 1210 - X\n",
        "CS\v1210 - X",
    ]
    cases = {
        "CS 1210 - Intro - II ": make_heading(True, "CS", "1210", "Intro - II "),
        "MATH\n0935-\nA B": make_heading(True, "MATH", "0935", "A B"),
        "CS 1210 -  ": make_heading(True, "CS", "1210", " "),
        **dict.fromkeys(invalid, make_heading(False, None, None, None)),
    }
    assert_expected_outputs(spark, text.parse_course_heading, cases)


def test_descriptions_are_trimmed_but_keep_inner_spaces(spark):
    cases = {"\n a\n\nb\t": "a  b", "\xa0\u3000x ": "x", " \n": ""}
    assert_expected_outputs(spark, text.clean_description, cases)


def test_clean_term_label_strips_only_leading_prefix(spark):
    cases = {
        "Current Enrollment Counts Fall 2025\xa0": "Fall 2025",
        " Current Enrollment Counts Fall": "Current Enrollment Counts Fall",
        "Current Enrollment Counts": "Current Enrollment Counts",
    }
    assert_expected_outputs(spark, text.clean_term_label, cases)


def test_url_values_are_inserted_verbatim(spark):
    def build_url(term):
        return urls.build_catalog_page_url(
            lit("{term}?t={term}&s={subject}"), term, lit("{term} $1")
        )

    cases = {"": "?t=&s={term} $1", "{subject}": "{subject}?t={subject}&s={term} $1"}
    assert_expected_outputs(spark, build_url, cases)


def test_get_query_parameter_returns_first_occurrence(spark):
    cases = {
        "/?a=1&t=%20&t=2": "%20",
        "/?at=1": "",
        "/?t&t=1": "",
        "/#?t=1": "",
        "/?t=1#x": "1",
    }
    assert_expected_outputs(
        spark, lambda url: urls.get_query_parameter(url, "t"), cases
    )


def test_surrogate_ids_distinguish_nulls_empty_strings_and_field_boundaries(spark):
    values = [None, "", "~", "a", "a|", "|a", "1:a"]
    keys_df = spark.createDataFrame(list(product(values, values)), "x string, y string")
    ids_df = keys_df.select(
        documents.surrogate_id("course", "x", "y").alias("id")
    ).distinct()
    uuid_pattern = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
    assert ids_df.filter(col("id").rlike(uuid_pattern)).count() == len(values) ** 2


MEETING_STRATEGY = st.builds(
    lambda start, duration, mask: (start, start + duration, mask),
    *[st.integers(0, 40), st.integers(1, 12), st.integers(1, 7)],
)
TIMES_TYPE = "array<struct<starts:bigint,ends:bigint,day_mask:int>>"


@pytest.mark.parametrize(("opens", "closes"), [(0, 60), (10, 35)])
@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    weeks=st.lists(
        st.lists(MEETING_STRATEGY, max_size=8).map(sorted), min_size=30, max_size=40
    )
)
def test_busy_and_free_time_match_brute_force(spark, opens, closes, weeks):
    def get_free_seconds(week, day):
        busy_ranges = [
            range(start, end) for start, end, mask in week if mask >> day & 1
        ]
        return [
            second
            for second in range(opens, closes)
            if not any(second in span for span in busy_ranges)
        ]

    def compute_busy_and_free(times):
        busy = intervals.covered_seconds(times, "MW", opens, closes)
        free = intervals.find_free_intervals(times, lit(1), opens, closes, shortest=1)
        return struct(busy.alias("busy"), free.alias("free"))

    for week, actual in zip(
        weeks, apply_column_function(spark, compute_busy_and_free, weeks, TIMES_TYPE)
    ):
        n_free_seconds = len(get_free_seconds(week, 0)) + len(get_free_seconds(week, 2))
        assert actual["busy"] == 2 * (closes - opens) - n_free_seconds
        actual_free = [
            second
            for gap in actual["free"]
            for second in range(gap["starts"], gap["ends"])
        ]
        assert actual_free == get_free_seconds(week, 1)
