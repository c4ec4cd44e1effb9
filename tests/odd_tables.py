"""Small, low-cardinality random input tables with many nulls, ties, duplicates and key collisions.

All names, pages and malformed CSV lines here are synthetic.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from courseloom.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_START_TIME = datetime(2026, 3, 7, 22, tzinfo=UTC)
_TERMS = ["202301", "202309", "202401", "202406", "202409", "", "0007", "a/b=é %"]
_SUBJECTS = ["CS", "CS", "MTH", "MTH", "ART", "cs", "", "𝒜"]
_NUMBERS = ["1000", "1010", "1210", "2000", "2050", "0935", "935", ""]
_TITLES = ["Intro", "Intro", "intro ", 'Topics, "New"', "語学 Été", "Calc", ""]
_TIMES = [
    "8:00",
    "08:00:00",
    " 9:30 ",
    "09:30:15",
    "10:00",
    "11:15",
    "17:10",
    "18:00",
    "23:59:59",
]
_BAD_TIMES = ["0:00", "6:45", "TBA", "0830", "25:00", "9:60", "9:00\n", "９:00", ""]
_DAYS = [
    "M",
    "MWF",
    "M W F ",
    "TR",
    "T R",
    "MM",
    "SU",
    "TBA",
    "mwf",
    "M\tW",
    "😀M",
    " ",
    "",
]
_INSTRUCTORS = ["Doe, J", "Doe, J", "Roe, É", "Poe, K", "Staff", " STAFF ", ""]
_SENTENCES = [
    "Covers sets, maps and proofs.",
    "Covers SETS, maps and graphs.",
    "Studio work in clay, 3D and études.",
    "Prerequisites: CS 1000 or MTH 1010.",
    "PREREQUISITE:MTH 2000,CS 1210; XCS 12345, ABCDE 1000, ART 2050",
    "See CS 2000. No prerequisiteCS 2050",
    "42",
]
_HEADER = [
    *["Subj", "#", "Title", "Comp Numb", "Sec", "Max Enrollment", "Current Enrollment"],
    *["Bldg", "Room", "Instructor", "Start Time", "End Time", "Days"],
]


def write(data_dir, tables):
    """Write ``tables`` as Parquet under ``data_dir`` and return its path. Omitted tables are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        fields = dict(column.split(" ") for column in ddl.split(", "))
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in fields.items()}
        )
        rows = [dict(zip(fields, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def generate_tables(seed):
    """Generate random rows for every input table, as lists of tuples keyed by table name."""
    rng = random.Random(seed)
    enrollment = [(*_random_term(rng), *_random_record(rng)) for _ in range(900)]
    polls = [_random_poll(rng, poll_id) for poll_id in range(500)]
    crawl = _random_crawl(rng)
    return {
        **crawl,
        "enrollment": enrollment + rng.sample(enrollment, 60),
        "course_desc": _random_descriptions(rng),
        "seat_polls": polls + rng.sample(polls, 50),
        "pages": [(page[0], page[2], page[5]) for page in crawl["page_captures"]],
    }


def _random_or_null(rng, values):
    return None if rng.random() < 0.06 else rng.choice(values)


def _random_term(rng):
    return rng.choice([1, 1, 2]), rng.choice(_TERMS[:5] * 3 + _TERMS)


def _random_timestamp(rng):
    return _START_TIME + timedelta(
        minutes=rng.choice([0, 1, 2, 32, 63, 93, 121, 124, 200, 3000])
    )


def _random_record(rng):
    time_indices = sorted(rng.sample(range(len(_TIMES)), 2))
    return (
        *[
            _random_or_null(rng, values)
            for values in (_SUBJECTS, _NUMBERS, _TITLES, range(1, 15), "AAB")
        ],
        *[
            _random_or_null(rng, values)
            for values in ([0, 10, 20, 999], [-1, 0, 10, 20, 25])
        ],
        *[
            _random_or_null(rng, values)
            for values in (["HALL", "LAB"], ["1", "01"], _INSTRUCTORS)
        ],
        *[_random_or_null(rng, [_TIMES[i]] * 40 + _BAD_TIMES) for i in time_indices],
        _random_or_null(rng, _DAYS),
    )


def _random_descriptions(rng):
    def random_text():
        return " ".join(rng.sample(_SENTENCES, rng.choice([0, 1, 1, 1, 2, 3])))

    rows = [
        (*_random_term(rng), rng.choice(_SUBJECTS), rng.choice(_NUMBERS), random_text())
        for _ in range(400)
    ]
    single_term = [
        (*_random_term(rng), "HST", str(3000 + number), random_text())
        for number in range(120)
    ]
    cross_listed = [
        (
            1,
            "202409",
            "LAW",
            "1000",
            "Also offered as GOV 1000, LAW 1000 or GOV 20000. GOV 2000",
        ),
        (
            1,
            "202409",
            "GOV",
            "1000",
            "ALSO OFFERED AS LAW 1000. Also offered as GOV 2000",
        ),
        (1, "202409", "GOV", "2000", "Also offered as LAW 9999."),
        (2, "202409", "GOV", "2000", "Also offered as GOV 1000."),
    ]
    return rows + rng.sample(rows, 40) + single_term + cross_listed * 2


def _random_poll(rng, poll_id):
    polled_at = _random_timestamp(rng)
    section_key = (
        1,
        "202409",
        _random_or_null(rng, range(10, 18)),
        _random_or_null(rng, "AB"),
    )
    counts = _random_or_null(rng, [0, 10, 10, 20]), _random_or_null(
        rng, [-1, 9, 10, 11, 20]
    )
    return (
        poll_id,
        *section_key,
        *counts,
        polled_at,
        polled_at + timedelta(days=rng.randrange(4)),
    )


def _random_crawl(rng):
    sites, pages, downloads, lines = [], [], [], []
    capture_ids = iter(rng.sample(range(1, 5000), 4999))

    def random_captures(site_id, url, make_content):
        for _ in range(rng.choice([1, 2, 2, 3])):
            status = rng.choice([200] * 18 + [503, None])
            yield next(capture_ids), site_id, url, _random_timestamp(
                rng
            ), status, make_content()

    for site_id in range(1, 13):
        url_template = "https://school.example/c?one_subj={subject}&term_in={term}"
        terms = dict(zip(rng.sample(_TERMS, 3), ["Fall", "Spring", "Été"]))
        index_urls = [f"https://school.example/{number}.html" for number in range(3)]
        sites.append(
            (site_id, None, url_template, index_urls + rng.choice([[], [], [None]]))
        )

        options = [
            ("None", "Pick"),
            *terms.items(),
            ("202609", rng.choice(["Fall", "Never"])),
        ]
        term_url = url_template.format(term="", subject="")
        pages += random_captures(
            site_id, term_url, lambda: _random_menu_page(rng, "term_input_id", options)
        )
        for (term, label), index_url in zip(terms.items(), index_urls):
            csv_url = f"files/{term}.csv?a=1&copy=2"
            pages += random_captures(
                site_id, index_url, lambda: _random_index_page(rng, label, csv_url)
            )
            subjects = [
                (code, f"{code} &amp; more") for code in rng.choices(_SUBJECTS, k=3)
            ]
            subject_url = url_template.format(term=term, subject="")
            if term:
                pages += random_captures(
                    site_id,
                    subject_url,
                    lambda: _random_menu_page(rng, "subj_id", subjects),
                )
            for code in sorted({code for code, _ in subjects if code}):
                listing_url = url_template.format(term=term, subject=code)
                pages += random_captures(
                    site_id, listing_url, lambda: _random_listing_page(rng)
                )
            for *download, content in random_captures(
                site_id, csv_url, lambda: _random_csv_file(rng)
            ):
                downloads.append(download)
                lines += [
                    (download[0], 9000 * i - 5, line) for i, line in enumerate(content)
                ]
    # Drop the last site's listing pages to simulate missing captures.
    pages = [
        page
        for page in pages
        if page[1] != len(sites) or "nttitle" not in (page[5] or "")
    ]
    return {
        "sites": sites,
        "page_captures": pages,
        "csv_downloads": downloads,
        "csv_lines": lines,
    }


def _random_menu_page(rng, menu_id, options):
    closing_tag = rng.choice(["</option>\r\n", "</OPTION>", ""])
    menu_options = options + rng.sample(options, rng.choice([0, 0, 1]))
    body = "".join(
        f'<option VALUE="{value}">{label}{closing_tag}' for value, label in menu_options
    )
    page = f"<!-- <option value=1>x --><select id={menu_id}><optgroup>{body}</select><option>out"
    return rng.choice([page] * 12 + ["", None])


def _random_index_page(rng, label, csv_url):
    padding = rng.choice([""] * 9 + [" "])
    link_text = "Click here to view in <b>comma-delimited</b> format"
    return (
        f"<h2>Current Enrollment Counts Old</h2><a href=old.csv>{link_text}</a>"
        f"<p><h2>{padding}Current Enrollment Counts <em>{label}</em>&nbsp;</h2>"
        f'<p><A HREF="{csv_url}" href=second>{link_text}</a><a>Print</a>'
    )


def _random_listing_page(rng):
    def random_cell():
        code = f"{rng.choice(_SUBJECTS)} {rng.choice(_NUMBERS)}"
        text = rng.choice(_SENTENCES)
        heading = (
            f"<td class='wide nttitle'><a>{code} - {rng.choice(_TITLES)}duction</a>"
        )
        return rng.choice(
            [
                *[
                    f"{heading}<tr><TD CLASS=ntdefault>\r\n{text}\r\nMore&nbsp;<br>3 units</TD>"
                ]
                * 6,
                heading,
                f"<td class=ntdefault><i>{text}</i> rest",
                "<td class=ntdefault><!-- note -->hidden",
                f"<td><table class=datadisplaytable><tr>{heading}<td class=ntdefault>in</table>",
                "</table><script>'<td class=nttitle>'</script><table class=datadisplaytable>",
            ]
        )

    return "<table class=datadisplaytable>" + "".join(
        f"<tr>{random_cell()}" for _ in range(12)
    )


def _random_csv_file(rng):
    column_order = rng.sample(range(len(_HEADER)), len(_HEADER))

    def format_line(values, extra_cell):
        cells = [
            "" if values[i] is None else str(values[i]).replace("\n", "")
            for i in column_order
        ]
        return ",".join(
            f'"{cell}"' if "," in cell else cell for cell in [*cells, extra_cell]
        )

    header = format_line(
        [rng.choice([name, f" {name.upper()} "]) for name in _HEADER], "title"
    )
    body = [format_line(_random_record(rng), "ignored") for _ in range(14)]
    malformed_lines = [
        header,
        '"open',
        "a,b",
        format_line([*"xxx", "9" * 19, *"x11xxxxxx"], ""),
    ]
    return rng.choice(
        [
            *[[header, *body, "", body[0]]] * 12,
            *[[header, *body, bad_line] for bad_line in malformed_lines],
            [header],
            ["<html>Try later</html>", *body],
            [],
        ]
    )
