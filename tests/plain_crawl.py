"""Pure-Python reference implementation of the full pipeline, used to validate the Spark jobs.

It processes one site and term at a time and shares no code with the library. Pages are parsed
into a DOM tree with the standard library's HTML parser.
"""

import re
from collections import Counter, defaultdict
from functools import cache
from html.parser import HTMLParser
from operator import itemgetter

from tests.support import read_table_rows

HEADERS = [
    *["subj", "#", "title", "comp numb", "sec", "max enrollment", "current enrollment"],
    *["bldg", "room", "instructor", "start time", "end time", "days"],
]
BLOCK_COLUMNS = [
    "crn",
    "sec",
    "building",
    "room",
    "instructor",
    "start_time",
    "end_time",
]


class Node:
    def __init__(self, tag, attrs=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attrs = {name: value or "" for name, value in reversed(attrs)}
        self.classes = self.attrs.get("class", "").split()

    def below(self, tag=None):
        for child in self.children:
            if isinstance(child, Node):
                if tag in (None, child.tag):
                    yield child
                yield from child.below(tag)


def text_of(node):
    return node if isinstance(node, str) else "".join(map(text_of, node.children))


def first_child_text(node):
    return text_of(node.children[0]) if node.children else ""


class TreeBuilder(HTMLParser):
    OWNERS = {
        "td": {"tr", "table"},
        "th": {"tr", "table"},
        "tr": {"tbody", "table"},
        "li": {"ul", "ol"},
        "option": {"optgroup", "select"},
        "optgroup": {"select"},
    }

    def __init__(self):
        super().__init__()
        self.root = self.current = Node("")

    def nearest(self, tags):
        node = self.current
        while node and node.tag not in tags:
            node = node.parent
        return node

    def handle_starttag(self, tag, attrs):
        self.current = self.nearest(self.OWNERS.get(tag, ())) or self.current
        node = Node(tag, attrs, self.current)
        self.current.children.append(node)
        if tag not in ("br", "meta", "input"):
            self.current = node

    def handle_endtag(self, tag):
        if node := self.nearest({tag}):
            self.current = node.parent

    def handle_data(self, data):
        children = self.current.children
        previous_text = (
            children.pop() if children and isinstance(children[-1], str) else ""
        )
        children.append(previous_text + data)

    def handle_comment(self, data):
        self.current.children.append(Node("!"))


@cache
def tree(html):
    builder = TreeBuilder()
    # Unlike a browser, HTMLParser would decode "&copy=2" in a link as an entity.
    builder.feed(re.sub(r"&(?=\w+=)", "&amp;", re.sub("\r\n?", "\n", html or "")))
    builder.close()
    return builder.root


def parse_options(html, menu_id):
    menus = [node for node in tree(html).below() if node.attrs.get("id") == menu_id]
    return [
        {"id": option.attrs.get("value", ""), "label": text_of(option)}
        for menu in menus
        for option in menu.below("option")
    ]


def parse_term_options(html):
    return [
        term for term in parse_options(html, "term_input_id") if term["id"] != "None"
    ]


def parse_listing_cells(html):
    """Yield ``(kind, heading parts or None, description)`` for each listing cell."""
    for table in tree(html).below("table"):
        for cell in table.below("td") if "datadisplaytable" in table.classes else ():
            if "nttitle" in cell.classes:
                match = re.fullmatch(
                    r"([A-Z]{2,4})\s+(\d{4})\s*-\s*(.+)", text_of(cell), re.ASCII
                )
                yield "heading", match and match.groups(), None
            elif "ntdefault" in cell.classes:
                yield "description", None, first_child_text(cell).strip().replace(
                    "\n", " "
                )


def descriptions(html):
    heading, rows = ("", "", ""), []
    for kind, parts, text in parse_listing_cells(html):
        if kind == "heading":
            heading = parts
        elif heading:
            values = len(rows) + 1, *heading, text
            rows.append(
                dict(zip(["pos", "subject", "number", "title", "description"], values))
            )
    return rows


def repair_quotes(line):
    repaired, i = "", 0
    while i < len(line):
        window = line[i : i + 3]
        if len(window) == 3 and window[1] == '"' and "," not in window:
            repaired = repaired + window[0] + window[2]
            i = i + 3
        else:
            repaired, i = repaired + line[i], i + 1
    return repaired


def split(line):
    """Split a CSV line into fields, or return None if it has an unterminated quote."""
    fields, rest = [], line + ","
    while rest:
        closing_quote = rest.find('"', 1) if rest[0] == '"' else 0
        if closing_quote < 0:
            return None
        end = rest.index(",", closing_quote)
        fields.append(
            rest[1:closing_quote]
            if closing_quote and end == closing_quote + 1
            else rest[:end]
        )
        rest = rest[end + 1 :]
    return fields


def is_integer(text):
    return re.fullmatch(" *[+-]?[0-9]+ *", text) and abs(int(text)) < 2**63


def load_csv(lines):
    """Parse the lines of a CSV file and return ``(status, records)``."""
    columns = [
        name.strip(" ").lower()
        for name in lines and split(repair_quotes(lines[0])) or []
    ]
    if not set(HEADERS) <= set(columns):
        return "bad_header", []
    records = []
    for fields in (split(repair_quotes(line)) for line in lines[1:] if line):
        if fields is None or len(fields) != len(columns):
            return "corrupt_csv", []
        values = [fields[columns.index(name)] or None for name in HEADERS]
        for i in (3, 5, 6):
            if values[i] is not None:
                if not is_integer(values[i]):
                    return "corrupt_csv", []
                values[i] = int(values[i])
        records.append(tuple(values))
    return "ok", records


def _nulls_first_key(values):
    return [(value is not None, value) for value in values]


def _normalize_time(text):
    match = re.fullmatch(r" *(\d\d?):([0-5]\d)(:[0-5]\d)? *", text or "", re.ASCII)
    is_valid = match and int(match[1]) < 24
    return (
        f"{int(match[1]):02}:{match[2]}{match[3] or ':00'}" if is_valid else "00:00:00"
    )


def documents(records, description_rows):
    """Yield the course documents for one term, without IDs."""
    schedules = defaultdict(lambda: defaultdict(set))
    courses = defaultdict(set)
    for (
        *course,
        crn,
        sec,
        seats,
        students,
        building,
        room,
        instructor,
        start,
        end,
        days,
    ) in records:
        courses[tuple(course)].add((crn, sec, seats, students))
        for day in (days or "").replace(" ", "") or "X":
            times = _normalize_time(start), _normalize_time(end)
            schedules[crn, sec][day].add((crn, sec, building, room, instructor, *times))

    def build_section(crn, sec):
        schedule = {None: [[None] * 7]} if None in (crn, sec) else schedules[crn, sec]
        days = [
            {
                "day": day,
                "blocks": [
                    dict(zip(BLOCK_COLUMNS, block))
                    for block in sorted(schedule[day], key=_nulls_first_key)
                ],
            }
            for day in sorted(schedule)
        ]
        return {"crn": crn, "sec": sec, "days": days}

    for (subject, number, title), section_rows in courses.items():
        course_key = subject, number
        texts = [
            row["description"]
            for row in description_rows
            if (row["subject"], row["number"]) == course_key
        ]
        for text, count in Counter(texts or [""]).items():
            sections = [
                build_section(*row[:2])
                for row in sorted([*section_rows] * count, key=_nulls_first_key)
            ]
            if None in (subject, number, title):
                sections = [{"crn": None, "sec": None, "days": []}]
            course = dict(subject=subject, number=number, title=title)
            yield dict(course, description=text, sections=sections)


class ReferenceCrawl:
    """The latest successful captures in a data directory and the expected state of each matched term."""

    def __init__(self, data_dir, before=None):
        def read_latest_captures(table_name, id_column):
            rows = sorted(
                read_table_rows(data_dir, table_name),
                key=itemgetter("fetched_at", id_column),
            )
            return {
                (row["site_id"], row["url"]): row
                for row in rows
                if row["http_status"] == 200
                and (before is None or row["fetched_at"] < before)
            }

        self.sites = read_table_rows(data_dir, "sites")
        self.pages = read_latest_captures("page_captures", "page_id")
        self.downloads = read_latest_captures("csv_downloads", "file_id")
        self.lines = defaultdict(list)
        for row in sorted(
            read_table_rows(data_dir, "csv_lines"), key=lambda line: line["line_no"]
        ):
            self.lines[row["file_id"]].append(row["line"])
        get_term_link = itemgetter("term_id", "csv_url")
        self.terms = [
            ReferenceTerm(self, site, term_id, csv_url)
            for site in self.sites
            for term_id, csv_url in dict(map(get_term_link, self.matches(site))).items()
        ]
        self.sound = [term for term in self.terms if term.status == "ok"]

    def page(self, site, url):
        return self.pages.get(
            (site["site_id"], url), {"url": url, "page_id": None, "html": None}
        )

    def catalog_page(self, site, term="", subject=""):
        return self.page(site, site["catalog_url"].format(term=term, subject=subject))

    def term_list(self, site):
        return parse_term_options(self.catalog_page(site)["html"])

    def links(self, site):
        for url in site["index_urls"]:
            root = tree(self.page(site, url)["html"])
            label = ""
            csv_url = ""
            for heading in map(text_of, root.below("h2")):
                if "Current Enrollment Counts" in heading:
                    label = heading.removeprefix("Current Enrollment Counts ").strip()
            for link in root.below("a"):
                if "Click here to view in comma-delimited format" in text_of(link):
                    csv_url = link.attrs.get("href", "")
            yield label, csv_url

    def matches(self, site):
        links = dict(self.links(site))
        return [
            {
                "pos": pos,
                "term_id": term["id"],
                "label": term["label"],
                "csv_url": links[term["label"]],
            }
            for pos, term in enumerate(self.term_list(site), 1)
            if term["label"] in links
        ]


class ReferenceTerm:
    def __init__(self, crawl, site, term_id, csv_url):
        self.site = site
        self.term_id = term_id
        self.csv_url = csv_url
        self.key = {"site_id": site["site_id"], "term_id": term_id}
        self.subject_page = crawl.catalog_page(site, term_id)
        self.subjects = parse_options(self.subject_page["html"], "subj_id")
        self.listings = [
            crawl.catalog_page(site, term_id, subject["id"])
            for subject in self.subjects
        ]
        self.missing = sum(page["page_id"] is None for page in self.listings)
        self.file_id = crawl.downloads.get((site["site_id"], csv_url), {}).get(
            "file_id"
        )
        page_ids = [page["page_id"] for page in (self.subject_page, *self.listings)]
        self.captures = [self.file_id, *page_ids]
        self.status, self.records = load_csv(crawl.lines[self.file_id])
        if self.missing or self.file_id is None:
            self.status = "missing_listing" if self.missing else "missing_csv"
        self.described = [
            {"subject_pos": subject_pos, **row}
            for subject_pos, page in enumerate(self.listings, 1)
            for row in descriptions(page["html"])
        ]
        self.documents = [
            {**self.key, **doc} for doc in documents(self.records, self.described)
        ]


def expected_terms_after_refresh(old_crawl, new_crawl):
    """Return the expected ``(term, outcome)`` pairs after publishing both crawls in order."""
    old, new = (
        {tuple(term.key.values()): term for term in crawl.sound}
        for crawl in (old_crawl, new_crawl)
    )

    def get_outcome(key):
        if key not in old or key not in new:
            return "kept" if key in old else "added"
        return "unchanged" if old[key].captures == new[key].captures else "rewritten"

    return [(term, get_outcome(key)) for key, term in {**old, **new}.items()]
