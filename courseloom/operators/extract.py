"""Extract terms, subjects, CSV links and descriptions from the registration software's pages.

A pages DataFrame has ``html`` plus key columns, which identify each row and are passed through.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    row_number,
    struct,
    transform,
    try_element_at,
    when,
)

from courseloom.functions.elements import (
    get_attribute,
    has_class,
    extract_html_elements,
    may_contain,
)
from courseloom.functions.text import (
    ENROLLMENT_HEADING,
    clean_description,
    clean_term_label,
    parse_course_heading,
)
from courseloom.operators.columns import explode_numbered

# Parameter names, selectors, CSS classes and marker text used in the registration software's pages.
TERM_PARAMETER = "term_in"
TERM_MENU_SELECTOR = "#term_input_id"
NO_TERM_VALUE = "None"
SUBJECT_MENU_SELECTOR = "#subj_id"
CSV_LINK_TEXT = "Click here to view in comma-delimited format"
INDEX_PHRASES = [ENROLLMENT_HEADING, CSV_LINK_TEXT]
LISTING_TABLE_SELECTOR = "table.datadisplaytable"
HEADING_CLASS = "nttitle"
DESCRIPTION_CLASS = "ntdefault"


def select_elements(
    pages: DataFrame,
    tag: str | Collection[str],
    within: str | None = None,
    revisit: bool = False,
) -> DataFrame:
    """Return one row per matching element: one-based ``pos, tag, attrs, text, first_child_text``.

    See ``extract_html_elements`` for ``within`` and ``revisit``.
    """
    return _explode_page_items(
        pages, within, extract_html_elements(col("html"), tag, within, revisit)
    )


def extract_term_options(html: Column) -> Column:
    """Return a page's terms as ``id, label`` in page order, excluding the placeholder option."""
    return F.filter(
        _parse_options(html, TERM_MENU_SELECTOR),
        lambda term: term["id"] != NO_TERM_VALUE,
    )


def extract_subject_options(html: Column) -> Column:
    """Return a page's subjects as ``id, label`` in page order."""
    return _parse_options(html, SUBJECT_MENU_SELECTOR)


def extract_terms(pages: DataFrame) -> DataFrame:
    """Return one row per listed term: ``pos, id, label``. Nothing is trimmed or deduplicated."""
    return _explode_page_items(
        pages, TERM_MENU_SELECTOR, extract_term_options(col("html"))
    )


def extract_subjects(pages: DataFrame) -> DataFrame:
    """Return one row per listed subject: ``pos, id, label``. Nothing is trimmed or deduplicated."""
    return _explode_page_items(
        pages, SUBJECT_MENU_SELECTOR, extract_subject_options(col("html"))
    )


def extract_enrollment_link(html: Column) -> Column:
    """Extract the term ``label`` and ``csv_url`` from an index page's last matching heading and link.

    The link is returned as written, not resolved against the page URL. Missing values are ''.
    """
    elements = extract_html_elements(html, ["h2", "a"])

    def find_last(tag: str, phrase: str) -> Column:
        matches = F.filter(
            elements,
            lambda element: (element["tag"] == tag) & element["text"].contains(phrase),
        )
        return try_element_at(matches, lit(-1))

    heading = coalesce(find_last("h2", ENROLLMENT_HEADING)["text"], lit(""))
    return struct(
        clean_term_label(heading).alias("label"),
        get_attribute(find_last("a", CSV_LINK_TEXT)["attrs"], "href").alias("csv_url"),
    )


def classify_cells(pages: DataFrame) -> DataFrame:
    """Return the heading and description cells of listing pages, with ``pos`` giving their order.

    Cells of ``kind`` 'heading' have a parsed ``heading``. Cells of kind 'description' have a cleaned
    ``description`` taken from the first child node only, since later nodes hold credits and format.
    """
    attrs = col("attrs")
    is_heading = has_class(attrs, HEADING_CLASS)
    cells = select_elements(pages, "td", LISTING_TABLE_SELECTOR, revisit=True)
    return cells.filter(is_heading | has_class(attrs, DESCRIPTION_CLASS)).select(
        *_page_keys(pages),
        "pos",
        when(is_heading, "heading").otherwise("description").alias("kind"),
        when(is_heading, parse_course_heading(col("text"))).alias("heading"),
        when(~is_heading, clean_description(col("first_child_text"))).alias(
            "description"
        ),
    )


def forward_fill_heading(cells: DataFrame, page_keys: list[str]) -> DataFrame:
    """Return description cells with the nearest preceding ``heading`` on their page, or null."""
    page_window = Window.partitionBy(*page_keys).orderBy("pos")
    running_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = cells.withColumn(
        "heading", last("heading", ignorenulls=True).over(running_window)
    )
    return filled.filter("kind = 'description'").drop("kind")


def extract_course_descriptions(pages: DataFrame) -> DataFrame:
    """Return one row per description: one-based ``pos, subject, number, title, description``.

    Descriptions under an invalid heading are dropped. A description before the first heading is
    kept, with '' for subject, number and title.
    """
    page_keys = _page_keys(pages)
    descriptions = forward_fill_heading(classify_cells(pages), page_keys).filter(
        "heading IS NULL OR heading.valid"
    )
    heading_columns = [
        f"coalesce(heading.{name}, '') AS {name}"
        for name in ("subject", "number", "title")
    ]
    return renumber_positions(descriptions, page_keys).selectExpr(
        *page_keys, "pos", *heading_columns, "description"
    )


def renumber_positions(df: DataFrame, page_keys: list[str]) -> DataFrame:
    """Renumber ``pos`` consecutively within each page to remove gaps left by filtering."""
    page_window = Window.partitionBy(*page_keys).orderBy("pos")
    return df.withColumn("pos", row_number().over(page_window))


def _parse_options(html: Column, menu_selector: str) -> Column:
    def parse_option(element: Column) -> Column:
        value = get_attribute(element["attrs"], "value")
        return struct(value.alias("id"), element["text"].alias("label"))

    return transform(extract_html_elements(html, "option", menu_selector), parse_option)


def _explode_page_items(
    pages: DataFrame, within: str | None, items: Column
) -> DataFrame:
    """Explode ``items`` into rows. Pages that cannot contain ``within`` skip the Python UDF."""
    html = col("html")
    candidates = pages.filter(may_contain(html, within) if within else html != "")
    return explode_numbered(candidates, "html", items)


def _page_keys(pages: DataFrame) -> list[str]:
    return [name for name in pages.columns if name != "html"]
