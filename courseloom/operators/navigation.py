"""Site navigation: resolving terms, their CSV links, their subjects and the subjects' listings.

A scraper would fetch these pages sequentially. Here the captures are read once into a site map,
and each navigation step is a join against it, for all sites at once.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from courseloom.functions.elements import may_contain
from courseloom.functions.urls import build_catalog_page_url
from courseloom.operators import extract
from courseloom.operators.captures import (
    get_current_captures,
    resolve_manifest,
    with_html,
)
from courseloom.operators.columns import explode_numbered
from courseloom.operators.extract import (
    INDEX_PHRASES,
    SUBJECT_MENU_SELECTOR,
    TERM_MENU_SELECTOR,
)
from courseloom.schemas import SITE_URL_KEY, TERM_KEY
from courseloom.workspace import materialize


def build_site_map(page_captures: DataFrame) -> DataFrame:
    """Return each URL's current ``page_id`` with its ``terms``, ``subjects`` and ``link``.

    Listing pages make up most of a crawl and have none of these. Their HTML is dropped during the
    scan, so it is neither shuffled nor parsed.
    """

    def html_if_matches(*selectors: str, phrases: Collection[str] = ()) -> Column:
        return when(may_contain(col("html"), *selectors, phrases=phrases), col("html"))

    navigation_html = html_if_matches(
        TERM_MENU_SELECTOR, SUBJECT_MENU_SELECTOR, phrases=INDEX_PHRASES
    )
    current_captures = get_current_captures(
        page_captures.withColumn("html", navigation_html), "page_id", "html"
    )
    return current_captures.select(
        *SITE_URL_KEY,
        "page_id",
        extract.extract_term_options(html_if_matches(TERM_MENU_SELECTOR)).alias(
            "terms"
        ),
        extract.extract_subject_options(html_if_matches(SUBJECT_MENU_SELECTOR)).alias(
            "subjects"
        ),
        extract.extract_enrollment_link(html_if_matches(phrases=INDEX_PHRASES)).alias(
            "link"
        ),
    )


def build_page_manifest(page_keys: DataFrame) -> DataFrame:
    """Add the ``url`` of each row's catalog page, built from its ``catalog_url``.

    Rows with ``term_id`` and ``subject_id`` map to a listing page, rows with only ``term_id`` to
    that term's subject page, and rows with neither to the site's term page.
    """
    term_id, subject_id = (
        col(name) if name in page_keys.columns else lit("")
        for name in ("term_id", "subject_id")
    )
    return page_keys.withColumn(
        "url", build_catalog_page_url(col("catalog_url"), term_id, subject_id)
    )


def build_index_manifest(sites: DataFrame) -> DataFrame:
    """Return the ``url`` and 1-based ``index_pos`` of each enrollment index page."""
    exploded = sites.select("site_id", posexplode("index_urls"))
    return exploded.selectExpr("site_id", "pos + 1 AS index_pos", "col AS url")


def term_lists(sites: DataFrame, site_map: DataFrame) -> DataFrame:
    """Return each site's ``terms`` in page order, or an empty list if its term page is missing."""
    term_pages = resolve_manifest(
        build_page_manifest(sites), site_map.select(*SITE_URL_KEY, "terms")
    )
    return term_pages.selectExpr("site_id", "coalesce(terms, array()) AS terms")


def latest_term(terms: DataFrame) -> DataFrame:
    """Return each site's latest term (first listed, not largest id), or an ``error`` if none."""
    return terms.selectExpr(
        "site_id",
        "get(terms, 0).id AS term_id",
        "get(terms, 0).label AS label",
        "CASE WHEN size(terms) = 0 THEN 'no_terms' END AS error",
    )


def get_enrollment_links(sites: DataFrame, site_map: DataFrame) -> DataFrame:
    """Return the term ``label`` and ``csv_url`` of each index page; '' if the page is missing."""
    index_pages = resolve_manifest(
        build_index_manifest(sites), site_map.select(*SITE_URL_KEY, "link")
    )
    return index_pages.select("site_id", "index_pos", "link.*").fillna("")


def last_link_per_label(links: DataFrame) -> DataFrame:
    """Deduplicate links by site and label, keeping the ``csv_url`` from the last index page."""
    return links.groupBy("site_id", "label").agg(
        max_by("csv_url", "index_pos").alias("csv_url")
    )


def match_terms(links: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each site's listed terms to its CSV links on an exact label match."""
    term_options = explode_numbered(terms, "terms").withColumnRenamed("id", "term_id")
    matched = term_options.join(last_link_per_label(links), ["site_id", "label"])
    return matched.select("site_id", "pos", "term_id", "label", "csv_url")


def match_site_terms(sites: DataFrame, site_map: DataFrame) -> DataFrame:
    """Apply ``match_terms`` to each site's own term page and index pages."""
    return match_terms(
        get_enrollment_links(sites, site_map), term_lists(sites, site_map)
    )


def deduplicate_terms(matches: DataFrame) -> DataFrame:
    """Return one row per matched term, keeping the ``csv_url`` of its last menu option."""
    return matches.groupBy(*TERM_KEY).agg(max_by("csv_url", "pos").alias("csv_url"))


def with_subject_lists(
    terms: DataFrame, sites: DataFrame, site_map: DataFrame
) -> DataFrame:
    """Add each term's ``subjects`` in page order, and the ``subject_page_id`` they came from.

    The list is empty if the subject page is missing.
    """
    terms_with_url = terms.join(
        sites.select("site_id", "catalog_url"), "site_id", "left"
    )
    pages = site_map.select(*SITE_URL_KEY, "page_id", "subjects")
    return resolve_manifest(build_page_manifest(terms_with_url), pages).selectExpr(
        *terms_with_url.columns,
        "page_id AS subject_page_id",
        "coalesce(subjects, array()) AS subjects",
    )


def build_listing_manifest(subjects: DataFrame) -> DataFrame:
    """Explode ``with_subject_lists`` output into ``pos``, ``subject_id``, ``label`` and ``url``.

    A term without subjects keeps one row, in which these columns are null.
    """
    subject_options = explode_numbered(subjects, "subjects", outer=True)
    manifest = build_page_manifest(
        subject_options.withColumnRenamed("id", "subject_id")
    )
    return manifest.withColumn("url", when(isnotnull("pos"), col("url")))


def resolve_pages(terms: DataFrame, sites: DataFrame, site_map: DataFrame) -> DataFrame:
    """Extend ``with_subject_lists`` with ``listing_page_ids``: one per subject, null if missing.

    ``missing_listings`` counts those nulls. A term's list is bounded by the size of a page's menu.
    """
    manifest = build_listing_manifest(with_subject_lists(terms, sites, site_map))
    listings = resolve_manifest(manifest, site_map.select(*SITE_URL_KEY, "page_id"))
    subject = struct(col("subject_id").alias("id"), "label").alias("subject")
    entry = when(isnotnull("pos"), struct("pos", subject, "page_id"))
    grouped_by_term = listings.groupBy(*terms.columns, "subject_page_id")
    return grouped_by_term.agg(
        sort_array(collect_set(entry)).alias("entries")
    ).selectExpr(
        *terms.columns,
        "subject_page_id",
        "entries.subject AS subjects",
        "entries.page_id AS listing_page_ids",
        "bigint(size(filter(entries, entry -> entry.page_id IS NULL))) AS missing_listings",
    )


def get_term_descriptions(
    resolved_terms: DataFrame, page_captures: DataFrame
) -> DataFrame:
    """Extract descriptions from ``resolve_pages`` listings, indexed by ``subject_pos`` and ``pos``.

    A subject that is listed twice yields its descriptions twice.
    """
    exploded = resolved_terms.select(*TERM_KEY, posexplode("listing_page_ids"))
    listing_pages = exploded.selectExpr(
        *TERM_KEY, "pos + 1 AS subject_pos", "col AS page_id"
    )
    return extract.extract_course_descriptions(
        with_html(listing_pages, page_captures)
    ).drop("page_id")


def build_run_manifest(
    sites: DataFrame, site_map: DataFrame, csv_downloads: DataFrame
) -> DataFrame:
    """Return every page and CSV that a run requires, with its ``kind`` and ``capture_id``.

    A missing listing or CSV is ``fatal`` for its term. Other missing pages are treated as empty.
    """
    matches = match_site_terms(sites, site_map).select(*TERM_KEY, "csv_url").distinct()
    terms = materialize(with_subject_lists(matches, sites, site_map))
    urls_by_kind = {
        "terms": build_page_manifest(sites),
        "index": build_index_manifest(sites),
        "csv": terms.withColumnRenamed("csv_url", "url"),
        "subjects": build_page_manifest(terms),
        "listing": build_listing_manifest(terms),
    }
    tagged_urls = [
        urls.selectExpr("site_id", f"'{kind}' AS kind", "url")
        for kind, urls in urls_by_kind.items()
    ]
    manifest = (
        reduce(DataFrame.unionByName, tagged_urls).filter("url IS NOT NULL").distinct()
    )
    with_pages = resolve_manifest(manifest, site_map.select(*SITE_URL_KEY, "page_id"))
    resolved = resolve_manifest(
        with_pages, get_current_captures(csv_downloads, "file_id")
    )
    return resolved.selectExpr(
        *manifest.columns, "if(kind = 'csv', file_id, page_id) AS capture_id"
    ).withColumn("fatal", expr("kind IN ('listing', 'csv') AND capture_id IS NULL"))
