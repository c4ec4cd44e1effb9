"""Queries that extract data from captured pages and resolve which pages a run needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_entries, sort_array

from courseloom.functions.urls import get_query_parameter
from courseloom.operators import captures, extract, navigation
from courseloom.plans import load
from courseloom.plans.crawl import Crawl
from courseloom.sinks.json_files import write_subjects, write_terms
from courseloom.sources.published import read_subjects, read_terms
from courseloom.sources.tables import read_table_repartitioned, read_table
from courseloom.workspace import new_scratch_path


def current_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fetched URL's current capture (used by all jobs), attempts and failures."""
    return captures.build_capture_report(
        read_table(spark, data_dir, "page_captures"),
        read_table(spark, data_dir, "csv_downloads"),
    )


def select_page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link in the ``pages`` table, with its text and its attributes sorted by name."""
    links = extract.select_elements(
        read_table_repartitioned(spark, data_dir, "pages"), "a"
    )
    attrs = sort_array(map_entries("attrs")).cast(
        "array<struct<name:string,value:string>>"
    )
    return links.select(
        "page_id", "pos", attrs.alias("attrs"), "text", "first_child_text"
    )


def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the term options from every successful capture."""
    return extract.extract_terms(_read_successful_pages(spark, data_dir).drop("url"))


def extract_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subject options from every successful capture, with the term id from its URL."""
    pages = _read_successful_pages(spark, data_dir)
    pages_with_term = pages.withColumn(
        "term_id", get_query_parameter(col("url"), extract.TERM_PARAMETER)
    )
    return extract.extract_subjects(pages_with_term.drop("url"))


def classify_listing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heading and description cells of every successful capture, with parsed headings."""
    cells = extract.classify_cells(_read_successful_pages(spark, data_dir))
    return extract.renumber_positions(cells, ["page_id"]).select(
        "page_id", "pos", "kind", "heading.*"
    )


def extract_course_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the course descriptions from every successful capture."""
    return extract.extract_course_descriptions(
        _read_successful_pages(spark, data_dir).drop("url")
    )


def extract_enrollment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the term label and CSV link from each site's enrollment index pages."""
    return navigation.get_enrollment_links(*_load_sites_and_site_map(spark, data_dir))


def last_link_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate CSV links, keeping the last one for each site and term label."""
    return navigation.last_link_per_label(extract_enrollment_links(spark, data_dir))


def latest_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's first listed term, or an error if it lists none."""
    return navigation.latest_term(
        navigation.term_lists(*_load_sites_and_site_map(spark, data_dir))
    )


def match_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms to process: the listed terms that have a CSV link."""
    crawl = Crawl.read(spark, data_dir)
    return navigation.match_site_terms(crawl.sites, crawl.site_map)


def resolve_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every page and CSV a run needs with its capture, so that missing ones can be fetched."""
    crawl = Crawl.read(spark, data_dir)
    return navigation.build_run_manifest(
        crawl.sites, crawl.site_map, crawl.csv_downloads
    )


def export_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each site's term list, and read the lists back."""
    destination = new_scratch_path(spark, "export-terms")
    write_terms(
        navigation.term_lists(*_load_sites_and_site_map(spark, data_dir)), destination
    )
    return read_terms(spark, destination)


def export_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each matched term's subject list, and read the lists back."""
    destination = new_scratch_path(spark, "export-subjects")
    crawl = Crawl.read(spark, data_dir)
    subject_lists = navigation.with_subject_lists(
        crawl.matched_terms(), crawl.sites, crawl.site_map
    )
    write_subjects(subject_lists, destination)
    return read_subjects(spark, destination)


def load_course_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the descriptions from each matched term's listing pages, and read the table back."""
    destination = new_scratch_path(spark, "load-descriptions")
    return load.load_course_descriptions(Crawl.read(spark, data_dir), destination)


def _read_successful_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = captures.filter_successful(
        read_table_repartitioned(spark, data_dir, "page_captures")
    )
    return pages.select("site_id", "page_id", "url", "html")


def _load_sites_and_site_map(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the sites and an unmaterialized site map, for queries that use the map only once."""
    site_map = navigation.build_site_map(read_table(spark, data_dir, "page_captures"))
    return read_table(spark, data_dir, "sites"), site_map
