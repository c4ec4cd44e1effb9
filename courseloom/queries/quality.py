"""Data quality checks on the archive and change detection between crawls."""

from pyspark.sql import DataFrame, SparkSession

from courseloom.plans.crawl import Crawl, LoadedTerms
from courseloom.reports import changes, freshness, quality
from courseloom.sources.tables import read_table


def enrollment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate records, missing keys and silently defaulted values per term."""
    return quality.enrollment_quality_report(read_table(spark, data_dir, "enrollment"))


def catalog_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sections that the catalog omits, lists without meetings or duplicates."""
    return quality.catalog_defects(read_table(spark, data_dir, "enrollment"))


def description_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag courses with missing, blank, duplicate, conflicting or unused descriptions."""
    return quality.description_coverage(
        read_table(spark, data_dir, "enrollment"),
        read_table(spark, data_dir, "course_desc"),
    )


def reconcile_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CSV titles with the full listing page titles for the crawl's valid terms."""
    crawl = Crawl.read(spark, data_dir)
    terms = LoadedTerms(crawl, crawl.inputs())
    return quality.reconcile_titles(terms.enrollment(), terms.descriptions())


def term_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each matched term's capture times and how many captures are stale fallbacks."""
    crawl = Crawl.read(spark, data_dir)
    return freshness.term_freshness(
        crawl.inputs(), crawl.page_captures, crawl.csv_downloads
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each download's header with the required columns and the previous download."""
    return changes.csv_header_drift(
        read_table(spark, data_dir, "csv_downloads"),
        read_table(spark, data_dir, "csv_lines"),
    )


def csv_download_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sections added, dropped or with changed counts or meetings between downloads."""
    return changes.csv_download_diff(
        read_table(spark, data_dir, "csv_downloads"),
        read_table(spark, data_dir, "csv_lines"),
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courses added, removed or changed between captures of a listing page."""
    return changes.listing_changes(read_table(spark, data_dir, "page_captures"))
