"""End-to-end runs that turn captures into published files and archive updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from courseloom.named_files import file_text
from courseloom.operators import documents
from courseloom.operators.skew import repartition_for_compute
from courseloom.plans import archive, compact, crawl, hosting, publish
from courseloom.plans.crawl import Crawl
from courseloom.schemas import TERM_KEY
from courseloom.sources.published import read_catalog
from courseloom.sources.tables import read_table
from courseloom.workspace import new_scratch_path


def validate_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each matched term can be published, with the reason if it cannot."""
    return crawl.validate_terms(Crawl.read(spark, data_dir))


def publish_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish term lists, subject lists and catalogs of all sites, and read the catalogs back."""
    destination = new_scratch_path(spark, "publish-all")
    publish.publish_all_terms(
        Crawl.read(spark, data_dir), destination, json_format="auto"
    )
    return documents.flatten_catalog(read_catalog(spark, destination))


def publish_latest_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each site's first listed term, and count its documents' sections and blocks."""
    destination = new_scratch_path(spark, "publish-latest")
    publish.publish_latest_terms(
        Crawl.read(spark, data_dir), destination, json_format="auto"
    )
    return read_catalog(spark, destination).select(
        *TERM_KEY,
        *documents.course_columns(),
        expr("bigint(size(course.sections)) AS n_sections"),
        expr("bigint(size(flatten(flatten(course.sections.days).blocks))) AS n_blocks"),
    )


def publish_for_hosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish under fixed file names, and count the items and sections in each indexed file."""
    destination = new_scratch_path(spark, "hosting")
    source_crawl = Crawl.read(spark, data_dir)
    hosting.publish_for_hosting(source_crawl, destination)
    entries = repartition_for_compute(
        hosting.read_indexes(source_crawl.sites, destination), "path"
    )
    text = file_text(spark, destination, "path")
    items = hosting.parse_json_items(
        text, "course struct<sections: array<struct<id: string>>>"
    )
    n_sections = (
        "aggregate(items, 0L, (total, item) -> total + size(item.course.sections))"
    )
    return entries.withColumn("items", items).selectExpr(
        *entries.columns,
        "bigint(size(items)) AS n_items",
        f"if(kind = 'catalog', {n_sections}, NULL) AS n_sections",
    )


def compact_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compacted copies of the crawl's tables, and list the retained fetch attempts."""
    destination = new_scratch_path(spark, "compacted")
    roles = compact.compact_captures(Crawl.read(spark, data_dir), destination)
    pages, downloads, lines = (
        read_table(spark, destination, name)
        for name in ("page_captures", "csv_downloads", "csv_lines")
    )
    file_sizes = lines.groupBy("file_id").agg(F.sum(length("line")).alias("n_chars"))
    attempt_columns = ["site_id", "url", "fetched_at", "http_status"]
    retained = pages.selectExpr(
        "'page'", "page_id", *attempt_columns, "length(html)"
    ).union(
        downloads.join(file_sizes, "file_id", "left").selectExpr(
            "'csv'", "file_id", *attempt_columns, "n_chars"
        )
    )
    join_keys = ["kind", "capture_id"]
    with_roles = retained.toDF(*join_keys, *attempt_columns, "n_chars").join(
        roles, join_keys
    )
    return with_roles.selectExpr(
        *join_keys, *attempt_columns, "role", "coalesce(n_chars, 0) AS n_chars"
    )


def merge_terms_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the archive, merge in the crawl's valid terms, and report each term's outcome."""
    enrollment = read_table(spark, data_dir, "enrollment")
    table = archive.open_archive(enrollment, new_scratch_path(spark, "archive"))
    return archive.merge_terms_into_archive(Crawl.read(spark, data_dir), table)


def upsert_seat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the seat counts, upsert the latest polls, and report each section's outcome."""
    enrollment = read_table(spark, data_dir, "enrollment")
    table = archive.open_seat_counts(enrollment, new_scratch_path(spark, "seat-counts"))
    return archive.upsert_seat_counts(read_table(spark, data_dir, "seat_polls"), table)
