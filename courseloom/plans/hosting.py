"""Publish under fixed file names, so that clients can locate every file on a static host.

Each site gets ``<site_id>/terms.json``, for each valid term ``subjects_<term_id>.json`` and
``catalog_<term_id>.json``, and ``index.json``, which lists them. Each file is one JSON array.
Term ids are percent-encoded in file names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from courseloom.functions.documents import to_document_json
from courseloom.functions.urls import percent_encode
from courseloom.named_files import file_text, write_files
from courseloom.operators.documents import build_course_document
from courseloom.operators.normalize import course_id
from courseloom.operators.skew import repartition_for_compute
from courseloom.plans.crawl import Crawl, LoadedTerms, build_status_report
from courseloom.plans.publish import status_table
from courseloom.schemas import TERM_KEY
from courseloom.workspace import run_concurrently, materialize

_JSON_ARRAY_DELIMITERS = ("[", ",", "]")
_INDEX_ENTRY_SCHEMA = "kind string, term_id string, path string, format string"


def publish_for_hosting(crawl: Crawl, destination: str) -> DataFrame:
    """Publish each site's term list and valid terms, then its index. Returns each term's status.

    A term that fails validation or is no longer listed keeps its existing files and index entries.
    """
    spark = crawl.sites.sparkSession
    terms = LoadedTerms(crawl, crawl.inputs())
    report = build_status_report(terms.checked)

    def write_lists(lists: DataFrame, kind: str) -> None:
        write_files(
            _with_file_path(lists, kind),
            destination,
            "path",
            to_document_json(col(kind)),
        )

    def write_catalogs() -> None:
        courses = terms.courses().unionByName(
            terms.sound.select(*TERM_KEY), allowMissingColumns=True
        )
        course_json = to_document_json(struct(build_course_document().alias("course")))
        text = when(isnotnull("sections"), course_json)
        write_files(
            _with_file_path(courses, "catalog"),
            destination,
            course_id(),
            text,
            _JSON_ARRAY_DELIMITERS,
        )

    run_concurrently(
        spark,
        write_catalogs,
        lambda: write_lists(crawl.term_lists(), "terms"),
        lambda: write_lists(terms.sound, "subjects"),
        lambda: status_table(spark, destination).replace(report),
    )
    _update_indexes(crawl.sites, terms.sound, destination)
    return report


def read_indexes(sites: DataFrame, destination: str) -> DataFrame:
    """Return ``site_id, kind, term_id, path, format`` for each file in the sites' indexes."""
    text = file_text(sites.sparkSession, destination, "path")
    indexes = repartition_for_compute(
        _with_file_path(sites.select("site_id"), "index"), "path"
    )
    return indexes.select(
        "site_id", inline(parse_json_items(text, _INDEX_ENTRY_SCHEMA))
    )


def parse_json_items(text: Column, schema: str) -> Column:
    """Parse a published file's text into an array of structs. Malformed JSON fails the job."""
    return from_json(text, f"array<struct<{schema}>>", {"mode": "FAILFAST"})


def _update_indexes(sites: DataFrame, terms: DataFrame, destination: str) -> None:
    entries = read_indexes(sites, destination)
    site_keys = sites.selectExpr("site_id", "string(NULL) AS term_id")
    for keys, kind in [(site_keys, "terms"), (terms, "subjects"), (terms, "catalog")]:
        file_paths = _with_file_path(keys.select(*TERM_KEY), kind)
        new_entries = file_paths.withColumns(
            {"kind": lit(kind), "format": lit("array")}
        )
        entries = entries.unionByName(new_entries)
    entry_json = to_document_json(struct("kind", "term_id", "path", "format")).alias(
        "entry"
    )
    distinct_entries = materialize(entries.select("site_id", entry_json).distinct())
    write_files(
        _with_file_path(distinct_entries, "index"),
        destination,
        "entry",
        "entry",
        _JSON_ARRAY_DELIMITERS,
    )


def _with_file_path(df: DataFrame, kind: str) -> DataFrame:
    """Add a ``path`` column with each row's relative file path for the given ``kind``."""
    file_stem = lit(kind)
    if kind in ("subjects", "catalog"):
        file_stem = concat(file_stem, lit("_"), percent_encode(col("term_id")))
    return df.withColumn("path", concat("site_id", lit("/"), file_stem, lit(".json")))
