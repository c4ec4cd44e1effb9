"""Incremental updates to the enrollment archive and seat count tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
)

from courseloom.operators.normalize import HAS_REGISTRATION
from courseloom.operators.polls import COUNTS, latest_polls, usable_polls
from courseloom.plans.crawl import Crawl, LoadedTerms
from courseloom.schemas import POLL_SCHEMA, REGISTRATION_KEY, TABLE_SCHEMAS, TERM_KEY
from courseloom.sinks.stored_table import VersionedTable


def open_archive(enrollment: DataFrame, destination: str) -> VersionedTable:
    """Open the archive of all loaded terms, initializing it from ``enrollment`` if it is missing."""
    spark = enrollment.sparkSession
    table = VersionedTable(
        spark, f"{destination}/archive", TABLE_SCHEMAS["enrollment"], TERM_KEY
    )
    if not table.exists():
        table.overwrite(enrollment)
    return table


def merge_terms_into_archive(crawl: Crawl, archive: VersionedTable) -> DataFrame:
    """Overwrite each of the crawl's valid terms in the archive, leaving other terms unchanged.

    A valid term is overwritten even if it now has no records.

    Returns the row, CRN and enrollment counts of every term in the merged archive, with its
    ``outcome``: 'replaced', 'inserted' or 'kept'.
    """
    archived_terms = archive.read().selectExpr(*TERM_KEY, "true AS archived").distinct()
    terms = LoadedTerms(crawl, crawl.inputs())
    archive.replace(terms.enrollment(), keys=terms.sound)

    term_counts = (
        archive.read()
        .groupBy(*TERM_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("crn").alias("n_crns"),
            F.sum(coalesce("current_enrollment", lit(0))).alias("enrolled"),
        )
    )
    loaded_terms = terms.sound.selectExpr(*TERM_KEY, "true AS loaded")
    outcome = """CASE
        WHEN loaded AND archived THEN 'replaced'
        WHEN loaded THEN 'inserted'
        ELSE 'kept' END AS outcome"""
    flagged = term_counts.join(archived_terms, TERM_KEY, "left").join(
        loaded_terms, TERM_KEY, "left"
    )
    return flagged.selectExpr(*TERM_KEY, outcome, "n_rows", "n_crns", "enrolled")


def open_seat_counts(enrollment: DataFrame, destination: str) -> VersionedTable:
    """Open the table of seat counts per section, which also records their source poll, if any.

    A missing table is initialized with each section's maximum counts in ``enrollment``.
    """
    table = VersionedTable(
        enrollment.sparkSession,
        f"{destination}/seat_counts",
        POLL_SCHEMA,
        REGISTRATION_KEY,
    )
    if not table.exists():
        sections = enrollment.filter(HAS_REGISTRATION).groupBy(*REGISTRATION_KEY)
        counts = sections.agg(*[F.max(name).alias(name) for name in COUNTS])
        table.overwrite(
            counts.withColumns({"poll_id": lit(None), "polled_at": lit(None)})
        )
    return table


def upsert_seat_counts(seat_polls: DataFrame, seat_counts: VersionedTable) -> DataFrame:
    """Upsert each section's latest usable poll, unless the table already has a newer one.

    Returns the whole table with each row's ``outcome``: 'inserted', 'updated' if a count has
    changed, or 'unchanged'.
    """
    poll_state = struct("polled_at", "poll_id", *COUNTS)
    existing = seat_counts.read().select(*REGISTRATION_KEY, poll_state.alias("stored"))
    incoming = latest_polls(usable_polls(seat_polls)).join(
        existing, REGISTRATION_KEY, "left"
    )
    seat_counts.replace(
        incoming.filter(isnull("stored") | (poll_state > col("stored")))
    )

    outcome = """CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN max_enrollment <=> stored.max_enrollment
            AND current_enrollment <=> stored.current_enrollment THEN 'unchanged'
        ELSE 'updated' END AS outcome"""
    merged = seat_counts.read().join(existing, REGISTRATION_KEY, "left")
    return merged.selectExpr(*REGISTRATION_KEY, *COUNTS, "polled_at", outcome)
