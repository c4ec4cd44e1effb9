"""Discover the terms in a crawl, resolve their inputs, and validate and load them."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courseloom.operators import enrollment_csv, navigation
from courseloom.operators.captures import get_current_captures, resolve_manifest
from courseloom.operators.documents import build_compact_catalog
from courseloom.schemas import COURSE_CODE_KEY, TERM_KEY
from courseloom.sources.tables import read_table
from courseloom.workspace import materialize, stage_as_parquet


@dataclass(frozen=True)
class Crawl:
    """The sites to process and everything that was fetched from them."""

    sites: DataFrame
    page_captures: DataFrame
    csv_downloads: DataFrame
    csv_lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Crawl":
        """Read a crawl from the tables under ``data_dir``."""
        table_names = ["sites", "page_captures", "csv_downloads", "csv_lines"]
        return cls(*[read_table(spark, data_dir, name) for name in table_names])

    def fetched_before(self, cutoff: datetime) -> "Crawl":
        """Filter the crawl to captures fetched before ``cutoff``, to reproduce an earlier run."""
        is_before_cutoff = col("fetched_at") < cutoff
        return replace(
            self,
            page_captures=self.page_captures.filter(is_before_cutoff),
            csv_downloads=self.csv_downloads.filter(is_before_cutoff),
        )

    def of_sites(self, site_ids: list[int]) -> "Crawl":
        """Filter the crawl to the given sites. The predicate is pushed down to the scans."""
        site_filter = col("site_id").isin(site_ids)
        return replace(
            self,
            sites=self.sites.filter(site_filter),
            page_captures=self.page_captures.filter(site_filter),
            csv_downloads=self.csv_downloads.filter(site_filter),
        )

    @cached_property
    def site_map(self) -> DataFrame:
        """The result of ``navigation.build_site_map`` for the page captures, computed once."""
        return stage_as_parquet(navigation.build_site_map(self.page_captures))

    def term_lists(self) -> DataFrame:
        """Return each site's listed terms."""
        return navigation.term_lists(self.sites, self.site_map)

    def matched_terms(self) -> DataFrame:
        """Return ``site_id, term_id, csv_url`` for the terms that have an enrollment file."""
        return navigation.deduplicate_terms(
            navigation.match_site_terms(self.sites, self.site_map)
        )

    def inputs(self, terms: DataFrame | None = None) -> DataFrame:
        """Resolve each term's input captures: ``resolve_pages`` output plus the CSV's ``file_id``.

        ``terms`` defaults to the matched terms. No listing or CSV is parsed, so this is a cheap
        way to detect changes.
        """
        terms = (
            self.matched_terms()
            if terms is None
            else terms.select(*TERM_KEY, "csv_url")
        )
        with_pages = navigation.resolve_pages(terms, self.sites, self.site_map)
        manifest = with_pages.withColumn("url", col("csv_url"))
        resolved = resolve_manifest(
            manifest, get_current_captures(self.csv_downloads, "file_id")
        )
        return stage_as_parquet(resolved.drop("url"))


class LoadedTerms:
    """Terms from ``Crawl.inputs`` whose listings and enrollment file have been validated.

    ``checked`` holds every term with its ``status``, and ``sound`` the valid ones (status 'ok').
    """

    def __init__(self, crawl: Crawl, inputs: DataFrame):
        self._page_captures = crawl.page_captures
        self._lines = materialize(_parse_enrollment_lines(crawl, inputs).drop("line"))
        self.checked = stage_as_parquet(_with_status(inputs, self._lines))
        self.sound = self.checked.filter("status = 'ok'")

    def enrollment(self) -> DataFrame:
        """Return the records of the valid terms, with the schema of the ``enrollment`` table."""
        records = enrollment_csv.get_file_records(
            self.sound.select(*TERM_KEY, "file_id"), self._lines
        )
        return records.drop("file_id", "line_no")

    def descriptions(self) -> DataFrame:
        """Return the descriptions on the valid terms' listing pages, with titles and positions."""
        return navigation.get_term_descriptions(self.sound, self._page_captures)

    def courses(self) -> DataFrame:
        """Apply ``build_compact_catalog`` to the valid terms. Each listing is parsed once."""
        descriptions = materialize(
            self.descriptions().select(*COURSE_CODE_KEY, "description")
        )
        return build_compact_catalog(self.enrollment(), descriptions)


def validate_terms(crawl: Crawl) -> DataFrame:
    """Return the status report for all matched terms, without materializing the parsed lines."""
    inputs = crawl.inputs()
    return build_status_report(
        _with_status(inputs, _parse_enrollment_lines(crawl, inputs))
    )


def build_status_report(checked_terms: DataFrame) -> DataFrame:
    """Report each term's inputs and status: the first error that blocks publishing, or 'ok'."""
    return checked_terms.selectExpr(
        *TERM_KEY,
        "csv_url",
        "bigint(size(subjects)) AS n_subjects",
        "missing_listings",
        "file_id",
        "status",
    )


def _parse_enrollment_lines(crawl: Crawl, inputs: DataFrame) -> DataFrame:
    with_all_listings = inputs.filter("missing_listings = 0")
    return enrollment_csv.bind_enrollment_columns(crawl.csv_lines, with_all_listings)


def _with_status(inputs: DataFrame, lines: DataFrame) -> DataFrame:
    status = """CASE
        WHEN missing_listings > 0 THEN 'missing_listing'
        WHEN file_id IS NULL THEN 'missing_csv'
        WHEN reason = 'bad_header' THEN 'bad_header'
        WHEN reason IS NOT NULL THEN 'corrupt_csv'
        ELSE 'ok' END AS status"""
    return enrollment_csv.validate_files(inputs, lines).selectExpr(
        *inputs.columns, status
    )
