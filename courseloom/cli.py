"""Command-line interface: ``python -m courseloom <command>``, or ``__main__.py`` via spark-submit."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from courseloom import queries
from courseloom.plans import (
    archive,
    backfill,
    compact,
    hosting,
    load,
    publish,
    raw_files,
)
from courseloom.plans.crawl import Crawl
from courseloom.schemas import TABLE_SCHEMAS
from courseloom.session import get_session
from courseloom.sinks.json_files import FORMATS, write_json
from courseloom.sources.tables import read_table
from courseloom.streaming import feeds

_SHARED_OPTIONS = {
    "--sites": {"type": int, "nargs": "+", "help": "only these site ids"},
    "--format": {
        "choices": FORMATS,
        "default": "array",
        "help": "one JSON array per key (the default), JSON Lines, or lines only for large keys",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Master, resources and ``spark.checkpoint.dir`` come from spark-submit."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, query in queries.get_query_registry().items():
            print(f"{name:30}{_get_docstring_summary(query)}")
    else:
        options.run(SparkSession.getActiveSession() or get_session(), options)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish term lists, subject lists and catalogs from a crawl."""
    _print_status_counts(
        publish.publish_all_terms(
            _read_crawl(spark, options), options.out, options.format
        ),
        "status",
    )


def _publish_files(spark: SparkSession, options: Namespace) -> None:
    """Publish all outputs from an indexed directory of captured HTML and CSV files."""
    sites = read_table(spark, options.data, "sites")
    sites = (
        sites.filter(sites["site_id"].isin(options.sites)) if options.sites else sites
    )
    report = raw_files.publish_from_files(
        sites, options.captures, options.out, options.format
    )
    _print_status_counts(report, "status")


def _publish_static(spark: SparkSession, options: Namespace) -> None:
    """Publish under fixed file names, with an index per site, for static hosting."""
    _print_status_counts(
        hosting.publish_for_hosting(_read_crawl(spark, options), options.out), "status"
    )


def _publish_latest(spark: SparkSession, options: Namespace) -> None:
    """Publish only the term that each site lists first."""
    report = publish.publish_latest_terms(
        _read_crawl(spark, options), options.out, options.format
    )
    _print_status_counts(report, "status")


def _publish_term(spark: SparkSession, options: Namespace) -> None:
    """Publish one term from a given enrollment file, whether or not a page links to it."""
    term_rows = [(options.site, options.term, options.csv_url)]
    terms = spark.createDataFrame(
        term_rows, "site_id bigint, term_id string, csv_url string"
    )
    crawl = Crawl.read(spark, options.data).of_sites([options.site])
    _print_status_counts(
        publish.publish_terms(crawl, terms, options.out, options.format), "status"
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Republish only the terms whose captures have changed."""
    outcomes = publish.refresh_changed_terms(
        _read_crawl(spark, options), options.out, options.format
    )
    _print_status_counts(outcomes, "outcome")


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the archived terms that no previous run has completed."""
    tables = [
        read_table(spark, options.data, name) for name in ("enrollment", "course_desc")
    ]
    print(
        f"published: {backfill.backfill_catalogs(*tables, options.out, options.format)}"
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load a crawl's enrollment records and course descriptions into tables."""
    crawl = _read_crawl(spark, options)
    records = load.load_enrollment_csv(
        crawl.csv_downloads, crawl.csv_lines, options.out
    )
    print(f"records: {records.count()}")
    print(f"descriptions: {load.load_course_descriptions(crawl, options.out).count()}")
    _print_status_counts(load.rejected_files_table(spark, options.out).read(), "reason")


def _load_multiline(spark: SparkSession, options: Namespace) -> None:
    """Load the records of all downloads, allowing multiline quoted fields."""
    lines = read_table(spark, options.data, "csv_lines")
    _print_status_counts(load.load_multiline_csv(lines, options.out), "status")


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Copy the crawl's tables, dropping unchanged refetches and superseded failures."""
    _print_status_counts(
        compact.compact_captures(Crawl.read(spark, options.data), options.out), "role"
    )


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Quarantine every CSV line that prevents a download from loading."""
    lines = read_table(spark, options.data, "csv_lines")
    _print_status_counts(load.quarantine_csv_lines(lines, options.out), "reason")


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a crawl's valid terms into the archive table, initialized from ``enrollment``."""
    table = archive.open_archive(
        read_table(spark, options.data, "enrollment"), options.out
    )
    _print_status_counts(
        archive.merge_terms_into_archive(_read_crawl(spark, options), table), "outcome"
    )


def _update_seats(spark: SparkSession, options: Namespace) -> None:
    """Upsert the latest polls into the seat counts table, initialized from ``enrollment``."""
    table = archive.open_seat_counts(
        read_table(spark, options.data, "enrollment"), options.out
    )
    polls = read_table(spark, options.data, "seat_polls")
    _print_status_counts(archive.upsert_seat_counts(polls, table), "outcome")


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export an input table as sorted JSON, partitioned by key."""
    table = read_table(spark, options.data, options.table)
    partition_keys = options.split_by
    sort_keys = options.order_by
    _print_status_counts(
        write_json(
            table, options.out, partition_keys, sort_keys, json_format=options.format
        ),
        "format",
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job = feeds.open_job(spark, options.name, options.data, options.out)
    job.start(options.every).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Write the result of a predefined query as Parquet. The output path must not exist yet."""
    queries.get_query_registry()[options.name](spark, options.data).write.parquet(
        options.out
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="courseloom", description="Course catalog jobs for Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *shared_options: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument("--out", required=True, help="destination folder")
        for option in shared_options:
            command.add_argument(option, **_SHARED_OPTIONS[option])
        command.set_defaults(run=handler)
        return command

    add_command("publish", _publish, "--sites", "--format")
    add_command("publish-latest", _publish_latest, "--sites", "--format")
    add_command("publish-static", _publish_static, "--sites")
    files_parser = add_command("publish-files", _publish_files, "--sites", "--format")
    files_parser.add_argument(
        "--captures", required=True, help="folder of pages/, csv/ and index.parquet"
    )
    add_command("refresh", _refresh, "--sites", "--format")
    add_command("backfill", _backfill, "--format")
    add_command("load", _load, "--sites")
    add_command("load-multiline", _load_multiline)
    add_command("merge", _merge, "--sites")
    add_command("compact", _compact)
    add_command("quarantine", _quarantine)
    add_command("update-seats", _update_seats)

    term_parser = add_command("publish-term", _publish_term, "--format")
    term_parser.add_argument("--site", type=int, required=True)
    term_parser.add_argument("--term", required=True)
    term_parser.add_argument("--csv-url", required=True)

    export_parser = add_command("export", _export, "--format")
    export_parser.add_argument("table", choices=TABLE_SCHEMAS)
    export_parser.add_argument("--split-by", nargs="+", required=True, metavar="COLUMN")
    export_parser.add_argument("--order-by", nargs="+", required=True, metavar="COLUMN")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=feeds.JOBS)
    stream_parser.add_argument(
        "--every", help='keep running with this interval, such as "1 minute"'
    )

    add_command("query", _query).add_argument(
        "name", choices=queries.get_query_registry(), metavar="name"
    )
    return parser


def _read_crawl(spark: SparkSession, options: Namespace) -> Crawl:
    crawl = Crawl.read(spark, options.data)
    return crawl.of_sites(options.sites) if options.sites else crawl


def _print_status_counts(report: DataFrame, status_column: str) -> None:
    """Print the row count for each value of a low-cardinality status column."""
    for value, count in sorted(report.groupBy(status_column).count().collect()):
        print(f"{value}: {count}")


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")
