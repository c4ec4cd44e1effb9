"""Queries that repair, parse, validate and load the enrollment CSV downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courseloom.functions import csv_text
from courseloom.operators import enrollment_csv
from courseloom.plans import load
from courseloom.sources.tables import read_table
from courseloom.workspace import new_scratch_path


def repair_csv_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stray quotes from every line, and count how many were removed."""
    lines = read_table(spark, data_dir, "csv_lines")
    return lines.withColumn(
        "repaired", csv_text.repair_csv_quotes(col("line"))
    ).selectExpr(
        "file_id",
        "line_no",
        "repaired",
        "octet_length(line) - octet_length(repaired) AS removed",
    )


def parse_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line into fields using its file's header, or flag it as corrupt."""
    return enrollment_csv.parse_csv_lines(read_table(spark, data_dir, "csv_lines"))


def bind_enrollment_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid data line as typed columns, even from files that fail validation."""
    typed_lines = enrollment_csv.bind_enrollment_columns(
        read_table(spark, data_dir, "csv_lines")
    )
    valid_lines = typed_lines.filter("NOT is_header AND reason IS NULL")
    return valid_lines.select("file_id", "line_no", *enrollment_csv.RECORD_COLUMNS)


def load_enrollment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records of each URL's current download, and read the table back."""
    return load.load_enrollment_csv(
        read_table(spark, data_dir, "csv_downloads"),
        read_table(spark, data_dir, "csv_lines"),
        new_scratch_path(spark, "load-enrollment"),
    )


def load_multiline_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all downloads, allowing multiline quoted fields, and return each record's status."""
    lines = read_table(spark, data_dir, "csv_lines")
    return load.load_multiline_csv(lines, new_scratch_path(spark, "load-multiline"))


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line that prevents a download from loading, and read the table back."""
    lines = read_table(spark, data_dir, "csv_lines")
    return load.quarantine_csv_lines(lines, new_scratch_path(spark, "quarantine"))
