"""Readers for input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from courseloom.schemas import TABLE_SCHEMAS

BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
ROWS_PER_RUN = 256


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for CPU-intensive processing, with at least one partition per core.

    Markup and text compress so well that a few input splits can take hours to parse. Such a table
    is repartitioned first; one with enough splits is not shuffled. Records are distributed in
    contiguous chunks because adjacent rows tend to share keys, which allows map-side aggregation
    before the next shuffle.
    """
    df = read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= num_cores:
        return df
    partition_expr = (
        "page_id" if "html" in df.columns else f"_metadata.row_index div {ROWS_PER_RUN}"
    )
    return (
        df.withColumn("_run", expr(partition_expr))
        .repartition(num_cores, "_run")
        .drop("_run")
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a file stream, with the micro-batch size scaled to the number of cores."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source accepts a single file only if its path is a glob.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
