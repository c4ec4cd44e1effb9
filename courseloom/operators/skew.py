"""Skew-tolerant joins and windows that stay parallel when one key has a large share of the rows."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lag,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from courseloom.workspace import materialize, stage_as_parquet

ROWS_PER_SHARD = 1000
# Shards are hash-partitioned across tasks, so several per task are needed to balance the load.
SHARDS_PER_TASK = 8
TASKS_PER_CORE = 4
ROWS_PER_WINDOW = 100_000
ROWS_PER_TASK = 250_000
# Each hot key is stored as a hash and a weight (16 bytes). Larger key sets are not broadcast.
MAX_BROADCAST_KEYS = 100_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed
    partitions. However, it only splits them if both sides come directly from a shuffle and nothing
    downstream, such as an aggregation on the same keys, relies on the join's partitioning. Adding
    a hash of the keys to the join meets both conditions and gives the sort a selective prefix.
    """
    key_hash = xxhash64(*keys)
    lookup_aliases = {key: f"_lookup_{key}" for key in ["_digest", *keys]}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in lookup_aliases.items()
    )
    lookup = lookup.withColumn("_digest", key_hash).withColumnsRenamed(lookup_aliases)
    joined = df.withColumn("_digest", key_hash).join(lookup, expr(condition), how)
    return joined.drop("_digest", *lookup_aliases.values())


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys.

    A modest input can produce a huge output, which AQE does not anticipate. The left rows are
    therefore counted first, each hot key is salted into as many shards as it needs, and its right
    rows are replicated to every shard. ``left`` is read twice, so it should be cheap to recompute.
    """
    hot_keys = _find_hot_keys(left, keys, lit(1), rows_per_shard)
    if hot_keys is None:
        return lookup_join(right, left, keys)

    n_partitions = get_shuffle_partition_count(left)
    required_shards = coalesce(ceil(col("_weight") / rows_per_shard), lit(1))
    n_shards = least(required_shards, lit(n_partitions * SHARDS_PER_TASK))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = _with_key_weight(df, keys, hot_keys).withColumn("_shard", salt)
        return salted.drop("_weight").repartition(n_partitions, *keys, "_shard")

    salted_left = salt_and_repartition(left, pmod(xxhash64(*left.columns), n_shards))
    replicated_right = salt_and_repartition(
        right, explode(sequence(lit(0), n_shards - 1))
    )
    return replicated_right.join(salted_left.hint("merge"), [*keys, "_shard"]).drop(
        "_shard"
    )


def split_hot_keys(
    df: DataFrame, keys: list[str], threshold: int, weight: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into cold-key rows and hot-key rows (``None`` if there are no hot keys).

    A key is hot if its total ``weight`` (1 per row by default) exceeds ``threshold``. A cold key is
    safe to process in one task. ``df`` is read repeatedly, so it should be cheap to recompute.
    """
    hot_keys = _find_hot_keys(df, keys, lit(1) if weight is None else weight, threshold)
    return (df, None) if hot_keys is None else split_by_key_hashes(df, keys, hot_keys)


def find_hot_key_hashes(hashes: DataFrame, threshold: int) -> DataFrame | None:
    """Sum ``_weight`` by ``_key``, an ``xxhash64``; return the totals above ``threshold``, if any.

    Hashing lets one aggregation cover several keys and tables. Collisions inflate a key's weight.
    """
    totals = hashes.groupBy("_key").agg(F.sum("_weight").alias("_weight"))
    hot_keys = totals.filter(col("_weight") > threshold)
    collected_keys = hot_keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if collected_keys.num_rows > MAX_BROADCAST_KEYS:
        return stage_as_parquet(hot_keys)
    return (
        broadcast(hashes.sparkSession.createDataFrame(collected_keys))
        if collected_keys.num_rows
        else None
    )


def split_by_key_hashes(
    df: DataFrame, keys: list[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into cold-key and hot-key rows, given the result of ``find_hot_key_hashes``."""
    weighted = _with_key_weight(df, keys, hot_keys)
    is_cold = isnull("_weight")
    return weighted.filter(is_cold).drop("_weight"), weighted.filter(~is_cold).drop(
        "_weight"
    )


def filter_duplicate_candidates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return a superset of the rows with duplicate keys, found by counting key hashes.

    When duplicates are rare, most rows can then skip a costlier comparison. ``df`` is read twice.
    """
    hashed = df.withColumn("_key", xxhash64(*keys))
    duplicate_hashes = stage_as_parquet(
        hashed.groupBy("_key").count().filter("count > 1").select("_key")
    )
    return lookup_join(hashed, duplicate_hashes, ["_key"], "left_semi").drop("_key")


def with_previous_row(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    lag_columns: list[str],
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Deduplicate rows and add ``previous``, the ``lag_columns`` of the key's preceding row.

    Equivalent to ``lag``, but avoids sorting all rows of a hot key in one task. Hot keys are
    range-partitioned, and each range receives the last value of the preceding range.
    """
    value = struct(*lag_columns)
    cold_rows, hot_rows = split_hot_keys(df, keys, rows_per_window)
    lag_within_key = lag(value).over(Window.partitionBy(*keys).orderBy(*order_by))
    cold_result = (
        cold_rows.repartition(*keys).distinct().withColumn("previous", lag_within_key)
    )
    if hot_rows is None:
        return cold_result

    range_keys = [*keys, "_range"]
    n_ranges = get_shuffle_partition_count(df) * SHARDS_PER_TASK
    range_partitioned = hot_rows.distinct().repartitionByRange(
        n_ranges, *keys, *order_by
    )
    range_partitioned = materialize(
        range_partitioned.withColumn("_range", spark_partition_id())
    )
    range_ends = range_partitioned.groupBy(*range_keys).agg(
        max_by(value, struct(*order_by)).alias("_end")
    )
    previous_range_ends = range_ends.withColumn(
        "_end", lag("_end").over(Window.partitionBy(*keys).orderBy("_range"))
    )
    lag_within_range = lag(value).over(
        Window.partitionBy(*range_keys).orderBy(*order_by)
    )
    joined = lookup_join(
        range_partitioned,
        stage_as_parquet(previous_range_ends),
        range_keys,
        null_safe=True,
    )
    hot_result = joined.withColumn("previous", coalesce(lag_within_range, "_end"))
    return cold_result.unionByName(hot_result.drop("_range", "_end"))


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition compute-intensive rows by ``keys`` so that every core is used.

    AQE may coalesce small partitions only if the session has far more partitions than cores.
    """
    n_partitions = get_shuffle_partition_count(df)
    if n_partitions > TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(n_partitions, *keys)


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive rows, such as file names, so AQE cannot coalesce them."""
    max_partitions = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(get_shuffle_partition_count(df), max_partitions), *keys)


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return a partition count for compute-bound work that must not be coalesced by data size."""
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def estimate_task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int | None = None
) -> int:
    """Return a task count that uses every core and scales with the row count to avoid spills."""
    required_tasks = math.ceil(n_rows / (rows_per_task or ROWS_PER_TASK))
    return max(required_tasks, spark.sparkContext.defaultParallelism)


def _find_hot_keys(
    df: DataFrame, keys: list[str], weight: Column, threshold: int
) -> DataFrame | None:
    hashes = df.select(xxhash64(*keys).alias("_key"), weight.alias("_weight"))
    return find_hot_key_hashes(hashes, threshold)


def _with_key_weight(df: DataFrame, keys: list[str], hot_keys: DataFrame) -> DataFrame:
    """Add the total ``_weight`` of each row's key, or null if the key is not hot."""
    return (
        df.withColumn("_key", xxhash64(*keys))
        .join(hot_keys, "_key", "left")
        .drop("_key")
    )
