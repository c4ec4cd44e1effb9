"""SparkSession builders with tuned defaults. These settings never affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the session starts.
STARTUP_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Defaults that spark-submit or the cluster configuration can override.
DEFAULT_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Opening files and launching tasks is cheap in local mode, so split small inputs across all cores.
LOCAL_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless ``ARROW_BATCH_SETTING`` is already set.

    Each task holds several copies of a batch off-heap, where Spark cannot spill them.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def get_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a job's session. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("courseloom")
    spark = builder.config(map={**STARTUP_CONFIG, **(config or {})}).getOrCreate()
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_local_session(
    num_cores: int, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    parallelism_config = {
        "spark.master": f"local[{num_cores}]",
        "spark.sql.shuffle.partitions": str(num_cores),
    }
    return get_session({**LOCAL_CONFIG, **parallelism_config, **(config or {})})
