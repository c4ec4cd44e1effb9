"""Checkpointing and staging of intermediate results on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from courseloom.paths import get_filesystem_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="courseloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Redirect data staged within the context to a scratch directory that is deleted on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        fs, hadoop_path = get_filesystem_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint so it can be reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Materialize ``df`` as Parquet, which enables column pruning and accurate size statistics.

    Spark can then broadcast a small table without first shuffling the other side of the join.
    Iterative jobs also need this instead of ``materialize``: a checkpoint inherits its plan's
    size estimate, which every join multiplies.
    """
    spark = df.sparkSession
    staging_path = _new_staging_path(spark)
    df.write.partitionBy(*partition_cols).parquet(staging_path)
    return spark.read.schema(df.schema.toNullable()).parquet(staging_path)


class AppendOnlyTable:
    """An append-only Parquet staging table for iterative jobs, with ``template_df``'s schema."""

    def __init__(self, template_df: DataFrame):
        self._spark = template_df.sparkSession
        self._schema = template_df.schema.toNullable()
        self._folder = _new_staging_path(self._spark)
        self._parts: list[str] = []

    def add(self, df: DataFrame) -> DataFrame:
        """Eagerly append ``df`` and return a DataFrame that reads only the appended rows."""
        part_path = f"{self._folder}/{len(self._parts)}"
        df.write.parquet(part_path)
        self._parts.append(part_path)
        return self._spark.read.schema(self._schema).parquet(part_path)

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(*self._parts)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def _new_staging_path(spark: SparkSession) -> str:
    scratch_dir = _scratch_folder.get()
    return (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_scratch_path(spark, "stage")
    )
