"""A versioned, merge-on-read Parquet table with atomic upserts and deletes by key."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from courseloom.operators.skew import lookup_join
from courseloom.paths import find_paths

COMPACTION_THRESHOLD = 8


class _Version(NamedTuple):
    number: int
    kind: str
    first: int
    folder: str


def count_folders_to_compact(write_counts: list[int], compact_after: int) -> int:
    """Return how many of the newest folders to compact, given the number of writes in each.

    Compaction is size-tiered: folders are merged once there are more than ``compact_after`` of a
    similar size. This keeps write amplification logarithmic over the lifetime of the table.
    """
    n_merged = 1
    while len(write_counts) - n_merged >= compact_after:
        if write_counts[-n_merged - compact_after] > 2 * sum(write_counts[-n_merged:]):
            break
        n_merged += compact_after
    return n_merged


class VersionedTable:
    """A table stored as versioned folders: a full snapshot followed by deltas.

    A write stores only the changed rows and commits when its folder gets Spark's ``_SUCCESS``
    marker, so an interrupted job leaves the table unchanged. Rewriting the latest version is
    idempotent, which makes it safe to replay a streaming micro-batch. Recent folders are compacted
    as they accumulate. Files are never deleted: see ``obsolete_folders``. Concurrent writers are
    not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: list[str],
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, _version bigint, _present boolean"
        self._key = key
        self._compact_after = compact_after

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one ``before`` a version. Empty if never written."""
        return self._resolve(self._live_versions(before)).drop("_version", "_present")

    def overwrite(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df.withColumn("_present", lit(True)), "full", version)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df``, leaving existing rows unchanged."""
        self._commit(df.withColumn("_present", lit(True)), "append", version)

    def replace(
        self, df: DataFrame, keys: DataFrame | None = None, version: int | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows whose key appears in ``df`` or ``keys``.

        Keys that appear only in ``keys`` are deleted.
        """
        changes = df.withColumn("_present", lit(True))
        if keys is not None:
            tombstones = (
                keys.select(*self._key).distinct().withColumn("_present", lit(False))
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, "replace", version)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def obsolete_folders(self) -> list[str]:
        """List the folders that a retention job can delete without affecting reads or replays."""
        live_versions = self._live_versions()
        replay_versions = (
            self._live_versions(before=live_versions[-1].number)
            if live_versions
            else []
        )
        retained_folders = {
            version.folder for version in live_versions + replay_versions
        }
        return [
            folder
            for folder in find_paths(self._spark, self._path, "*-*-*")
            if folder not in retained_folders
        ]

    def _commit(
        self, changes: DataFrame, kind: str, version_number: int | None
    ) -> None:
        live_versions = self._live_versions()
        latest_number = live_versions[-1].number if live_versions else -1
        version_number = latest_number + 1 if version_number is None else version_number
        if version_number < latest_number:
            raise ValueError(
                f"{self._path} is at version {latest_number}, past version {version_number}"
            )
        self._write(
            changes.withColumn("_version", lit(version_number)), version_number, kind
        )
        if len(live_versions) >= self._compact_after:
            self._compact(version_number)

    def _compact(self, version_number: int) -> None:
        live_versions = self._live_versions()
        to_compact = live_versions[
            -count_folders_to_compact(
                [v.number - v.first + 1 for v in live_versions], self._compact_after
            ) :
        ]
        if len(to_compact) == len(live_versions) > 1:
            self._write(self._resolve(live_versions), version_number, "full")
        elif len(to_compact) > 1:
            tombstones = self._replaced_keys(to_compact).withColumnRenamed(
                "_last", "_version"
            )
            tombstones = tombstones.withColumn("_present", lit(False))
            changes = self._resolve(to_compact).unionByName(
                tombstones, allowMissingColumns=True
            )
            self._write(changes, version_number, f"since_{to_compact[0].first}")

    def _write(self, changes: DataFrame, version_number: int, kind: str) -> None:
        writer = changes.to(self._scan([]).schema).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self._path}/{version_number:010d}-{kind}-{uuid.uuid4().hex}"
        )

    def _live_versions(self, before: int | None = None) -> list[_Version]:
        """List the committed versions that have not been superseded, oldest first."""
        live_versions: list[_Version] = []
        for marker_path in find_paths(self._spark, self._path, "*-*-*/_SUCCESS"):
            version = _parse_version(marker_path.removesuffix("/_SUCCESS"))
            if before is not None and version.number >= before:
                break
            if (
                not live_versions
                or live_versions[-1].number < version.number
                or version.first < live_versions[-1].first
            ):
                live_versions = [
                    *(v for v in live_versions if v.number < version.first),
                    version,
                ]
        return live_versions

    def _resolve(self, versions: list[_Version]) -> DataFrame:
        """Merge consecutive versions, dropping rows that a later one replaced or deleted."""
        df = self._scan(versions).filter("_present")
        upsert_versions = [
            version for version in versions[1:] if version.kind != "append"
        ]
        if upsert_versions:
            replaced_keys = self._replaced_keys(upsert_versions)
            joined_df = lookup_join(
                df, replaced_keys, self._key, "left", null_safe=True
            )
            df = joined_df.filter("_last IS NULL OR _version >= _last").drop("_last")
        return df

    def _replaced_keys(self, versions: list[_Version]) -> DataFrame:
        """Return each key replaced in ``versions``, with the latest such version as ``_last``."""
        upserts = self._scan(
            [version for version in versions if version.kind == "replace"]
        )
        compacted_versions = [
            version for version in versions if version.kind == "since"
        ]
        keys = (
            upserts.union(self._scan(compacted_versions).filter("NOT _present"))
            if compacted_versions
            else upserts
        )
        return keys.groupBy(*self._key).agg(F.max("_version").alias("_last"))

    def _scan(self, versions: list[_Version]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *[v.folder for v in versions]
        )


def _parse_version(folder: str) -> _Version:
    """Parse a folder name: 'full' covers versions 0 to its own, and 'since_n' n to its own."""
    version_number, label, _ = folder.rpartition("/")[2].split("-")
    kind, _, first_version = label.partition("_")
    return _Version(
        int(version_number),
        kind,
        0 if kind == "full" else int(first_version or version_number),
        folder,
    )
