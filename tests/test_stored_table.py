"""Test that versioned tables replace rows by key and tolerate failed or replayed writes."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from courseloom.sinks.stored_table import VersionedTable, count_folders_to_compact
from tests.support import collect_tuples

SCHEMA = "key string, n bigint"


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/table", SCHEMA, ["key"], compact_after=3)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def get_sorted_n_values(df):
    return sorted(n for _, n in collect_tuples(df))


def test_unwritten_table_is_empty(stored):
    assert not stored.exists()
    assert stored.read().columns == ["key", "n"]
    assert stored.read().isEmpty()


def test_replace_overwrites_or_deletes_all_rows_for_key(stored, rows):
    stored.overwrite(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    stored.replace(rows(("a", 6), ("a", 6), (None, 7)), keys=rows(("a", 0), ("b", 0)))
    stored.append(rows(("a", 8)))
    assert get_sorted_n_values(stored.read()) == [4, 6, 6, 7, 8]
    assert get_sorted_n_values(stored.read(before=1)) == [1, 2, 3, 4, 5]


def test_append_is_idempotent_per_version_and_rejects_stale_versions(stored, rows):
    for version in (0, 0, 1, 1):
        stored.append(rows(("a", version)), version)
    assert get_sorted_n_values(stored.read()) == [0, 1]
    with pytest.raises(ValueError, match="past version 0"):
        stored.append(rows(("a", 9)), 0)


def test_failed_write_leaves_table_unchanged(stored, rows):
    stored.overwrite(rows(("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        stored.overwrite(rows(("a", 2)).withColumn("n", raise_error(lit("disk full"))))
    assert get_sorted_n_values(stored.read()) == [1]
    stored.append(rows(("b", 3)))
    assert get_sorted_n_values(stored.read()) == [1, 3]


def test_compaction_preserves_rows_and_marks_earlier_folders_obsolete(stored, rows):
    for version in (0, 1, 2, 3, 3, 4):
        stored.append(rows(("a", version)), version)
    assert get_sorted_n_values(stored.read()) == [0, 1, 2, 3, 4]
    active = {Path(file).parent.name for file in stored.read().inputFiles()}
    obsolete = {Path(folder).name for folder in stored.obsolete_folders()}
    assert (len(active), len(obsolete), active & obsolete) == (2, 5, set())


def test_partial_compaction_preserves_replacements_without_rewriting_older_rows(
    spark, tmp_path, rows
):
    stored = VersionedTable(
        spark, f"{tmp_path}/table", SCHEMA, ["key"], compact_after=2
    )
    rng, expected = random.Random(0), []
    for version in range(16):
        key, deleted_key = rng.sample(["a", "b", "c", "d", None], 2)
        if rng.random() < 0.4:
            stored.replace(rows((key, version)), rows((deleted_key, 0)))
            expected = [row for row in expected if row[0] not in (key, deleted_key)]
        else:
            stored.append(rows((key, version)))
        expected.append((key, version))
        assert get_sorted_n_values(stored.read()) == [n for _, n in expected]
    assert [
        folder.name[8:10] for folder in sorted(tmp_path.glob("table/*-full-*"))
    ] == ["02", "08"]


def test_write_amplification_grows_logarithmically():
    sizes, total_rewritten, max_folders = [], 0, 0
    for _ in range(10_000):
        sizes.append(1)
        if (n_merged := count_folders_to_compact(sizes, compact_after=8)) > 1:
            sizes[-n_merged:] = [sum(sizes[-n_merged:])]
            total_rewritten += sizes[-1]
        max_folders = max(max_folders, len(sizes))
    assert total_rewritten < 4 * 10_000
    assert max_folders <= 32
