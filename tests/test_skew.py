"""Test that skew handling matches the default code paths and distributes work across tasks."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lit, spark_partition_id, struct

from courseloom.operators import (
    documents,
    enrollment_csv,
    graphs,
    normalize,
    pruning,
    skew,
    timetables,
)
from courseloom.reports.search import course_search_index
from courseloom.schemas import REGISTRATION_KEY, ROOM_KEY, TERM_KEY
from courseloom.sources.tables import read_table
from courseloom.workspace import stage_as_parquet
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_dicts,
    session_settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition.

    The partition ID is read after the rows are computed. All columns are collected so that
    column pruning cannot change the plan.
    """
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_skewed_df(spark, n_rows, value_col="value"):
    return spark.range(n_rows).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id % 200 END AS key",
        f"id AS {value_col}",
    )


@pytest.fixture(params=["listed", "too many to list"])
def heavy_key_list(request, monkeypatch):
    if request.param != "listed":
        monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    df = make_skewed_df(spark, 600)
    lookup_df = make_skewed_df(spark, 60, "found")
    assert_same_rows(
        skew.lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_uses_aqe_skew_join_between_aggregations_on_join_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 9 = 0, id, 0) AS key", "id"
    )
    lookup_df = spark.range(2000).groupBy(expr("id % 1000 AS key")).count()
    joined_df = (
        skew.lookup_join(df, lookup_df, ["key"]).groupBy("key").sum("id", "count")
    )
    low_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, {**NO_BROADCAST_CONF, **low_threshold_conf}):
        assert "skew=true" in get_final_plan(joined_df)


def test_fan_out_join_distributes_key_skewed_on_both_sides(spark, heavy_key_list):
    left_df = make_skewed_df(spark, 600)
    right_df = make_skewed_df(spark, 300, "other")
    joined_df = skew.fan_out_join(left_df, right_df, ["key"], rows_per_shard=5)
    assert_same_rows(joined_df, right_df.join(left_df, "key"))
    assert get_largest_partition_fraction(joined_df) < 0.5


def test_split_hot_keys_isolates_hot_keys_including_null(spark, heavy_key_list):
    df = make_skewed_df(spark, 600)
    cold_df, hot_df = skew.split_hot_keys(df, ["key"], 5)
    assert_same_rows(hot_df, df.filter("key = 0 OR key IS NULL"))
    assert_same_rows(cold_df, df.filter("key > 0"))
    assert skew.split_hot_keys(df, ["key"], 600) == (df, None)


@pytest.mark.parametrize("rows_per_window", [1, 26, 1000])
def test_with_previous_row_matches_lag(spark, odd_dir, rows_per_window):
    polls_df = read_table(spark, odd_dir, "seat_polls")
    order_cols = ["polled_at", "poll_id"]
    previous = lag(struct("max_enrollment")).over(
        Window.partitionBy(*REGISTRATION_KEY).orderBy(*order_cols)
    )
    assert_same_rows(
        skew.with_previous_row(
            polls_df, REGISTRATION_KEY, order_cols, ["max_enrollment"], rows_per_window
        ),
        polls_df.distinct().withColumn("previous", previous),
    )


def test_with_previous_row_distributes_hot_key_with_identical_timestamps(spark):
    df = spark.range(150_000).selectExpr("0 AS key", "0 AS time", "id")
    lagged_df = skew.with_previous_row(df, ["key"], ["time", "id"], ["id"])
    assert lagged_df.filter("previous.id = id - 1").count() == 149_999
    assert get_largest_partition_fraction(lagged_df) < 0.6


def test_link_blocks_skew_path_matches_default(spark, odd_dir):
    enrollment = read_table(spark, odd_dir, "enrollment")
    skew_path_df = normalize.link_blocks(enrollment, records_per_task=3)
    assert_same_rows(skew_path_df, normalize.link_blocks(enrollment))


@pytest.mark.parametrize("n_wanted", [0, 5, 2000, 200_000])
def test_filter_by_keys_matches_semi_join(spark, n_wanted):
    df = spark.range(-9, 9000).selectExpr("id % 2 AS parity", "id")
    keys_df = spark.range(n_wanted).selectExpr(
        "nullif(id * 3 - 6, 0) AS id", "0L AS parity"
    )
    expected_df = df.join(keys_df, ["parity", "id"], "left_semi")
    assert_same_rows(pruning.filter_by_keys(df, keys_df, ["id", "parity"]), expected_df)


def test_prefilter_above_broadcast_limit_has_few_false_positives_and_no_shuffle(spark):
    df = spark.range(900_000)
    pruned_df = pruning.prefilter_by_key(df, df.filter("id % 6 = 0"), "id")
    assert pruned_df.filter("id % 6 = 0").count() == 150_000 > skew.MAX_BROADCAST_KEYS
    assert pruned_df.filter("id % 6 > 0").count() < 0.01 * 750_000
    assert "hashpartitioning" not in get_final_plan(pruned_df.filter("id < 9"))


@pytest.mark.parametrize("n_words", [1, 1 << 20])
def test_sparse_lookup_join_matches_null_safe_left_join(spark, monkeypatch, n_words):
    monkeypatch.setattr(pruning, "MAX_BLOOM_WORDS", n_words)
    df = make_skewed_df(spark, 600)
    lookup_df = make_skewed_df(spark, 60, "found")
    expected_df = skew.lookup_join(df, lookup_df, ["key"], "left", null_safe=True)
    assert_same_rows(pruning.sparse_lookup_join(df, lookup_df, ["key"]), expected_df)


@pytest.mark.parametrize("rows_per_task", [0, 4])
def test_compact_catalog_skew_path_matches_default(spark, odd_dir, rows_per_task):
    tables = [
        read_table(spark, odd_dir, name) for name in ("enrollment", "course_desc")
    ]
    skew_path_df = documents.build_compact_catalog(*tables, rows_per_task)
    assert_same_rows(skew_path_df, documents.build_compact_catalog(*tables))


def test_compact_catalog_distributes_courses_with_same_crn_and_code(spark, odd_dir):
    [template] = collect_dicts(
        read_table(spark, odd_dir, "enrollment").dropna().limit(1)
    )
    literal_cols = {name: lit(value) for name, value in template.items()}
    enrollment = spark.range(30_000).withColumns(
        {**literal_cols, "title": expr("md5(string(id))")}
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, {**NO_BROADCAST_CONF, **low_threshold_conf}):
        course_desc = read_table(spark, odd_dir, "course_desc")
        courses_df = documents.build_compact_catalog(enrollment, course_desc, 1000)
        assert get_largest_partition_fraction(courses_df) < 0.5


def test_shortest_paths_distributes_long_chain_across_tasks(spark):
    edges_df = spark.range(2000).selectExpr(
        "0 AS graph", "struct(id) src", "struct(id + 1 AS id) dst"
    )
    paths_df = graphs.shortest_paths(edges_df, ["graph"])
    assert paths_df.filter("hops = dst.id - src.id").count() == 2_001_000
    # Each task writes its paths to a separate file, so rows per file measure rows per task.
    assert (
        max(pq.read_metadata(file).num_rows for file in paths_df.inputFiles())
        < 1_000_000
    )


def test_room_overlaps_skew_path_matches_default(spark, odd_dir):
    single_building_df = read_table(spark, odd_dir, "enrollment").withColumn(
        "building", lit("HALL")
    )
    meetings_df = timetables.get_section_meetings(single_building_df)
    bookings_df = meetings_df.select(
        *ROOM_KEY, "crn", "sec", "instructor", *timetables.INTERVAL_COLUMNS
    ).distinct()
    expected = collect_dicts(
        timetables.find_overlapping_pairs(bookings_df, ROOM_KEY, ["sec"])
    )
    assert len(expected) > 100
    skew_path_df = timetables.find_overlapping_pairs(
        bookings_df, ROOM_KEY, ["sec"], meetings_per_task=8
    )
    assert_same_rows(skew_path_df, expected)


def test_parse_csv_lines_distributes_large_file_across_tasks(spark):
    lines_df = spark.range(40_000, numPartitions=1).selectExpr(
        "id div 39000 AS file_id", "id AS line_no", "'a,' || id AS line"
    )
    parsed_df = enrollment_csv.parse_csv_lines(lines_df)
    assert parsed_df.filter("fields[1].name = '0'").count() == 38_999
    assert get_largest_partition_fraction(parsed_df) < 0.5


def replicate_across_sites(spark, data_dir, table_name):
    """Replicate a table under different site IDs, including one copy with a null site ID."""
    copies_df = read_table(spark, data_dir, table_name).selectExpr(
        "*", "explode(sequence(0, 15)) AS copy"
    )
    site_id = expr("if(copy = 0, NULL, site_id + 1000 * copy)")
    return stage_as_parquet(copies_df.withColumn("site_id", site_id).drop("copy"))


@pytest.mark.parametrize("described", ["true", "description = 'no such text'"])
def test_compact_catalog_shuffles_each_input_once_for_many_small_terms(
    spark, odd_dir, monkeypatch, described
):
    enrollment = replicate_across_sites(spark, odd_dir, "enrollment")
    course_desc = replicate_across_sites(spark, odd_dir, "course_desc").filter(
        described
    )
    courses_df = documents.build_compact_catalog(enrollment, course_desc)
    assert get_final_plan(courses_df).count("Exchange") == (
        1 if course_desc.isEmpty() else 2
    )
    monkeypatch.setattr(documents, "SHARDS_PER_TASK", 10**9)
    assert_same_rows(
        courses_df, documents.build_compact_catalog(enrollment, course_desc)
    )


def test_sort_catalog_scales_partitions_with_record_count(spark):
    catalog_df = spark.range(999).selectExpr(
        "id % 7 AS site_id", "'' AS term_id", "struct(id) course"
    )
    sorted_df = documents.sort_catalog(catalog_df, n_records=9 * skew.ROWS_PER_TASK)
    assert sorted_df.rdd.getNumPartitions() == 9
    assert collect_dicts(sorted_df) == collect_dicts(documents.sort_catalog(catalog_df))


def test_search_index_shuffles_once_and_matches_skew_path(spark, odd_dir):
    tables = [
        replicate_across_sites(spark, odd_dir, name)
        for name in ("enrollment", "course_desc")
    ]
    index_df = course_search_index(*tables)
    assert get_final_plan(index_df).count("Exchange") == 1
    for rows_per_term in (0, 100):
        assert_same_rows(course_search_index(*tables, rows_per_term), index_df)


@pytest.mark.parametrize(
    "described", ["true", "site_id = 1", "site_id != 1", "description = 'no such text'"]
)
def test_hot_term_leaves_other_terms_on_single_shuffle_path(
    spark, odd_dir, monkeypatch, described
):
    site_id = expr(
        "CASE WHEN site_id < 4000 THEN 1 WHEN site_id > 6000 THEN site_id END"
    )
    enrollment, course_desc = (
        stage_as_parquet(
            replicate_across_sites(spark, odd_dir, name).withColumn("site_id", site_id)
        )
        for name in ("enrollment", "course_desc")
    )
    course_desc = course_desc.filter(described)
    term_counts_df = (
        enrollment.select(*TERM_KEY)
        .union(course_desc.select(*TERM_KEY))
        .groupBy(*TERM_KEY)
        .count()
    )
    [skew_threshold] = term_counts_df.filter("site_id > 1").agg(F.max("count")).first()
    courses_df = documents.build_compact_catalog(
        enrollment, course_desc, skew_threshold
    )
    normalized_plan = re.sub(r"#\d+L?|, \d+(?=\))", "", get_final_plan(courses_df))
    assert "hashpartitioning(site_id, term_id)" in normalized_plan
    assert "hashpartitioning(site_id, term_id, crn, sec)" in normalized_plan
    monkeypatch.setattr(documents, "SHARDS_PER_TASK", 10**9)
    assert_same_rows(
        courses_df, documents.build_compact_catalog(enrollment, course_desc)
    )


@pytest.mark.parametrize("max_keys", [0, 1000])
def test_filter_by_keys_avoids_shuffle_regardless_of_key_count(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_KEYS", max_keys)
    monkeypatch.setattr(pruning, "MAX_BLOOM_WORDS", 8)
    df = make_skewed_df(spark, 900).selectExpr("key", "nullif(value % 7, 0) AS value")
    keys_df = df.filter("value IS DISTINCT FROM 1")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        filtered_df = pruning.filter_by_keys(df, keys_df, ["key", "value"])
        assert "hashpartitioning" not in get_final_plan(filtered_df)
    assert_same_rows(filtered_df, df.filter("key IS NOT NULL AND value != 1"))
