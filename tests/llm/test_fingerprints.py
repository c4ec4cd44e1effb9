"""Tests for paragraph multiset fingerprints: hashing, incremental updates and similarity."""

import pytest
from pyspark.sql.functions import isnotnull, when

from courseloom.llm.fingerprints import (
    update_fingerprint,
    compute_fingerprint,
    estimate_cosine_similarity,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_colliding_columns
from tests.support import collect_tuples


def compute_fingerprints(spark, *texts):
    docs = with_colliding_columns(documents(spark, texts))
    return [
        fingerprint
        for [fingerprint] in collect_tuples(docs.select(compute_fingerprint("text")))
    ]


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprint_ignores_order_but_not_duplicates_or_content(spark):
    original, reordered, *others = compute_fingerprints(
        spark, "a\nb", "b\n\na\n", "a\nb\nb", "ab", "a\nB"
    )
    assert original == reordered
    assert len({original, *others}) == 4


def test_many_duplicate_paragraphs_do_not_cancel_out(spark):
    texts = [
        "kept\n" + "spam\n" * n_copies for n_copies in (0, 1 << 15, 1 << 16, 1 << 17)
    ]
    assert len(set(compute_fingerprints(spark, *texts))) == len(texts)


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    fingerprints = compute_fingerprints(spark, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS)
    assert fingerprints[0] == fingerprints[1] == bytes(512)
    assert len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1
    assert compute_fingerprints(spark) == []


def test_incremental_update_matches_full_recomputation(spark):
    edits = [
        ("a\nb\nb\nc", "d\ne", "b\na", "e\nb\nc\nd"),
        (None, "a", None, "a"),
        ("a", "", "a", None),
        (
            make_paragraphs(range(70_000)),
            "new",
            make_paragraphs(range(1, 70_000)),
            "paragraph 0\nnew",
        ),
    ]
    df = spark.createDataFrame(
        edits, "old string, inserted string, deleted string, new string"
    )
    old_fingerprint = when(isnotnull("old"), compute_fingerprint("old"))
    is_match = update_fingerprint(
        old_fingerprint, "inserted", "deleted"
    ) == compute_fingerprint("new")
    assert collect_tuples(df.select(is_match)) == [(True,)] * len(edits)


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    overlap_ratios = [0, 0.25, 0.5, 0.9, 1]
    range_ends = [int(400 * ratio) for ratio in overlap_ratios]
    pairs = [
        (make_paragraphs(range(400)), make_paragraphs(range(end - 400, end)))
        for end in range_ends
    ]
    df = spark.createDataFrame(
        [*pairs, ("", None), ("", "a")], "one string, other string"
    )
    similarity_df = df.select(
        estimate_cosine_similarity(
            compute_fingerprint("one"), compute_fingerprint("other")
        )
    )
    actual = [similarity for [similarity] in collect_tuples(similarity_df)]
    assert actual[:4] == pytest.approx(overlap_ratios[:4], abs=0.15)
    assert actual[4:] == [1, 1, 0]
