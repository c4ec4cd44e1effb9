"""Compare sliding-window line deduplication with a sequential reference implementation."""

import random

import pytest

from courseloom.llm import queries
from courseloom.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_same_rows, read_table_rows, collect_tuples


def reference_line_dedup(texts, window_size=3):
    seen_windows = set()
    for doc_id, text in enumerate(texts):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for window_indices in zip(
            *[non_blank_indices[offset:] for offset in range(window_size)]
        ):
            window = tuple(lines[i] for i in window_indices)
            if window in seen_windows:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen_windows.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield {
            "doc_id": doc_id,
            "text": text and deduplicated_text,
            "n_removed_lines": len(removed_indices),
        }


def run_line_dedup(spark, texts, doc_ids=None):
    deduplicated_df = remove_repeated_lines(documents(spark, texts, doc_ids))
    return sorted(collect_tuples(deduplicated_df.select("doc_id", "text")), key=str)


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\nc\nd\n\ny", "a\nb", "b\nc\nd"]
    texts += ["p\nq\nr\nz\np\nq\nr", "a\nb\nC"]
    assert [text for _, text in run_line_dedup(spark, texts)] == [
        "a\nb\nc\nd",
        "x\n\ny",
        "a\nb",
        "",
        "p\nq\nr\nz",
        "a\nb\nC",
    ]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    text_a, text_b = "a\nb\nc", "d\ne\nf"
    actual = run_line_dedup(
        spark, [text_a, text_a, text_b, text_b, text_b], [1, 1, 1, 1, None]
    )
    assert actual == [(1, ""), (1, ""), (1, text_a), (1, text_a), (None, text_b)]


@pytest.mark.parametrize("size", [1, 3])
def test_matches_reference_with_random_lines_edge_cases_and_colliding_columns(
    spark, size
):
    rng = random.Random(size)
    lines = ["", " ", *"abcdé"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "same\n" * 30_000]
    docs = with_colliding_columns(documents(spark, texts))
    actual_df = remove_repeated_lines(docs, size)
    assert actual_df.columns == [*docs.columns, "n_removed_lines"]
    assert_same_rows(
        actual_df.select("doc_id", "text", "n_removed_lines"),
        [*reference_line_dedup(texts, size)],
    )


def test_handles_empty_input(spark):
    assert run_line_dedup(spark, []) == []


def test_matches_reference_on_sample_corpus(spark, sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = list(reference_line_dedup([doc["text"] for doc in docs]))
    assert any(row["n_removed_lines"] for row in expected)
    assert_same_rows(queries.deduplicated_lines(spark, sample_dir), expected)
