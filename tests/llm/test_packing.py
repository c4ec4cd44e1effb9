"""Tests for parity with the ``tokenizers`` library and for lossless, gap-free sequence packing."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courseloom.llm import byte_bpe, packing, queries, token_ids
from courseloom.llm.tables import get_tokenizer_path
from courseloom.llm.token_ids import ID_DTYPE, ids_to_bytes
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_colliding_columns
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)

FRAGMENTS = [*"ab Z9.,;!?'\n\t\r\x0b\x1cé\xa0\x85    　漢🙂", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[queries.BYTE_BPE_FILE, "word_bpe_49k.json"])
def library_and_encoder(request):
    tokenizer_json = get_tokenizer_path(request.param).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), byte_bpe.load_encoder(tokenizer_json)


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.BYTE_BPE_FILE)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_packed_without_gaps(pieces, capacity):
    """Assert that sequences are contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)]
        assert sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5)
)
def test_segmented_encoding_matches_reference_tokenizer(library_and_encoder, texts):
    tokenizer, encoder = library_and_encoder
    expected = [
        ids_to_bytes(*tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_segment_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_CACHED_SEGMENTS", 1)
    encoder = byte_bpe.load_encoder(
        get_tokenizer_path(queries.BYTE_BPE_FILE).read_text("utf-8")
    )
    texts = ["some known words", "other known words", "some words"]
    actual = [encoder.encode(pa.array([text]))[0].as_py() for text in texts]
    assert actual == [ids_to_bytes(*ids) for ids in reference_token_ids(texts)]


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_matches_brute_force(length_counts, capacity):
    candidates = product(
        *[
            range(0, length * (count + 1), length)
            for length, count in length_counts.items()
        ]
    )
    subset = packing.solve_subset_sum(length_counts, capacity)
    assert subset <= Counter(length_counts)
    assert sum(subset.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_minimum_slack_uses_fewer_bins_than_first_fit_decreasing():
    assert list(packing.pack_minimum_slack_bins({3: 2, 2: 4}, 7)) == [
        (Counter({3: 1, 2: 2}), 2)
    ]


def test_packing_plan_is_compact_and_complete_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**10, 512)
    histogram = dict(enumerate(sorted(counts.tolist(), reverse=True), 1))
    plan = list(packing.pack_minimum_slack_bins(histogram, 512))
    packed_counts = Counter()
    for bin_pattern, n_bins in plan:
        packed_counts.update(
            {length: count * n_bins for length, count in bin_pattern.items()}
        )
    assert packed_counts == histogram
    assert len(plan) < 4 * 512


def test_splits_only_long_documents_with_remainder_in_first_piece(spark):
    rows = [(n_ids, ids_to_bytes(*range(1, n_ids + 1))) for n_ids in (0, 3, 4, 7)] + [
        (None, None)
    ]
    pieces = packing.split_into_pieces(
        spark.createDataFrame(rows, "doc_id long, ids binary"), capacity=4
    )
    assert [
        (*row[:4], np.frombuffer(row[4], ID_DTYPE).tolist())
        for row in collect_tuples(pieces)
    ] == [
        (0, 0, 0, 1, [0]),
        (3, 0, 0, 4, [1, 2, 3, 0]),
        (4, 0, 0, 1, [1]),
        (4, 1, 1, 4, [2, 3, 4, 0]),
        (7, 0, 0, 4, [1, 2, 3, 4]),
        (7, 1, 4, 4, [5, 6, 7, 0]),
        (None, 0, 0, 1, [0]),
    ]


def test_edge_case_and_duplicate_rows_round_trip_through_packing(spark):
    texts = EDGE_CASE_TEXTS + ["again"] * 40
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), *[None, 99] * 20]
    docs = with_colliding_columns(documents(spark, texts, doc_ids))
    tokenized = byte_bpe.tokenize(docs, get_tokenizer_path(queries.BYTE_BPE_FILE))
    packed = packing.pack(
        with_colliding_columns(packing.split_into_pieces(tokenized, 64)), 64
    )
    assert_packed_without_gaps(collect_dicts(packed), 64)

    pieces_by_doc = defaultdict(list)
    for sequence in collect_dicts(packing.assemble_sequences(packed)):
        tokens = np.frombuffer(sequence["ids"], ID_DTYPE).tolist()
        for piece in sequence["pieces"]:
            pieces_by_doc[piece["doc_id"]].append(
                (piece["piece"], tokens[piece["offset"] :][: piece["length"]])
            )
    for doc_id, expected in zip(doc_ids, reference_token_ids(texts)):
        actual = [
            token for _, tokens in sorted(pieces_by_doc[doc_id]) for token in tokens
        ]
        assert actual == [*expected, 0] * doc_ids.count(doc_id)


def test_packs_skewed_lengths_optimally_regardless_of_row_order(spark):
    columns = ["id AS doc_id", "0 AS piece", "if(id % 3 > 0, 2, 3) AS length"]
    pieces = spark.range(9000).selectExpr(*columns)
    packed = collect_dicts(packing.pack(pieces, 7))
    assert assert_packed_without_gaps(packed, 7) == 3000
    assert_same_rows(packing.pack(pieces.repartition(3), 7), packed)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long"
    assert packing.pack(spark.createDataFrame([], schema)).isEmpty()
    with pytest.raises(ValueError, match="3 pieces have no length between 1 and 8"):
        packing.pack(
            spark.createDataFrame(
                [(1, 0, length) for length in (0, 8, 9, None)], schema
            ),
            8,
        )


def test_packs_sample_corpus_into_minimum_number_of_sequences(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    token_ids_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids(doc["text"] for doc in docs),
        )
    )
    pieces = collect_dicts(queries.packed_pieces(spark, sample_dir))
    for piece in pieces:
        expected_ids = [*token_ids_by_doc[piece["doc_id"]], 0][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(ids_to_bytes(*expected_ids))
    n_tokens = sum(len(ids) + 1 for ids in token_ids_by_doc.values())
    assert sum(piece["length"] for piece in pieces) == n_tokens
    assert assert_packed_without_gaps(pieces, 2048) == -(-n_tokens // 2048)
