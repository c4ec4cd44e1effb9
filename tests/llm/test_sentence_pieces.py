"""BPE encoding and decoding match the SentencePiece library exactly."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from courseloom.llm import queries, sentence_pieces
from courseloom.llm.tables import get_tokenizer_path
from courseloom.llm.token_ids import ids_to_bytes
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_colliding_columns
from tests.support import assert_same_rows, read_table_rows, collect_tuples

FRAGMENTS = st.sampled_from([*"ab ▁\n\t.é漢🙂1", "the", "ing", "  ", "<s>"]) | st.text(
    max_size=3
)


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.SENTENCE_PIECE_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def codec(model_path):
    return sentence_pieces.PieceCodec(model_path.read_bytes())


@pytest.mark.parametrize(
    ("segment", "costs", "pieces"),
    [
        ("abc", {"ab": 2, "bc": 1}, ["a", "bc"]),
        ("aaa", {"aa": 1}, ["aa", "a"]),
        ("abcd", {"ab": 3, "cd": 2, "abcd": 1, "bc": 4}, ["abcd"]),
        ("abc", {"abc": 1}, ["a", "b", "c"]),
        ("", {}, []),
    ],
)
def test_merges_lowest_cost_pair_first_with_leftmost_tiebreak(segment, costs, pieces):
    assert sentence_pieces.merge_symbols(segment, costs) == pieces


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=5))
def test_encode_matches_library(codec, library, texts):
    expected = [
        ids_to_bytes(*library.encode(text, add_bos=True, add_eos=True))
        for text in texts
    ]
    assert codec.encode(pa.array(texts), check_texts=False).to_pylist() == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 270) | st.just(28705)), min_size=1
    )
)
def test_decode_matches_library(codec, library, id_lists):
    encoded = pa.array([ids_to_bytes(*ids) for ids in id_lists])
    expected = [library.decode(ids) or "" for ids in id_lists]
    assert codec.decode(encoded, check_texts=False).to_pylist() == expected


def test_incorrect_merge_fails_library_cross_check(model_path, monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda segment, _: list(segment)
    )
    with pytest.raises(ValueError, match="library disagrees"):
        sentence_pieces.PieceCodec(model_path.read_bytes()).encode(
            pa.array(["", "the"]), False
        )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, []])
def test_round_trip_handles_edge_cases_duplicates_and_empty_input(
    spark, model_path, library, texts
):
    docs = with_colliding_columns(documents(spark, texts, [None] * len(texts)))
    encoded_df = sentence_pieces.encode(docs, model_path, check_texts=True)
    decoded_df = sentence_pieces.decode(encoded_df, model_path, check_texts=True)
    id_lists = [
        library.encode(text or "", add_bos=True, add_eos=True) for text in texts
    ]
    expected = [(ids_to_bytes(*ids), library.decode(ids)) for ids in id_lists]
    assert collect_tuples(decoded_df.select("ids", "decoded")) == expected
    assert_same_rows(sentence_pieces.round_trip(docs, model_path), decoded_df)


def test_sample_corpus_matches_library(spark, sample_dir, library):
    expected = []
    for document in read_table_rows(sample_dir, "documents"):
        ids = library.encode(document["text"], add_bos=True, add_eos=True)
        expected.append(
            {
                "doc_id": document["doc_id"],
                "n_tokens": len(ids),
                "ids_sha256": hashlib.sha256(ids_to_bytes(*ids)).hexdigest(),
                "decoded_sha256": hashlib.sha256(
                    library.decode(ids).encode()
                ).hexdigest(),
            }
        )
    assert_same_rows(queries.sentence_piece_round_trip(spark, sample_dir), expected)


def test_normalizes_text_without_calling_library(codec, library, monkeypatch):
    texts = ["", " ", "a  b ", "▁a▁", "\n\tﬁ"]
    expected = [
        ids_to_bytes(*library.encode(text, add_bos=True, add_eos=True))
        for text in texts
    ]
    monkeypatch.setattr(SentencePieceProcessor, "normalize", None)
    assert codec.encode(pa.array(texts), check_texts=False).to_pylist() == expected


def test_respects_remove_extra_whitespaces_setting(model_path):
    # Append a normalizer_spec message that enables remove_extra_whitespaces.
    codec = sentence_pieces.PieceCodec(
        model_path.read_bytes() + bytes([0x1A, 2, 0x20, 1])
    )
    padded_ids, trimmed_ids = codec.encode(
        pa.array(["  a   b ", "a b"]), check_texts=True
    )
    assert padded_ids == trimmed_ids


def test_query_validates_texts_after_first_in_batch(spark, monkeypatch):
    class OverSplittingCodec(sentence_pieces.PieceCodec):
        def _cuts(self, data):
            return data < 128

    docs = spark.createDataFrame(
        [(1, ""), (2, "the")], "doc_id bigint, text string"
    ).coalesce(1)
    monkeypatch.setattr(queries, "read_documents", lambda *_: docs)
    monkeypatch.setattr(sentence_pieces, "PieceCodec", OverSplittingCodec)
    with pytest.raises(Exception, match="library disagrees"):
        queries.sentence_piece_round_trip(spark, "").collect()
