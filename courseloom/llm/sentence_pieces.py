"""Encoding and decoding with a SentencePiece BPE model."""

from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from courseloom.llm.batches import (
    as_list,
    to_binary_array,
    get_bytes_and_offsets,
    map_texts,
    cache_per_worker,
)
from courseloom.llm.token_ids import ID_DTYPE, SegmentEncoder, ids_to_bytes

SPACE_MARK = "\u2581"
# Appending this normalizer_spec message to a model clears the character map and disables
# add_dummy_prefix and remove_extra_whitespaces, because protobuf merges repeated messages.
_NO_NORMALIZATION_SPEC = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode(
    docs: DataFrame, model_path: str | Path, check_texts: bool = False
) -> DataFrame:
    """Add or replace binary ``ids``: the token ids of the full ``text``, wrapped in BOS and EOS.

    In each Arrow batch, every uncached segment and the first full text are validated against the
    sentencepiece library, and a mismatch fails the job. ``check_texts`` validates every full text,
    which more than doubles the runtime. Null text is treated as empty. Rows are encoded
    independently. The model must have byte fallback.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )
    ids = map_texts(
        "text", lambda texts: get_codec().encode(texts, check_texts), "binary"
    )
    return docs.withColumn("ids", ids)


def decode(
    encoded_df: DataFrame, model_path: str | Path, check_texts: bool = False
) -> DataFrame:
    """Add or replace ``decoded``, the text of binary ``ids`` ('' if null). Validates like ``encode``."""
    get_codec = cache_per_worker(
        encoded_df.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )
    texts = map_texts("ids", lambda ids: get_codec().decode(ids, check_texts), "string")
    return encoded_df.withColumn("decoded", texts)


def round_trip(
    docs: DataFrame, model_path: str | Path, check_texts: bool = False
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python UDF."""
    get_codec = cache_per_worker(
        docs.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts, check_texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids, check_texts)], ["ids", "text"]
        )

    result = map_texts("text", encode_and_decode, "struct<ids: binary, text: string>")
    return docs.withColumns({"ids": result["ids"], "decoded": result["text"]})


def merge_symbols(segment: str, costs: dict[str, float]) -> list[str]:
    """Split a segment into BPE pieces by repeatedly merging the lowest-cost adjacent pair.

    Merging starts from single characters. ``costs`` holds the negated piece scores. The heap orders
    pairs by cost, then left to right. An entry is stale once either of its symbols has been merged
    with another.
    """
    size = len(segment)
    heap = [
        (costs[pair], start, start + 2)
        for start in range(size - 1)
        if (pair := segment[start : start + 2]) in costs
    ]
    heapify(heap)
    # Indexed by start offset: the symbol's end (0 if none starts there) and the previous start.
    ends = [*range(1, size + 1), 0]
    prev_starts = [*range(-1, size)]
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (pair := segment[prev_starts[start] : end]) in costs:
            heappush(heap, (costs[pair], prev_starts[start], end))
        if end < size and (pair := segment[start : ends[end]]) in costs:
            heappush(heap, (costs[pair], start, ends[end]))
    return [segment[start:end] for start, end in enumerate(ends) if end]


class PieceCodec:
    """SentencePiece BPE encoder and decoder for Arrow arrays.

    The sentencepiece library is used to load the model and validate results. It also handles
    normalization if the model rewrites characters or consecutive spaces.
    """

    def __init__(self, model: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=model)
        self._segment_library = SentencePieceProcessor(
            model_proto=model + _NO_NORMALIZATION_SPEC
        )
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for token_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece.strip("<>")[2:]))
                self._byte_ids[surfaces[-1][0]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece] = token_id
        if len(self._byte_ids) != 256:
            raise ValueError("the model has no byte fallback")

        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._costs = {
            piece: -processor.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        # The dummy prefix space added by normalization is stripped from the first piece on decode.
        self._loses_space = np.zeros(len(surfaces), bool)
        leading_space_ids = [
            token_id for piece, token_id in self._ids.items() if piece[0] == " "
        ]
        self._prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        self._loses_space[leading_space_ids] = bool(self._prefix)
        probe = f"  {''.join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))}  "
        self._rewrites = processor.normalize(probe) != (self._prefix + probe).replace(
            " ", SPACE_MARK
        )
        self._can_cut = _find_unmergeable_byte_pairs(self._ids)
        self._segments = SegmentEncoder(self._cuts, self._encode_new)

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Normalize texts for merging, adding the model's prefix and mapping space marks to spaces."""
        if self._rewrites:
            texts = pa.array(
                map(self._library.normalize, as_list(texts)), pa.large_string()
            )
        else:
            prefixed = pc.binary_replace_slice(texts, 0, 0, self._prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def encode(self, texts: pa.Array, check_texts: bool) -> pa.BinaryArray:
        """Return the binary token ids of each text, including BOS and EOS."""
        processor = self._library
        raw_texts = as_list(texts)
        content_ids = self._segments.encode(self.normalize(texts))
        bos = ids_to_bytes(processor.bos_id())
        eos = ids_to_bytes(processor.eos_id())
        ids = pc.binary_join_element_wise(bos, content_ids, eos, b"")

        texts_to_check = raw_texts if check_texts else raw_texts[:1]
        expected = processor.encode(
            texts_to_check, add_bos=True, add_eos=True, num_threads=1
        )
        _assert_matches_library(_to_id_lists(ids[: len(texts_to_check)]), expected)
        return ids

    def decode(self, encoded: pa.Array, check_texts: bool) -> pa.StringArray:
        """Decode binary token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        data, offsets = get_bytes_and_offsets(encoded)
        ids = data.view(ID_DTYPE)
        offsets = offsets // ID_DTYPE.itemsize
        surface_bytes, token_offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        first_nonempty = (
            np.searchsorted(token_offsets, token_offsets[offsets[:-1]], side="right")
            - 1
        )
        # A control token has no text, but the bytes on either side of it are decoded separately.
        control_positions = np.flatnonzero(np.diff(token_offsets) == 0)
        bounds = np.union1d(offsets, control_positions)
        runs = [
            _decode_bytes(run)
            for run in as_list(to_binary_array(surface_bytes, token_offsets[bounds]))
        ]
        texts = []
        for first, (start, end) in zip(
            first_nonempty, pairwise(np.searchsorted(bounds, offsets))
        ):
            text = "".join(runs[start:end])
            texts.append(text[1:] if text and self._loses_space[ids[first]] else text)

        ids_to_check = _to_id_lists(encoded if check_texts else encoded[:1])
        _assert_matches_library(
            texts[: len(ids_to_check)],
            [self._library.decode(x) or "" for x in ids_to_check],
        )
        return pa.array(texts, pa.string())

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_boundary

    def _encode_new(self, segments: list[str]) -> list[list[int]]:
        id_lists = [self._encode_segment(segment) for segment in segments]
        _assert_matches_library(
            id_lists, self._segment_library.encode(segments, num_threads=1)
        )
        return id_lists

    def _encode_segment(self, segment: str) -> list[int]:
        ids = []
        for symbol in merge_symbols(segment, self._costs):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids += map(self._byte_ids.get, symbol.encode())
        return ids


def _find_unmergeable_byte_pairs(pieces: dict[str, int]) -> np.ndarray:
    """Return a mask, indexed by ``left << 8 | right``, of character boundaries no piece spans."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
        can_split[left.encode()[-1], right.encode()[0]] = False
    return can_split.ravel()


def _decode_bytes(run: bytes) -> str:
    try:
        return run.decode()
    except UnicodeDecodeError:
        return run.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _to_id_lists(encoded: pa.Array) -> list[list[int]]:
    return [np.frombuffer(ids, ID_DTYPE).tolist() for ids in as_list(encoded)]


def _assert_matches_library(actual: list, expected: list) -> None:
    if actual != expected:
        raise ValueError(
            "the sentencepiece library disagrees: is this a plain merge-type model?"
        )
