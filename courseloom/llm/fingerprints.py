"""Document fingerprinting with a homomorphic multiset hash.

Each paragraph (a non-empty line, delimited by LF) is hashed to a vector of lanes, and the
fingerprint is the sum of those vectors modulo powers of two. It is therefore independent of
paragraph order and can be updated incrementally without reading the rest of the text.

The leading lanes are uniformly random, so equal fingerprints imply equal multisets. They are summed
modulo 2**32, which exceeds the number of times a paragraph can repeat in a text, so duplicates
never cancel out. The remaining lanes are 1 or -1 and summed modulo 2**16, so the angle between two
fingerprints estimates their paragraph overlap.
"""

from hashlib import shake_128
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from courseloom.llm.batches import (
    as_list,
    to_binary_array,
    get_bytes_and_offsets,
    is_run_start,
    iter_text_chunks,
)

N_UNIFORM_LANES = 32
N_SIGN_LANES = 192
N_LANES = N_UNIFORM_LANES + N_SIGN_LANES
PARAGRAPHS_PER_BATCH = 10_000
_LANE_DTYPE = np.dtype("<u4")
_FINGERPRINT_DTYPE = np.dtype(
    [("uniform", _LANE_DTYPE, N_UNIFORM_LANES), ("signs", "<u2", N_SIGN_LANES)]
)
_EMPTY_FINGERPRINT = bytes(_FINGERPRINT_DTYPE.itemsize)


def compute_fingerprint(text: Column | str) -> Column:
    """Compute the 512-byte multiset hash of a text's paragraphs; all zeros if null or empty."""

    @arrow_udf("binary")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return _pack_fingerprints(_sum_paragraph_vectors(texts))

    return fingerprint_udf(text)


def update_fingerprint(
    fingerprint: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Add the paragraphs of ``inserted`` to a fingerprint and remove those of ``deleted``.

    A null in any argument is treated as having no paragraphs.
    """

    @arrow_udf("binary")
    def update_udf(
        fingerprints: pa.Array, added: pa.Array, removed: pa.Array
    ) -> pa.Array:
        return _pack_fingerprints(
            _unpack_fingerprints(fingerprints)
            + _sum_paragraph_vectors(added)
            - _sum_paragraph_vectors(removed)
        )

    return update_udf(fingerprint, inserted, deleted)


def estimate_cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the cosine similarity of paragraph counts from two fingerprints, in [0, 1].

    Equal fingerprints return 1. The standard error is at most 0.08, unless a text repeats a few
    paragraphs about 32,000 times and their counts overflow. Null is treated as the empty
    fingerprint.
    """

    @arrow_udf("double")
    def cosine_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left_lanes = _unpack_fingerprints(left_batch)
        right_lanes = _unpack_fingerprints(right_batch)
        signs = [
            lanes[:, N_UNIFORM_LANES:].astype(np.int16).astype(float)
            for lanes in (left_lanes, right_lanes)
        ]
        norms = np.linalg.norm(signs[0], axis=1) * np.linalg.norm(signs[1], axis=1)
        cosine = np.einsum("ij,ij->i", *signs) / np.maximum(norms, 1)
        return pa.array(
            np.where((left_lanes == right_lanes).all(axis=1), 1, cosine.clip(0, 1))
        )

    return cosine_udf(left, right)


def _sum_paragraph_vectors(texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), N_LANES), _LANE_DTYPE)
    encoded = (
        text
        for chunk in iter_text_chunks(texts)
        for text in as_list(chunk.cast(pa.large_binary()))
    )
    indexed_paragraphs = (
        (row, paragraph)
        for row, text in enumerate(encoded)
        for paragraph in text.split(b"\n")
        if paragraph
    )
    while batch := list(islice(indexed_paragraphs, PARAGRAPHS_PER_BATCH)):
        rows, paragraphs = zip(*batch)
        rows = np.array(rows)
        starts = np.flatnonzero(is_run_start(rows))
        sums[rows[starts]] += np.add.reduceat(
            _hash_to_vectors(paragraphs), starts, dtype=np.uint32
        )
    return sums


def _hash_to_vectors(paragraphs: tuple[bytes, ...]) -> np.ndarray:
    n_uniform_bytes = N_UNIFORM_LANES * _LANE_DTYPE.itemsize
    digests = b"".join(
        shake_128(paragraph).digest(n_uniform_bytes + N_SIGN_LANES // 8)
        for paragraph in paragraphs
    )
    digest_bytes = np.frombuffer(digests, np.uint8).reshape(len(paragraphs), -1)
    signs = (
        np.unpackbits(digest_bytes[:, n_uniform_bytes:], axis=1).astype(_LANE_DTYPE) * 2
        - 1
    )
    return np.hstack([digest_bytes[:, :n_uniform_bytes].view(_LANE_DTYPE), signs])


def _unpack_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    data, _ = get_bytes_and_offsets(fingerprints.fill_null(_EMPTY_FINGERPRINT))
    records = data.view(_FINGERPRINT_DTYPE)
    return np.hstack([records["uniform"], records["signs"]])


def _pack_fingerprints(lanes: np.ndarray) -> pa.BinaryArray:
    records = np.empty(len(lanes), _FINGERPRINT_DTYPE)
    records["uniform"], records["signs"] = np.hsplit(lanes, [N_UNIFORM_LANES])
    return to_binary_array(
        records.view(np.uint8), np.arange(len(lanes) + 1) * _FINGERPRINT_DTYPE.itemsize
    )
