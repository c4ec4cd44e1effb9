"""Utilities for processing text as Arrow arrays within a task, in chunks of a few megabytes."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order, each with its source row and ``vocabulary`` index."""

    row: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array


def map_texts(
    texts: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of a string or binary column, treating null as empty.

    Spark keeps several off-heap copies of each batch, so ``ARROW_BATCH_BYTES_KEY`` is set to the
    chunk size unless the session already configures it.
    """
    conf = SparkSession.active().conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, CHUNK_BYTES)

    @arrow_udf(return_type)
    def map_chunks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_chunks(batch))
        release_memory()

    return map_chunks_udf(texts)


def release_memory() -> None:
    """Release unused Arrow memory, which a Python worker would otherwise retain across stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Any], source: Any
) -> Callable[[], Any]:
    """Return a getter that lazily computes ``factory(source)`` once per Python worker.

    The result is cached inside the broadcast value, which workers reuse across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of about ``CHUNK_BYTES`` without splitting any text. Nulls become empty."""
    for start, end in split_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES
    ):
        yield texts[start:end].fill_null("")


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive chunks, each under ``limit`` excluding its last item."""
    chunk_ids = (np.cumsum(weights) - weights) // limit
    return pairwise([*np.flatnonzero(is_run_start(chunk_ids)).tolist(), len(weights)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap ``values`` in a zero-copy binary array, split at the given element ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    return TokenizedTexts(
        word_lists.value_parent_indices().to_numpy()[non_empty],
        codes[non_empty],
        encoded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = as_list(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def combine_hashes(*arrays: np.ndarray) -> np.ndarray:
    """Combine integer arrays element-wise into order-sensitive 64-bit hashes."""
    combined = np.zeros(len(arrays[0]), np.uint64)
    for array in arrays:
        combined += array.astype(np.uint64, copy=False)
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> np.uint64(32)
    return combined
