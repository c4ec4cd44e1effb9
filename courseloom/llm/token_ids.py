"""Token ids packed as little-endian uint32 binary values, the layout that trainers memory-map."""

import struct
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import octet_length

from courseloom.llm.batches import as_list, to_binary_array, get_bytes_and_offsets

ID_DTYPE = np.dtype("<u4")
MAX_CACHED_SEGMENTS = 1_200_000
MAX_CACHED_BYTES = 32
MAX_CACHE_CHUNKS = 256
_CACHE_SCHEMA = pa.schema({"segment": pa.binary(), "ids": pa.large_binary()})


def ids_to_bytes(*ids: int) -> bytes:
    """Pack token ids into a binary value."""
    return struct.pack(f"<{len(ids)}I", *ids)


def count_ids(ids: Column | str) -> Column:
    """Return the number of token ids in a binary column."""
    return (octet_length(ids) / ID_DTYPE.itemsize).cast("bigint")


class SegmentEncoder:
    """Splits texts into segments that no token spans, and encodes each distinct segment once.

    ``boundary_fn`` returns a mask of the bytes before which a text can be split. ``encode_fn``
    returns the token ids of uncached segments, which are rare because words repeat. The cache is a
    bounded Arrow table, which uses a quarter of the memory of a dict.
    """

    def __init__(
        self,
        boundary_fn: Callable[[np.ndarray], np.ndarray],
        encode_fn: Callable[[list[str]], Iterable[list[int]]],
    ):
        self._cuts = boundary_fn
        self._encode_new = encode_fn
        self._known = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the binary token ids of each text."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.append(self._cuts(data), True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, bounds).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(bounds, offsets)])

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["segment"], segments)
        hits = self._known.filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        uncached = segments.take(miss_indices)
        encoded = self._encode_new(as_list(uncached.cast(pa.string())))
        misses = pa.table(
            [uncached, [ids_to_bytes(*ids) for ids in encoded]], _CACHE_SCHEMA
        )
        self._remember(hits, misses)
        input_order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return (
            pa.concat_tables([hits, misses])["ids"].combine_chunks().take(input_order)
        )

    def _remember(self, hits: pa.Table, misses: pa.Table) -> None:
        """Cache the short segments in ``misses``. If the cache is full, first evict all but ``hits``."""
        retained = hits if len(self._known) > MAX_CACHED_SEGMENTS else self._known
        if retained["segment"].num_chunks > MAX_CACHE_CHUNKS:
            retained = retained.combine_chunks()
        is_short = pc.less_equal(pc.binary_length(misses["segment"]), MAX_CACHED_BYTES)
        self._known = pa.concat_tables([retained, misses.filter(is_short)])
