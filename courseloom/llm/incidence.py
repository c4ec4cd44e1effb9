"""Per-task operations on blocks of the document-by-shingle incidence matrix.

Each row holds the sorted 64-bit hashes of a document's distinct shingles. The ``jaccard`` module
partitions the matrix into blocks and distributes them across tasks.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from courseloom.llm.batches import (
    to_binary_array,
    combine_hashes,
    get_bytes_and_offsets,
    hash_strings,
    is_run_start,
    lengths_to_offsets,
    concat_ranges,
    split_by_weight,
    split_words,
)

# Dense multiplication is cheaper for columns that contribute to over 1 in this many output cells.
DENSE_THRESHOLD = 256
CELLS_PER_BATCH = 2_000_000
ROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "anchor": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.binary(),
    }
)


class SparseBlock(NamedTuple):
    """A block of matrix rows in CSR format: concatenated ``columns`` and row ``offsets``."""

    columns: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(self.n_rows), np.diff(self.offsets))


def build_shingle_block(texts: pa.Array, shingle_size: int) -> SparseBlock:
    """Build one row per text. Non-empty texts shorter than a shingle are padded to one."""
    words = split_words(pc.ascii_lower(texts.fill_null("")))
    n_words = np.bincount(words.row, minlength=len(texts))
    starts = lengths_to_offsets(n_words + shingle_size - 1)
    padded_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], n_words)] = hash_strings(words.vocabulary)[
        words.code
    ]
    n_windows = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    window_hashes = combine_hashes(
        *[padded_hashes[shift:][: starts[-1]] for shift in range(shingle_size)]
    )
    hashes = window_hashes[concat_ranges(starts[:-1], n_windows)]
    offsets = lengths_to_offsets(n_windows)

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = is_run_start(hashes)
    is_distinct[offsets[:-1][n_windows > 0]] = True
    return SparseBlock(hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets])


def count_block_shingles(docs: pa.Table, shingle_size: int, n_stripes: int) -> pa.Table:
    """Return a block's shingle ``keys`` and their document ``counts``, one row per column stripe.

    A key is the low 32 bits of a hash. Collisions only overestimate frequencies, so they cannot
    cause missed matches.
    """
    hashes = np.sort(
        build_shingle_block(docs["text"].combine_chunks(), shingle_size).columns
    )
    run_starts = np.flatnonzero(is_run_start(hashes))
    counts = np.diff(run_starts, append=len(hashes)).clip(max=255).astype(np.uint8)
    stripes = (hashes[run_starts] >> 32) * n_stripes >> 32
    stripe_starts = np.flatnonzero(is_run_start(stripes))
    offsets = np.append(stripe_starts, len(run_starts))
    return pa.table(
        {
            "stripe": stripes[stripe_starts].astype(np.int32),
            "block": pa.repeat(docs["block"][0], len(stripe_starts)),
            "keys": to_binary_array(hashes[run_starts].astype(np.uint32), offsets),
            "counts": to_binary_array(counts, offsets),
        }
    )


def grade_stripe(counted: pa.Table) -> pa.Table:
    """Return each block's ``grades``: the floored log2 of each key's corpus-wide count."""
    counts, offsets = get_bytes_and_offsets(counted["counts"].combine_chunks())
    keys = get_bytes_and_offsets(counted["keys"].combine_chunks())[0].view(np.uint32)
    key_ranks = _dense_ranks(keys)
    grades = np.log2(np.bincount(key_ranks, counts)).astype(np.uint8)[key_ranks]
    partition_keys = counted.select(["block", "stripe"])
    return partition_keys.append_column("grades", to_binary_array(grades, offsets))


def build_reduced_rows(
    docs: pa.Table, stripe_grades: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.Table:
    """Return each shingle set's size and ``digest``, plus the columns needed to compute overlaps.

    ``shared`` omits grade 0 columns, which occur in no other document. A match must overlap at
    least ``threshold`` of a row, so rows with fewer shared columns are pruned as candidates.
    Matching rows must also intersect in their ``prefix`` (prefix filtering): the rarest columns,
    one more than a match is allowed to miss. ``anchor`` is a MinHash of the remaining columns,
    which similar rows are likely to share.
    """
    docs = docs.sort_by("doc_id")
    block = build_shingle_block(docs["text"].combine_chunks(), shingle_size)
    column_grades, _ = get_bytes_and_offsets(
        stripe_grades.sort_by("stripe")["grades"].combine_chunks()
    )
    grades = column_grades[_dense_ranks(block.columns)]
    shared_counts = np.diff(lengths_to_offsets(grades > 0)[block.offsets]).tolist()

    rows, seen_digests = [], set()
    bounds = pairwise(block.offsets.tolist())
    for doc_id, (start, end), n_shared in zip(
        docs["doc_id"].to_pylist(), bounds, shared_counts
    ):
        rows.append({"doc_id": doc_id, "n_shingles": end - start})
        if doc_id is None or start == end:
            continue
        columns = block.columns[start:end].view(np.int64)
        row_grades = grades[start:end]
        digest = rows[-1]["digest"] = xxhash.xxh3_128_digest(columns)
        min_overlap = -(-(end - start) * threshold.numerator // threshold.denominator)
        if n_shared >= min_overlap and digest not in seen_digests:
            seen_digests.add(digest)
            shared = columns[row_grades > 0]
            rarest_first = shared[np.argsort(row_grades[row_grades > 0], kind="stable")]
            rows[-1]["anchor"] = rarest_first[-min_overlap:].max()
            rows[-1]["prefix"] = rarest_first[: n_shared - min_overlap + 1]
            rows[-1]["shared"] = shared.tobytes()
    return pa.Table.from_pylist(rows, ROW_SCHEMA)


def count_overlaps(left: SparseBlock, right: SparseBlock) -> np.ndarray:
    """Compute ``left @ right.T``, the number of columns shared by each pair of rows."""
    product = np.zeros((left.n_rows, right.n_rows), np.int64)
    order = np.argsort(right.columns)
    right_rows = right.row_numbers()[order]
    sorted_cols = right.columns[order]
    starts = np.flatnonzero(is_run_start(sorted_cols))
    right_counts = np.diff(starts, append=len(sorted_cols))
    col_ids = np.searchsorted(sorted_cols[starts], left.columns).clip(
        max=len(starts) - 1
    )
    in_both = sorted_cols[starts][col_ids] == left.columns
    left_rows = left.row_numbers()[in_both]
    col_ids = col_ids[in_both]

    is_dense = (
        np.bincount(col_ids, minlength=len(starts)) * right_counts * DENSE_THRESHOLD
        > product.size
    )
    dense_cols = np.flatnonzero(is_dense)
    panel_width = max(CELLS_PER_BATCH // max(product.shape), 1)
    for panel in (
        dense_cols[i : i + panel_width] for i in range(0, len(dense_cols), panel_width)
    ):
        left_dense, right_dense = (
            np.zeros((n_rows, len(panel)), np.float32) for n_rows in product.shape
        )
        in_panel = is_dense[col_ids] & (col_ids >= panel[0]) & (col_ids <= panel[-1])
        left_dense[left_rows[in_panel], np.searchsorted(panel, col_ids[in_panel])] = 1
        panel_indices = np.repeat(np.arange(len(panel)), right_counts[panel])
        right_dense[
            right_rows[concat_ranges(starts[panel], right_counts[panel])], panel_indices
        ] = 1
        product += (left_dense @ right_dense.T).astype(np.int64)

    left_rows = left_rows[~is_dense[col_ids]]
    col_ids = col_ids[~is_dense[col_ids]]
    for start, end in split_by_weight(right_counts[col_ids], CELLS_PER_BATCH):
        batch_cols = col_ids[start:end]
        flat_indices = np.repeat(
            left_rows[start:end] * right.n_rows, right_counts[batch_cols]
        )
        flat_indices += right_rows[
            concat_ranges(starts[batch_cols], right_counts[batch_cols])
        ]
        product += np.bincount(flat_indices, minlength=product.size).reshape(
            product.shape
        )
    return product


def compute_tile_edges(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield ``src, dst, similarity`` edges for row pairs that meet the Jaccard ``threshold``.

    Input must be sorted by ``host, tile``, with each tile's host rows before its probe rows (those
    with ``visits`` set). Probe rows are compared with the host rows; in tile 0, all rows are also
    compared with the host rows before them. With ``spanning``, each tile emits only a spanning
    forest, which preserves its connected components with at most one edge per row.
    """
    for rows, bounds in _iter_complete_tiles(batches):
        entries, offsets = get_bytes_and_offsets(rows["shared"])
        entries, offsets = entries.view(np.int64), offsets // 8
        nodes, sizes, tiles = (
            rows[name].to_numpy() for name in ("node", "n_shingles", "tile")
        )
        n_host_rows_before = lengths_to_offsets(
            ~rows["visits"].to_numpy(zero_copy_only=False)
        )

        def slice_block(start: int, end: int) -> SparseBlock:
            block_offsets = offsets[start : end + 1]
            return SparseBlock(
                entries[block_offsets[0] : block_offsets[-1]],
                block_offsets - block_offsets[0],
            )

        tile_edges = []
        for start, end in bounds:
            host_end = start + n_host_rows_before[end] - n_host_rows_before[start]
            probe_start = host_end if tiles[start] else start + 1
            if probe_start == end:
                continue
            intersection = count_overlaps(
                slice_block(probe_start, end), slice_block(start, host_end)
            )
            union = sizes[probe_start:end, None] + sizes[start:host_end] - intersection
            is_match = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            probe_indices, host_indices = np.nonzero(
                np.tril(is_match, probe_start - start - 1)
            )
            if spanning:
                edges = _spanning_edges(
                    nodes[start:end], probe_indices + probe_start - start, host_indices
                )
                tile_edges.append((*edges, np.full(len(edges[0]), np.nan)))
            else:
                similarity = (
                    intersection[probe_indices, host_indices]
                    / union[probe_indices, host_indices]
                )
                tile_edges.append(
                    (
                        nodes[probe_start + probe_indices],
                        nodes[start + host_indices],
                        similarity,
                    )
                )
        if tile_edges:
            columns = [np.concatenate(parts) for parts in zip(*tile_edges)]
            yield pa.record_batch(columns, ["src", "dst", "similarity"])


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Yield batches with the bounds of their complete tiles, buffering the trailing tile."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        is_start = is_run_start(rows["host"].to_numpy()) | is_run_start(
            rows["tile"].to_numpy()
        )
        starts = np.flatnonzero(is_start).tolist()
        yield rows, list(pairwise(starts))
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield rows, [(0, len(rows))]


def _spanning_edges(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> tuple:
    """Return an edge from each non-root node to the smallest node in its connected component.

    ``src`` and ``dst`` give the input edges as indices into ``nodes``.
    """
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    root = np.arange(len(unique_nodes))
    src, dst = inverse[src], inverse[dst]
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
    is_non_root = unique_nodes[root] != unique_nodes
    return unique_nodes[is_non_root], unique_nodes[root][is_non_root]


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    order = np.argsort(values)
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.cumsum(is_run_start(values[order]), dtype=np.int32) - 1
    return ranks
