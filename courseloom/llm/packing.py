"""Pack tokenized documents into fixed-size sequences with the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so the packing is planned on the length histogram, which
has at most ``capacity`` rows regardless of corpus size. Each piece is then matched to the plan by
its rank among pieces of the same length. This packs the whole corpus globally.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from courseloom.llm.token_ids import ID_DTYPE, ids_to_bytes, count_ids
from courseloom.operators.skew import get_shuffle_partition_count
from courseloom.workspace import stage_as_parquet

SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 20_000
_PLAN_COLUMNS = [
    "length",
    "first_rank",
    "n_pieces",
    "per_bin",
    "first_bin",
    "first_offset",
]


def split_into_pieces(
    tokenized: DataFrame, capacity: int = SEQUENCE_LENGTH, end_id: int = 0
) -> DataFrame:
    """Append ``end_id`` to the binary ``ids`` and split into ``doc_id, piece, start, length, ids``.

    Only documents longer than ``capacity`` are split. The first piece holds the remainder and the
    others are full. Null ``ids`` are treated as empty, so every row yields a piece. Other columns
    are dropped.
    """
    ids = concat(coalesce("ids", lit(b"")), lit(ids_to_bytes(end_id)))
    first_end = (count_ids("ids") - 1) % capacity + 1
    ends = posexplode(sequence(first_end, count_ids("ids"), lit(capacity)))
    exploded = tokenized.select("doc_id", ids.alias("ids")).select(
        "*", ends.alias("piece", "end")
    )
    start = greatest(col("end") - capacity, lit(0))
    length = col("end") - start
    piece_ids = substring(
        "ids", start * ID_DTYPE.itemsize + 1, length * ID_DTYPE.itemsize
    )
    return exploded.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        piece_ids.alias("ids"),
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Existing ``sequence_id`` and
    ``offset`` columns are replaced; others pass through. Duplicate rows and null ids are packed like
    any other piece, and the result does not depend on row order. Raises ``ValueError`` if a length
    is not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = stage_as_parquet(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).agg(F.count("*")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    plan_rows = [
        dict(zip(_PLAN_COLUMNS, values))
        for values in _build_packing_plan(histogram, capacity)
    ]
    schema = pa.schema([(name, pa.int64()) for name in _PLAN_COLUMNS])
    plan = spark.createDataFrame(pa.Table.from_pylist(plan_rows, schema))
    return (
        _rank_within_length(pieces, sum(histogram.values()))
        .join(broadcast(plan), "length")
        .withColumn("rank", col("rank") - col("first_rank"))
        .filter("rank >= 0 AND rank < n_pieces")
        .selectExpr(
            "row.*",
            "first_bin + rank div per_bin AS sequence_id",
            "first_offset + rank % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its binary ``ids`` and the layout of its ``pieces``."""
    metadata_columns = ["offset", "length", "doc_id", "piece"]
    sorted_pieces = sort_array(collect_list(struct(*metadata_columns, "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    piece_metadata = transform("pieces", lambda piece: piece.dropFields("ids"))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), piece_metadata.alias("pieces")
    )


def pack_minimum_slack_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each bin pattern (piece counts by length) and its bin count until all pieces are packed.

    A bin starts with the longest remaining piece, which must be placed anyway, and adds the
    combination that minimizes slack. That pattern stays optimal until one of its lengths runs short,
    which at least halves that length's remaining count, so the number of iterations depends only on
    ``capacity``.
    """
    remaining = {
        length: histogram[length] for length in sorted(histogram, reverse=True)
    }
    while remaining:
        longest = next(iter(remaining))
        pattern = solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        n_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= n_bins * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_bins


def solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter:
    """Select the lengths from ``length_counts`` with the largest sum not exceeding ``max_sum``.

    Bit s of the ``reachable`` bitset is set if sum s is achievable. Lengths are tried in mapping
    order until ``max_sum`` is reached, so listing long ones first saves the short ones, which are
    easier to place.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length, available in length_counts.items():
        if reachable >> max_sum:
            break
        # Binary decomposition: groups of 1, 2, 4, ... pieces can add up to any count.
        usable = min(available, max_sum // length)
        group_size = 1
        while usable:
            group_size = min(group_size, usable)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & mask
            usable = usable - group_size
            group_size = 2 * group_size

    selected = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _build_packing_plan(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield rows of ``_PLAN_COLUMNS`` that map the rank ranges of each length to bins."""
    assigned_counts, first_bin = Counter(), 0
    for pattern, n_bins in pack_minimum_slack_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, assigned_counts[
                length
            ], n_bins * count, count, first_bin, offset
            assigned_counts[length] += n_bins * count
            offset += length * count
        first_bin += n_bins


def _rank_within_length(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """Return ``length, row, rank``, ranking the pieces of each length from 0.

    Lengths can be heavily skewed, so pieces are hashed into shards (the same number of shards per
    task) and counted first. Each shard gets one offset row per length, holding the number of pieces
    of that length in earlier shards.
    """
    n_tasks = get_shuffle_partition_count(pieces)
    n_shards = n_tasks * (n_pieces // (n_tasks * PIECES_PER_SHARD) + 1)
    shard = pmod(xxhash64("doc_id", "piece"), lit(n_shards)).cast("int").alias("shard")
    sharded = pieces.select(
        "length", shard, struct("*").alias("row"), lit(1).alias("count")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    )
    shard_counts = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_counts.withColumn("count", cumulative_count - col("count"))

    with_offsets = sharded.unionByName(shard_offsets, allowMissingColumns=True)
    sort_keys = [isnotnull("row"), "row.doc_id", "row.piece"]
    shard_window = Window.partitionBy("shard", "length").orderBy(*sort_keys)
    rank = F.sum("count").over(shard_window.rowsBetween(Window.unboundedPreceding, -1))
    ranked = with_offsets.repartitionById(n_tasks, "shard").select(
        "length", "row", rank.alias("rank")
    )
    return ranked.filter("row IS NOT NULL")
