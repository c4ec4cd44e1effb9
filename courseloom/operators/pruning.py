"""Key-based pruning that reduces scans and shuffles when a job needs only part of a large table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from courseloom.operators.columns import filter_not_null
from courseloom.operators.skew import MAX_BROADCAST_KEYS, lookup_join
from courseloom.workspace import materialize, stage_as_parquet

MAX_FILTER_KEYS = 1000
# The Bloom filter is a table of 64-bit words. Four keys per word give about 0.5% false positives.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4
MAX_BLOOM_WORDS = 1 << 22


def prefilter_by_key(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return a superset of the rows whose integer ``key`` is in ``keys_df``, without shuffling any.

    The keys, or their range if there are many, are pushed down so that Parquet can skip row groups.
    A range filter is refined by broadcasting up to ``max_broadcast_keys`` keys, or a Bloom filter
    beyond that. Any false positives are left for the caller's own join to remove.
    """
    non_null_keys = filter_not_null(keys_df, key).select(key)
    collected_keys = non_null_keys.distinct().limit(max_broadcast_keys + 1).toArrow()
    if collected_keys.num_rows > min(MAX_FILTER_KEYS, max_broadcast_keys):
        in_range = df.filter(
            col(key).between(*non_null_keys.agg(F.min(key), F.max(key)).first())
        )
        if collected_keys.num_rows > max_broadcast_keys:
            return split_by_bloom_filter(in_range, non_null_keys, [key])[0]
        broadcast_keys = broadcast(df.sparkSession.createDataFrame(collected_keys))
        return in_range.join(broadcast_keys, key, "left_semi").select(*df.columns)
    in_list = ", ".join(f"{value:d}L" for value in collected_keys[key].to_pylist())
    return df.filter(f"`{key}` IN ({in_list})" if in_list else "false")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return exactly the rows whose ``keys`` are in ``keys_df``, pruning on the first key column.

    Only keys are shuffled. A small ``keys_df`` is broadcast. Otherwise the keys to exclude are
    broadcast, after a Bloom filter reduces their number if needed. Both inputs are read repeatedly,
    so they should be cheap to recompute.
    """
    pruned = prefilter_by_key(df, keys_df, keys[0])
    keys_df = keys_df.select(*keys)
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        return lookup_join(pruned, broadcast(keys_df), keys, "left_semi")
    excluded_keys = stage_as_parquet(
        lookup_join(pruned.select(*keys).distinct(), keys_df, keys, "left_anti")
    )
    n_excluded = excluded_keys.count()
    if n_excluded > MAX_BROADCAST_KEYS:
        pruned = split_by_bloom_filter(pruned, keys_df, keys)[0]
        excluded_keys = stage_as_parquet(
            split_by_bloom_filter(excluded_keys, keys_df, keys)[0]
        )
    if not n_excluded:
        return pruned
    return lookup_join(pruned, excluded_keys, keys, "left_anti", null_safe=True)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may be in ``keys_df`` and definite non-matches.

    Neither output is shuffled: a Bloom filter of at most ``MAX_BLOOM_WORDS`` rows is broadcast.
    Exceeding its capacity only adds false positives. Nulls match. ``keys_df`` is read twice.
    """
    n_words = min(keys_df.count() // KEYS_PER_WORD + 1, MAX_BLOOM_WORDS)
    digest = xxhash64(*[col(key).cast(df.schema[key].dataType) for key in keys])
    word_index = shiftrightunsigned(digest, 6 * BITS_PER_KEY) % n_words
    bit_mask = _bloom_bit_mask(digest)
    words = materialize(
        keys_df.groupBy(word_index.alias("_slot")).agg(bit_or(bit_mask).alias("_word"))
    )
    might_contain = (word_index == words["_slot"]) & (
        words["_word"].bitwiseAND(bit_mask) == bit_mask
    )
    bloom_filter = broadcast(words)
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def sparse_lookup_join(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Perform a null-safe left join, shuffling only the rows of ``df`` that may have a match.

    Useful when rows are wide and most have no match. Both inputs are read repeatedly.
    """
    candidates, unmatched = split_by_bloom_filter(df, lookup, keys)
    joined = lookup_join(candidates, lookup, keys, "left", null_safe=True)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _bloom_bit_mask(digest: Column) -> Column:
    """Build a 64-bit mask, using successive 6-bit groups of ``digest`` as bit positions."""
    single_bit_masks = expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    positions = [
        shiftright(digest, 6 * group).bitwiseAND(63) for group in range(BITS_PER_KEY)
    ]
    masks = [single_bit_masks[position.cast("int")] for position in positions]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
