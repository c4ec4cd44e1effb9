"""Toxicity classification with a factorization machine over hashed terms.

Besides a weight per term, the model learns pairwise interactions that a linear model cannot
express, such as an insult combined with the mention of a group. Terms are the lowercased words of
the full text and their stems. Only terms associated with the label, alone or in a pair, become
features, because spurious pairs among a document's hundreds of other words would mask the signal.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count_if, explode, xxhash64

from courseloom.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    hash_strings,
    is_run_start,
    map_texts,
    lengths_to_offsets,
    split_words,
)
from courseloom.llm.factorization import FactorizationMachine, SparseRows, fit
from courseloom.workspace import stage_as_parquet

MAX_TRAINING_ROWS = 50_000
MAX_PAIR_ROWS = 5000
RANK = 8
STEM_CHARS = 5
# Critical value of the G-test at p = 0.001.
MIN_G_STATISTIC = 10.8
# Pairs are only tested among terms frequent enough to co-occur in this many examples by chance.
MIN_COOCCURRENCES = 5
TERMS_PER_PANEL = 512
_TERM_BITS = 31


class ToxicityModel(NamedTuple):
    """The sorted hashes of the feature ``terms`` and the factorization machine fitted on them."""

    terms: np.ndarray
    machine: FactorizationMachine


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_pair_rows: int = MAX_PAIR_ROWS,
    rank: int = RANK,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_rows`` labels are sampled by a hash of ``doc_id``, and only those documents'
    features are collected to the driver. At most ``max_pair_rows`` of them are searched for
    interaction terms. Other label values and null ids are ignored. Rows with the same id are
    deduplicated into one example, which is toxic if any of its labels is. With no examples, every
    score is 0.5.
    """
    labels_df = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_df = broadcast(labels_df.orderBy(xxhash64("doc_id")).limit(max_rows))
    labelled_df = docs.select("doc_id", "text").join(sample_df, "doc_id")
    examples = stage_as_parquet(
        labelled_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )

    pair_sample_df = stage_as_parquet(
        examples.orderBy(xxhash64("doc_id")).select("doc_id").limit(max_pair_rows)
    )
    interaction_terms = _select_interaction_terms(
        examples.join(broadcast(pair_sample_df), "doc_id")
    )
    terms = np.union1d(_select_informative_terms(examples), interaction_terms)
    return ToxicityModel(
        terms, fit(*_collect_features(examples, terms), len(terms), rank)
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability (0 to 1) that the full ``text`` is toxic.

    Rows are scored independently. A null or empty text gets the same score as a text that contains
    none of the model's terms.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.machine.probabilities(_extract_features(texts, model.terms))
        )

    return docs.withColumn("score", map_texts("text", score_batch, "double"))


def compute_pair_gains(
    presence: np.ndarray, toxic: np.ndarray, term_indices: np.ndarray
) -> np.ndarray:
    """Return the maximum interaction gain for each term in ``term_indices``.

    A pair's gain is its G statistic minus that of its stronger term. ``presence`` has one row of
    packed bits per term. Only two panels (blocks of rows) are unpacked at a time, so the memory
    used by the matrix products does not grow with the vocabulary.
    """
    totals = len(toxic), toxic.sum()

    def iter_panels(bits: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for start in range(0, len(bits), TERMS_PER_PANEL):
            packed = bits[start : start + TERMS_PER_PANEL]
            panel = np.unpackbits(packed, axis=1, count=len(toxic)).astype(np.float32)
            toxic_panel = panel[:, toxic == 1]
            yield panel, toxic_panel, _g_statistic(
                panel.sum(axis=1), toxic_panel.sum(axis=1), *totals
            )

    gains = []
    for left, left_toxic, left_g in iter_panels(presence[term_indices]):
        max_gains = np.zeros(len(left))
        for right, right_toxic, right_g in iter_panels(presence):
            pair_g = _g_statistic(left @ right.T, left_toxic @ right_toxic.T, *totals)
            pair_gains = pair_g - np.maximum.outer(left_g, right_g)
            max_gains = np.maximum(max_gains, pair_gains.max(axis=1))
        gains.extend(max_gains)
    return np.array(gains)


def _select_informative_terms(examples: DataFrame) -> np.ndarray:
    """Return the hashes of all terms significantly associated with the label."""
    n_total, n_total_toxic = examples.agg(
        F.count("*"), count_if(col("toxic") == 1)
    ).first()

    @arrow_udf("double")
    def g_statistic_udf(n: pa.Array, n_toxic: pa.Array) -> pa.Array:
        return pa.array(
            _g_statistic(n.to_numpy(), n_toxic.to_numpy(), n_total, n_total_toxic)
        )

    informative_df = _count_terms(examples).filter(
        g_statistic_udf("n", "n_toxic") >= MIN_G_STATISTIC
    )
    return informative_df.select("term").toArrow()["term"].to_numpy()


def _select_interaction_terms(examples: DataFrame) -> np.ndarray:
    """Return the hashes of terms that are more informative as a pair than either is alone.

    The search is distributed across tasks, using a broadcast bitmap with one bit per frequent term
    and sampled example.
    """
    spark = examples.sparkSession
    frequent_df = _count_terms(examples).filter(
        col("n") ** 2 >= MIN_COOCCURRENCES * examples.count()
    )
    terms = np.sort(frequent_df.select("term").toArrow()["term"].to_numpy())
    rows, toxic = _collect_features(examples, terms)
    presence = spark.sparkContext.broadcast(_build_presence_bitmap(rows, len(terms)))

    @arrow_udf("double")
    def gain_udf(term_indices: pa.Array) -> pa.Array:
        return pa.array(
            compute_pair_gains(presence.value, toxic, term_indices.to_numpy())
        )

    # Correct for multiple comparisons, since each term is tested against every term.
    min_gain = MIN_G_STATISTIC + 2 * math.log1p(len(terms))
    return terms[
        spark.range(len(terms))
        .filter(gain_udf("id") >= min_gain)
        .toArrow()["id"]
        .to_numpy()
    ]


def _build_presence_bitmap(rows: SparseRows, n_terms: int) -> np.ndarray:
    """Return a packed bitmap with one row per term and a bit set for each example containing it."""
    bits = np.zeros((n_terms, math.ceil(rows.n_rows / 8)), np.uint8)
    for row, (start, end) in enumerate(pairwise(rows.offsets)):
        bits[rows.feature[start:end], row // 8] |= 0x80 >> row % 8
    return bits


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count the examples (``n``) and toxic examples (``n_toxic``) that contain each ``term``."""

    def extract_term_lists(texts: pa.Array) -> pa.Array:
        terms, offsets = _hash_distinct_terms(texts)
        return pa.ListArray.from_arrays(offsets, terms.astype(np.int32))

    term_lists = map_texts("text", extract_term_lists, "array<int>")
    exploded_df = examples.select("toxic", explode(term_lists).alias("term"))
    return exploded_df.groupBy("term").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("n_toxic")
    )


def _g_statistic(
    n: np.ndarray, n_toxic: np.ndarray, n_total: int, n_total_toxic: int
) -> np.ndarray:
    """Return the G (likelihood-ratio) statistic for splitting ``n`` examples from the rest."""

    def log_likelihood(n_positive: np.ndarray, size: np.ndarray) -> np.ndarray:
        counts = [n_positive, size - n_positive]
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(size, 1))
            for count in counts
        )

    split_ll = log_likelihood(n_toxic, n) + log_likelihood(
        n_total_toxic - n_toxic, n_total - n
    )
    return 2 * (split_ll - log_likelihood(n_total_toxic, n_total))


def _collect_features(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect each example's presence features over the sorted ``terms``, and its label."""
    features = map_texts(
        "text", lambda texts: _extract_features(texts, terms).pack(), "binary"
    )
    table = (
        examples.withColumn("features", features)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    return (
        SparseRows.unpack(table["features"].combine_chunks()),
        table["toxic"].to_numpy(),
    )


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    hashes, offsets = _hash_distinct_terms(texts, among=terms)
    return SparseRows(np.searchsorted(terms, hashes), np.ones(len(hashes)), offsets)


def _hash_distinct_terms(
    texts: pa.Array, among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct term hashes as one flat array, with per-text offsets."""
    punct_to_space = np.arange(256, dtype=np.uint8)
    punct_to_space[list(punctuation.encode())] = ord(" ")
    data, offsets = get_bytes_and_offsets(texts)
    words = split_words(
        to_binary_array(punct_to_space[data], offsets).view(pa.string())
    )
    vocabulary = pc.utf8_lower(pc.utf8_trim(words.vocabulary, "¡¿«»„“”‘’…–—"))

    keys = []
    for form in (vocabulary, pc.utf8_slice_codeunits(vocabulary, 0, STEM_CHARS)):
        hashes = (hash_strings(form) >> 64 - _TERM_BITS).astype(np.int64)
        mask = slice(None) if among is None else np.isin(hashes, among)[words.code]
        keys.append(words.row[mask] << _TERM_BITS | hashes[words.code[mask]])
    sorted_keys = np.sort(np.concatenate(keys))
    row, term = np.divmod(sorted_keys[is_run_start(sorted_keys)], 1 << _TERM_BITS)
    return term, lengths_to_offsets(np.bincount(row, minlength=len(texts)))
