"""Weakly supervised quality classifier, trained from overlapping and conflicting heuristics.

Each labeling function votes good or bad on a document, or abstains. Expectation-maximization over
the votes of the whole corpus estimates each function's vote distribution per class, which turns a
document's votes into a probability. These soft labels train a linear model on hashed word shapes,
which also scores documents that no labeling function covers.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from courseloom.llm.batches import (
    TokenizedTexts,
    combine_hashes,
    get_bytes_and_offsets,
    is_run_start,
    map_texts,
    lengths_to_offsets,
    split_words,
)
from courseloom.llm.factorization import FactorizationMachine, SparseRows, fit

MAX_TRAINING_ROWS = 20_000
N_FEATURES = 1 << 11
# ABSTAIN is informative to the label model. NO_VOTE marks a text too short to evaluate.
ABSTAIN, GOOD, BAD, NO_VOTE = range(4)
_SYMBOLS, _SENTENCE_ENDS = b"#*$%&|<>=~^{}\\", b".!?"


class LabelingFunction(NamedTuple):
    """Heuristic that votes good if ``statistic`` is within ``usual`` and bad outside ``tolerable``.

    It abstains in between, and skips texts with fewer than ``min_words`` words.
    """

    statistic: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 20


_EMPTY_RANGE = (1, 0)
LABELING_FUNCTIONS = (
    LabelingFunction("plain_share", (0.85, 1), (0.65, 1), min_words=0),
    LabelingFunction("symbol_share", _EMPTY_RANGE, (0, 0.2), min_words=5),
    LabelingFunction("capitals_share", _EMPTY_RANGE, (0, 0.5), min_words=5),
    LabelingFunction("short_word_share", (0.12, 0.7), (0.04, 0.9)),
    LabelingFunction("sentence_end_share", (0.02, 0.25), (0.005, 0.5), min_words=50),
    LabelingFunction("repeat_share", _EMPTY_RANGE, (0, 0.5)),
    LabelingFunction("stutter_share", _EMPTY_RANGE, (0, 0.3), min_words=5),
    LabelingFunction("commonest_word_share", (0, 0.15), (0, 0.3)),
)


class LabelModel(NamedTuple):
    """Prior of the good class, and vote probabilities by class (good first) and labeling function."""

    good_share: float
    vote_chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        good_likelihood, bad_likelihood = np.exp(
            np.einsum("clv,plv->cp", np.log(self.vote_chances), _one_hot_encode(votes))
        )
        return (
            good_likelihood
            * self.good_share
            / (
                good_likelihood * self.good_share
                + bad_likelihood * (1 - self.good_share)
            )
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeling function's estimated accuracy when it does not abstain."""
        joint_good = self.vote_chances[0] * self.good_share
        joint_bad = self.vote_chances[1] * (1 - self.good_share)
        correct = joint_good[:, GOOD] + joint_bad[:, BAD]
        incorrect = joint_good[:, BAD] + joint_bad[:, GOOD]
        return correct / (correct + incorrect)


class QualityModel(NamedTuple):
    """The fitted label model and the scorer trained on its soft labels."""

    labels: LabelModel
    scorer: FactorizationMachine


def train(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit the label model on the votes of all rows, then fit the scorer on a soft-labeled sample.

    The sample has at most ``max_rows`` documents, selected by a hash of ``doc_id``, with one text
    per id and null ids excluded. Votes are collected to the driver as counts of their few distinct
    patterns. With empty input, the model predicts 0.5.
    """
    vote_pattern = map_texts(
        "text",
        lambda texts: pa.array(_encode_vote_patterns(_TokenFeatures(texts))),
        "long",
    )
    pattern_counts = (
        docs.groupBy(vote_pattern.alias("pattern")).count().toArrow().sort_by("pattern")
    )
    label_model = fit_label_model(
        _decode_vote_patterns(pattern_counts["pattern"].to_numpy()),
        pattern_counts["count"].to_numpy(),
    )

    def featurize(texts: pa.Array) -> pa.Array:
        tokens = _TokenFeatures(texts)
        columns = [_encode_vote_patterns(tokens), _extract_features(tokens).pack()]
        return pa.StructArray.from_arrays(columns, ["pattern", "features"])

    sample_ids = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    sample = docs.select("doc_id", "text").join(broadcast(sample_ids), "doc_id")
    example = map_texts("text", featurize, "struct<pattern: long, features: binary>")
    featurized = sample.select("doc_id", example.alias("example"))
    examples = featurized.groupBy("doc_id").agg(F.max("example").alias("example"))
    table = examples.select("doc_id", "example.*").toArrow().sort_by("doc_id")
    soft_labels = label_model.posterior(
        _decode_vote_patterns(table["pattern"].to_numpy())
    )
    features = SparseRows.unpack(table["features"].combine_chunks())
    return QualityModel(label_model, fit(features, soft_labels, N_FEATURES, rank=0))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability from 0 to 1 that the whole ``text`` is good.

    Rows are scored independently. Null texts and texts with no words score 0.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens = _TokenFeatures(texts)
        return pa.array(
            model.scorer.probabilities(_extract_features(tokens)) * (tokens.n_words > 0)
        )

    return docs.withColumn("score", map_texts("text", score_batch, "double"))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> LabelModel:
    """Fit a Dawid-Skene model by EM, assuming labeling functions are independent given the class.

    ``votes`` has one row per vote pattern, and ``counts`` holds each pattern's document count. The
    initial posterior decreases with each bad vote, which determines which latent class is good.
    """
    one_hot_votes = _one_hot_encode(votes)
    p_good = 0.95 * 0.25 ** (votes == BAD).sum(axis=1)
    for _ in range(max_steps):
        weights = np.stack([p_good, 1 - p_good]) * counts
        smoothed_counts = np.einsum("cp,plv->clv", weights, one_hot_votes) + 0.5
        prior = (weights[0].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            prior, smoothed_counts / smoothed_counts.sum(axis=2, keepdims=True)
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.allclose(prev_p_good, p_good, atol=1e-6):
            break
    return model


class _TokenFeatures:
    """Word-level features for a batch of texts, used by the labeling functions and the scorer."""

    def __init__(self, texts: pa.Array):
        self.row, self.code, vocabulary = words = split_words(texts)
        self.n_words = np.bincount(self.row, minlength=len(texts))
        trimmed = pc.utf8_trim(vocabulary, ".,;:?()\"'¡¿«»„“”‘’")
        data, offsets = get_bytes_and_offsets(vocabulary)
        # One value per vocabulary entry, indexed by ``code``.
        self.last_byte = np.append(data, 0)[offsets[1:] - 1]
        self.length = pc.utf8_length(trimmed).to_numpy()
        self.is_letters = pc.utf8_is_alpha(trimmed).to_numpy(zero_copy_only=False)
        self.is_title = pc.utf8_is_title(trimmed).to_numpy(zero_copy_only=False)
        self.is_capitals = pc.utf8_is_upper(trimmed).to_numpy(zero_copy_only=False) & (
            self.length > 1
        )
        # One value per word occurrence.
        self.stutters = ~is_run_start(self.code) & ~is_run_start(self.row)
        self.repeats = _ends_repeated_trigram(words)

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by ``mask``."""
        counts = np.bincount(self.row[mask], minlength=len(self.n_words))
        return counts / np.maximum(self.n_words, 1)


def _ends_repeated_trigram(words: TokenizedTexts) -> np.ndarray:
    """Flag each word that ends a trigram occurring more than once in its text."""
    row, code = words.row, words.code
    trigram_hashes = combine_hashes(row[2:], row[:-2], code[2:], code[1:-1], code[:-2])
    order = np.argsort(trigram_hashes)
    is_first = is_run_start(trigram_hashes[order])
    is_repeated = np.zeros(len(row), bool)
    is_repeated[2:][order[~(is_first & np.roll(is_first, -1))]] = True
    is_repeated[2:] &= row[2:] == row[:-2]
    return is_repeated


def _count_pairs(
    row: np.ndarray, item: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows, items and counts of the distinct (row, item) pairs, in sorted order."""
    keys = np.sort(row << 32 | item)
    run_starts = np.flatnonzero(is_run_start(keys))
    return (
        keys[run_starts] >> 32,
        keys[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(keys)),
    )


def _compute_statistics(tokens: _TokenFeatures) -> dict[str, np.ndarray]:
    row, _, counts = _count_pairs(tokens.row, tokens.code)
    max_word_counts = np.zeros_like(tokens.n_words)
    np.maximum.at(max_word_counts, row, counts)
    is_plain = tokens.is_letters & ~tokens.is_capitals
    vocabulary_masks = {
        "plain_share": is_plain,
        "symbol_share": np.isin(tokens.last_byte, list(_SYMBOLS)),
        "capitals_share": tokens.is_capitals,
        "short_word_share": is_plain & (tokens.length <= 3),
        "sentence_end_share": np.isin(tokens.last_byte, list(_SENTENCE_ENDS)),
    }
    return {
        **{
            name: tokens.share(mask[tokens.code])
            for name, mask in vocabulary_masks.items()
        },
        "repeat_share": tokens.share(tokens.repeats),
        "stutter_share": tokens.share(tokens.stutters),
        "commonest_word_share": max_word_counts / np.maximum(tokens.n_words, 1),
    }


def _encode_vote_patterns(tokens: _TokenFeatures) -> np.ndarray:
    """Encode each text's votes as the digits of a base-4 integer."""
    statistics = _compute_statistics(tokens)
    patterns = np.zeros_like(tokens.n_words)
    for position, (name, usual, tolerable, min_words) in enumerate(LABELING_FUNCTIONS):
        value = statistics[name]
        conditions = [
            tokens.n_words < min_words,
            (value < tolerable[0]) | (value > tolerable[1]),
            (value >= usual[0]) & (value <= usual[1]),
        ]
        patterns += np.select(conditions, [NO_VOTE, BAD, GOOD], ABSTAIN) * 4**position
    return patterns


def _decode_vote_patterns(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 4 ** np.arange(len(LABELING_FUNCTIONS)) % 4


def _one_hot_encode(votes: np.ndarray) -> np.ndarray:
    return (votes[..., None] == [ABSTAIN, GOOD, BAD]).astype(float)


def _extract_features(tokens: _TokenFeatures) -> SparseRows:
    """Return the square root of each hashed word shape's relative frequency per text.

    A shape combines case, length, trailing punctuation and repetition.
    """
    trailing_punctuation = tokens.last_byte * np.isin(
        tokens.last_byte, list(_SYMBOLS + _SENTENCE_ENDS + b",;:")
    )
    case_flags = [tokens.is_letters, tokens.is_title, tokens.is_capitals]
    vocabulary_shapes = combine_hashes(
        *case_flags, tokens.length.clip(max=12), trailing_punctuation
    )
    word_shapes = combine_hashes(
        vocabulary_shapes[tokens.code], 2 * tokens.stutters + tokens.repeats
    )
    row, feature, counts = _count_pairs(
        tokens.row, (word_shapes % N_FEATURES).astype(np.int64)
    )
    offsets = lengths_to_offsets(np.bincount(row, minlength=len(tokens.n_words)))
    return SparseRows(feature, np.sqrt(counts / tokens.n_words[row]), offsets)
