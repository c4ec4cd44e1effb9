"""Weak supervision recovers labeller accuracies and trains a scorer that matches ground truth."""

from collections import Counter

import numpy as np
import pytest

from courseloom.llm import quality_classifier, queries
from courseloom.llm.quality_classifier import ABSTAIN, BAD, GOOD, NO_VOTE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_colliding_columns,
    split_words,
)
from tests.support import collect_dicts, read_table_rows, collect_tuples


def junk(seed):
    """Return synthetic low-quality text by corrupting prose in one of three ways."""
    words = split_words(prose(seed))
    return ["$$$ ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 80)][
        seed % 3
    ]


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.5])
    is_good = rng.random(40_000) < 0.7
    voted_good = (rng.random((40_000, 5)) < accuracies) == is_good[:, None]
    abstentions = rng.choice(
        [ABSTAIN, NO_VOTE, -1], voted_good.shape, p=[0.2, 0.1, 0.7]
    )
    votes = np.where(abstentions >= 0, abstentions, np.where(voted_good, GOOD, BAD))
    model = quality_classifier.fit_label_model(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert ((model.posterior(votes) >= 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean() + 0.03


def test_scores_unseen_edge_case_and_duplicate_texts(spark):
    texts = [*map(prose, range(300)), *map(junk, range(60)), *EDGE_CASE_TEXTS]
    docs = with_colliding_columns(documents(spark, texts, [None, *range(len(texts))]))
    model = quality_classifier.train(docs.union(docs), max_rows=250)

    unseen_texts = [*map(prose, range(500, 510)), prose(0, 50_000)]
    unseen_texts += [*map(junk, range(500, 509)), *EDGE_CASE_TEXTS]
    scored_df = quality_classifier.score(
        with_colliding_columns(documents(spark, unseen_texts)), model
    )
    scores = [score for [score] in collect_tuples(scored_df.select("score"))]
    assert [score >= 0.5 for score in scores[:20]] == [True] * 11 + [False] * 9
    assert scores[20:23] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores)


def test_empty_training_set_gives_neutral_score(spark):
    model = quality_classifier.train(documents(spark, []))
    assert (
        quality_classifier.score(documents(spark, ["a text"]), model).first().score
        == 0.5
    )
    assert quality_classifier.score(documents(spark, []), model).isEmpty()


def test_sample_corpus_predictions_match_unseen_labels(spark, larger_dir):
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in collect_dicts(queries.quality_scores(spark, larger_dir))
    }
    labels = read_table_rows(larger_dir, "labels")
    confusion_matrix = Counter(
        (label["quality"], kept_by_id[label["doc_id"]]) for label in labels
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
