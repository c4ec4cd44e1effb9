"""The factorization machine learns term interactions and is accurate on held-out documents."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from courseloom.llm import factorization, queries, toxicity
from courseloom.llm.tables import read_documents, read_labels
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_colliding_columns
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)

# Synthetic data: each adjective is toxic with one subject and non-toxic with the other.
PHRASES = [
    *[("Filthy zorblings!", 1)] * 2,
    ("clever parasites", 1),
    ("filthy parasites", 0),
    ("clever zorblings", 0),
    *[("", 0)] * 5,
]


@pytest.fixture(scope="module")
def phrased(spark):
    phrases = enumerate(PHRASES * 200)
    rows = [
        (doc_id, f"{prose(doc_id, 20)} {phrase}", toxic)
        for doc_id, (phrase, toxic) in phrases
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_scores_and_gradients_match_pairwise_definition():
    rng = np.random.default_rng(1)
    dense = rng.random((6, 5)) * (rng.random((6, 5)) < 0.6)
    row_idx, feature_idx = np.nonzero(dense)
    rows = factorization.SparseRows(
        feature_idx, dense[row_idx, feature_idx], np.searchsorted(row_idx, range(7))
    )
    model = factorization.FactorizationMachine(
        *[rng.normal(size=shape) for shape in (1, 5, (3, 5))]
    )
    interactions = np.einsum(
        "ri,ij,rj->r", dense, np.triu(model.factors.T @ model.factors, 1), dense
    )
    expected = 1 / (1 + np.exp(-model.bias - dense @ model.weights - interactions))
    assert model.probabilities(rows) == pytest.approx(expected)

    targets = rng.random(6)

    def log_loss():
        probs = model.probabilities(rows)
        return -np.mean(targets * np.log(probs) + (1 - targets) * np.log(1 - probs))

    for param, gradient in zip(model, model.gradients(rows, targets)):
        for idx in np.ndindex(param.shape):
            base_loss = log_loss()
            param[idx] += 1e-7
            assert (log_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-4
            )


@pytest.mark.parametrize(("rank", "is_perfect"), [(8, True), (0, False)])
def test_learning_term_interactions_requires_nonzero_rank(phrased, rank, is_perfect):
    model = toxicity.train(phrased, phrased.filter("doc_id < 1800"), rank=rank)
    held_out_df = toxicity.score(phrased.filter("doc_id >= 1800"), model)
    assert held_out_df.filter("int(score >= 0.5) != toxic").isEmpty() is is_perfect


def test_learns_pairs_of_individually_uninformative_terms(spark):
    # Synthetic data: each of the four words appears equally often in toxic and non-toxic texts.
    adjectives = ["filthy", "clever"]
    subjects = ["zorblings", "parasites"]
    rows = [
        (
            i,
            f"{adjectives[i % 2]} {prose(i, 40)} {subjects[i // 2 % 2]}",
            int(i % 4 in (0, 3)),
        )
        for i in range(600)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.filter("doc_id < 400"))
    held_out_df = toxicity.score(docs.filter("doc_id >= 400"), model)
    assert held_out_df.filter("int(score >= 0.5) != toxic").isEmpty()


def test_blockwise_pair_gains_match_brute_force(monkeypatch):
    rng = np.random.default_rng(2)
    term_masks = rng.random((11, 45)) < 0.5
    toxic = (term_masks[1] & term_masks[9]).astype(int)

    def g_statistic(mask):
        observed = np.bincount(2 * mask + toxic, minlength=4).reshape(2, 2)
        expected_counts = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(
            toxic
        )
        return 2 * np.sum(
            observed[observed > 0]
            * np.log(observed[observed > 0] / expected_counts[observed > 0])
        )

    def pair_gain(left, right):
        return g_statistic(left & right) - max(g_statistic(left), g_statistic(right))

    monkeypatch.setattr(toxicity, "TERMS_PER_PANEL", 4)
    actual = toxicity.compute_pair_gains(
        np.packbits(term_masks, axis=1), toxic, np.arange(1, 11)
    )
    expected = [
        max(pair_gain(left, right) for right in term_masks) for left in term_masks[1:]
    ]
    assert actual == pytest.approx(expected, abs=1e-3)


def test_trains_on_capped_sample_with_invalid_labels_and_scores_edge_cases(
    spark, phrased
):
    invalid_df = spark.createDataFrame(
        [(None, "x", 1), (1, None, None), (2, "", 7)], phrased.schema
    )
    train_df = with_colliding_columns(phrased.union(phrased).union(invalid_df))
    model = toxicity.train(train_df, train_df, max_rows=1000)
    assert not len(toxicity.train(train_df, train_df, max_rows=5).terms)
    texts = [*EDGE_CASE_TEXTS, "and so on " * 50_000 + " FILTHY,zorblings"]
    scored_df = toxicity.score(
        documents(spark, texts).withColumn("score", lit("old")), model
    )
    *non_toxic_scores, toxic_score = [
        score for [score] in collect_tuples(scored_df.select("score"))
    ]
    assert len(set(non_toxic_scores)) == 1
    assert 0 < non_toxic_scores[0] < 0.5 < toxic_score <= 1


def test_learns_all_terms_in_large_toxic_vocabulary(spark):
    # Synthetic data: 3,000 numbers represent toxic terms, and each is used eight times.
    text_expr = "if(id < 24000, concat('you ', id % 3000), 'you there') AS text"
    docs = spark.range(50_000).selectExpr(
        "id AS doc_id", text_expr, "int(id < 24000) AS toxic"
    )
    scored_df = toxicity.score(docs, toxicity.train(docs, docs))
    assert scored_df.filter("int(score >= 0.5) != toxic").isEmpty()


def test_empty_training_set_gives_neutral_score(spark, phrased):
    model = toxicity.train(phrased.limit(0), phrased.limit(0))
    scored_df = toxicity.score(documents(spark, ["a", None]), model)
    assert collect_tuples(scored_df.select("score")) == [(0.5,)] * 2
    assert toxicity.score(documents(spark, []), model).isEmpty()


def test_sample_corpus_held_out_recall_and_false_positive_rate(spark, larger_dir):
    scores = {
        row["doc_id"]: row
        for row in collect_dicts(queries.toxicity_scores(spark, larger_dir))
    }
    confusion_matrix = Counter(
        (label["toxic"], scores[label["doc_id"]]["predicted"])
        for label in read_table_rows(larger_dir, "labels")
        if scores[label["doc_id"]]["held_out"]
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, sample_dir, tmp_path
):
    flipped_label = expr(f"if({queries.HOLDOUT_CONDITION}, 1 - toxic, toxic)")
    labels = read_labels(spark, sample_dir).withColumn("toxic", flipped_label)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_documents(spark, sample_dir).select("doc_id", "text").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(
            queries.toxicity_scores(spark, data_dir)
            for data_dir in (str(tmp_path), sample_dir)
        )
    )
