"""Text counts match a Python reference, and calibration picks the strictest cutoffs labels allow."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import array_join, col

from courseloom.llm import quality_rules, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    prose,
    with_colliding_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def make_labelled_docs(spark, *groups):
    """Build synthetic labelled documents from ``(lang, quality, symbols_per_word, count)`` groups."""
    doc_specs = [group[:3] for group in groups for _ in range(group[3])]
    rows = [
        (
            doc_id,
            prose(doc_id, 100) + "#" * round(100 * symbols_per_word),
            lang,
            quality,
        )
        for doc_id, (lang, quality, symbols_per_word) in enumerate(doc_specs)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, quality int"
    )


def compute_symbol_cutoffs(docs, labels=None):
    cutoffs = quality_rules.calibrate(docs, labels or docs)
    return dict(collect_tuples(cutoffs.select("stratum", "cutoffs.symbols")))


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "é#", " ", " ", "\n", "\xa0", "\r"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        prose(1, 49),
        prose(1, 50),
        "spam and eggs " * 40_000,
    ]
    docs = with_colliding_columns(
        documents(spark, texts * 2, [None] * 2 * len(texts), lang=None)
    )
    verdicts_df = quality_rules.apply_quality_rules(
        docs, quality_rules.calibrate(docs, make_labelled_docs(spark))
    )
    assert_no_python_udfs(verdicts_df)
    assert verdicts_df.columns == [*docs.columns, "verdict"]
    actual_df = verdicts_df.select("text", "verdict.*").select(
        "text", *reference_counts(""), "kept"
    )
    expected_counts = [{"text": text, **reference_counts(text)} for text in texts * 2]
    assert_same_rows(
        actual_df, [{**row, "kept": not row["base_failed"]} for row in expected_counts]
    )


def test_binomial_cdf_matches_exact_value(spark):
    cases = [(0, 0), (0, 59), (3, 100), (100, 100), (930, 20_000)]
    cdf = quality_rules.binomial_cdf(col("k"), col("n"), 0.05)
    actual = collect_tuples(spark.createDataFrame(cases, "k long, n long").select(cdf))
    for (k, n), [probability] in zip(cases, actual):
        exact = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert probability == pytest.approx(float(exact), rel=1e-9)


def test_binomial_cdf_matches_normal_approximation_for_large_n(spark):
    trials = 19 * 10**10
    two_sigma_below_mean = trials // 20 - 2 * 95_000
    cdf = quality_rules.binomial_cdf(col("k"), col("n"), 0.05)
    cases_df = spark.createDataFrame([(two_sigma_below_mean, trials)], "k long, n long")
    assert cases_df.select(cdf).first()[0] == pytest.approx(0.02275, rel=0.01)


def test_calibrates_cutoff_per_stratum(spark):
    docs = make_labelled_docs(
        spark,
        *[("prose", 1, 0, 150), ("prose", 0, 0.35, 20)],
        *[("code", 1, 0.7, 150), ("code", 0, 1.5, 20), ("code", 0, 0.35, 200)],
        *[(None, 1, 0, 150), (None, 0, 3, 5)],
        *[("rare", 1, 0, 30), ("rare", 0, 3, 30)],
    )
    cutoffs = quality_rules.calibrate(docs, docs)
    symbol_cutoffs = dict(collect_tuples(cutoffs.select("stratum", "cutoffs.symbols")))
    assert symbol_cutoffs == {"prose": 0.3, "code": 1.0, None: 2.0}
    rejected_df = quality_rules.apply_quality_rules(docs, cutoffs).filter(
        "NOT verdict.kept"
    )
    actual = collect_tuples(
        rejected_df.select("lang", "quality", array_join("verdict.failed_rules", ""))
    )
    n_rejected = {"prose": 20, "code": 20, None: 5}
    assert Counter(actual) == {
        (lang, 0, "symbols"): n for lang, n in n_rejected.items()
    }


def test_more_strata_require_more_labels_and_duplicates_do_not_count(spark):
    # 0.95 ** 59 is just under 5%, and 0.95 ** 72 just under half of that.
    minimal_stratum = [("a", 1, 0, 59), ("a", 0, 3, 1)]
    assert compute_symbol_cutoffs(make_labelled_docs(spark, *minimal_stratum)) == {
        "a": 2.0
    }
    docs = make_labelled_docs(
        spark, *minimal_stratum, ("b", 1, 0, 72), ("b", 0, 3, 1), ("a", None, 0, 50)
    )
    assert compute_symbol_cutoffs(docs.union(docs)) == {"b": 2.0}


def test_empty_input(spark):
    docs = make_labelled_docs(spark)
    assert quality_rules.apply_quality_rules(
        docs, quality_rules.calibrate(docs, docs)
    ).isEmpty()


def test_sample_corpus_matches_reference_counts_and_labels(spark, sample_dir):
    verdicts = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_verdicts(spark, sample_dir))
    }
    for document in read_table_rows(sample_dir, "documents"):
        assert (
            reference_counts(document["text"]).items()
            <= verdicts[document["doc_id"]].items()
        )
    confusion_matrix = Counter(
        (label["quality"], verdicts[label["doc_id"]]["kept"])
        for label in read_table_rows(sample_dir, "labels")
        if not verdicts[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
