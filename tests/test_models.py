"""Test the models for accuracy against baselines on held-out data, leakage and edge cases."""

import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import expr

from courseloom.models import forecasts, similarity, topics
from courseloom.queries import curriculum, demand, sql
from courseloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_record,
    collect_dicts,
    run_duckdb_query,
    table,
)


def test_forecast_beats_historical_mean_baseline(spark, sample_dir):
    courses = collect_dicts(demand.forecast_course_enrollment(spark, sample_dir))
    model_mae, baseline_mae = (
        fmean(abs(row[column] - row["actual"]) for row in courses)
        for column in ("predicted", "baseline")
    )
    assert len(courses) > 500
    assert model_mae < 0.7 * baseline_mae


def test_forecast_covers_every_course_in_latest_term(spark, data_dir):
    totals = defaultdict(Counter)
    for row in run_duckdb_query(data_dir, sql.statement("section_counts")):
        totals[row["site_id"], row["subject"], row["number"]][row["term_id"]] += row[
            "students"
        ]
    latest_term = max(
        (term for terms in totals.values() for term in terms), default=None
    )
    history = {
        key: [n for term, n in terms.items() if term < latest_term]
        for key, terms in totals.items()
    }
    all_counts = [n for counts in history.values() for n in counts]
    expected = [
        {
            **dict(site_id=key[0], term_id=latest_term, subject=key[1], number=key[2]),
            **dict(
                actual=terms[latest_term], baseline=fmean(history[key] or all_counts)
            ),
        }
        for key, terms in totals.items()
        if latest_term in terms
    ]
    courses = collect_dicts(demand.forecast_course_enrollment(spark, data_dir))
    assert all(0 <= course.pop("predicted") < math.inf for course in courses)
    assert_same_rows(courses, expected)


def test_full_sections_rank_above_open_sections(spark, sample_dir):
    sections = collect_dicts(demand.predict_full_sections(spark, sample_dir))
    full_scores, open_scores = (
        np.array([row["probability"] for row in sections if row["is_full"] is label])
        for label in (True, False)
    )
    assert all(0 <= row["probability"] <= 1 for row in sections)
    assert np.greater.outer(full_scores, open_scores).mean() > 0.85


def test_scores_every_section_with_seat_counts_in_latest_term(spark, data_dir):
    latest_sections_sql = """
        WITH counted AS (
            SELECT site_id, term_id, subject, number, crn, sec,
                max(current_enrollment) >= max(max_enrollment) AS is_full
            FROM enrollment GROUP BY ALL HAVING max(max_enrollment) > 0)
        FROM counted WHERE COLUMNS(*) IS NOT NULL QUALIFY term_id = max(term_id) OVER ()"""
    predictions_df = demand.predict_full_sections(spark, data_dir)
    assert_same_rows(
        predictions_df.drop("probability"),
        run_duckdb_query(data_dir, latest_sections_sql),
    )


@pytest.mark.parametrize(("max_past_fill", "predicted"), [(1.5, 60), (math.inf, 80)])
def test_forecast_can_exceed_capacity(spark, max_past_fill, predicted):
    records = [
        make_record(term_id="202501", crn=crn, current_enrollment=80)
        for crn in range(3)
    ]
    enrollment = table(spark, "enrollment", [*records, make_record()])
    [course] = collect_dicts(
        forecasts.forecast_course_enrollment(enrollment, max_past_fill)
    )
    assert course["predicted"] == pytest.approx(predicted)


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (forecasts.forecast_course_enrollment, "actual"),
        (forecasts.predict_full_sections, "is_full"),
    ],
)
def test_latest_enrollment_does_not_leak_into_forecasts(
    spark, sample_dir, model, outcome
):
    enrollment = read_table(spark, sample_dir, "enrollment")
    perturbed_df = enrollment.withColumn(
        "current_enrollment",
        expr("if(term_id = '202509', current_enrollment * 7 % 31, current_enrollment)"),
    )
    assert_same_rows(model(perturbed_df).drop(outcome), model(enrollment).drop(outcome))


@pytest.mark.parametrize("earlier_students", [[], [0], [10, 10], [40, 45], [None]])
def test_forecasts_handle_sparse_or_single_class_history(spark, earlier_students):
    history = [
        make_record(term_id="202509", crn=crn, current_enrollment=students)
        for crn, students in enumerate(earlier_students)
    ]
    enrollment = table(
        spark,
        "enrollment",
        [*history, make_record(), make_record(number="9999", crn=7)],
    )
    probabilities = [
        row["probability"]
        for row in collect_dicts(forecasts.predict_full_sections(enrollment))
    ]
    predictions = [
        row["predicted"]
        for row in collect_dicts(forecasts.forecast_course_enrollment(enrollment))
    ]
    assert [0 <= probability <= 1 for probability in probabilities] == [True, True]
    assert [0 <= prediction <= 60 for prediction in predictions] == [True, True]


def test_predicts_correct_subject_for_most_held_out_courses(spark, sample_dir):
    courses = collect_dicts(curriculum.suggest_course_subject(spark, sample_dir))
    assert len(courses) > 150
    assert all(
        row["number"][2] in "01" and 0 < row["confidence"] <= 1 for row in courses
    )
    assert fmean(row["predicted_subject"] == row["subject"] for row in courses) > 0.55


def described(spark, *courses):
    return table(spark, "course_desc", [(1, "202601", *course) for course in courses])


def make_synthetic_words(prefix, count):
    """Return ``count`` space-separated alphabetic words that are unique to ``prefix``."""
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(
        f"{prefix}x{number}".translate(digits_to_letters) for number in range(count)
    )


def test_subjects_with_rare_words_get_distinct_topics_in_large_vocabulary(spark):
    sizes = [(5200, 4)] * 4 + [(6, 3)] * 8
    courses = [
        (str(subject), str(number), make_synthetic_words(subject, n_words))
        for subject, (n_words, n_courses) in enumerate(sizes)
        for number in range(n_courses)
    ]
    actual = collect_dicts(topics.assign_course_topics(described(spark, *courses)))
    assert len({row["topic"] for row in actual}) == len(
        {(row["topic"], row["subject"]) for row in actual}
    )
    for row in actual:
        subject_words = make_synthetic_words(row["subject"], 5200).split()
        assert len(row["top_words"]) == 5 and set(row["top_words"]) <= set(
            subject_words
        )


def test_topics_align_with_subjects(spark, sample_dir):
    courses = collect_dicts(curriculum.course_topics(spark, sample_dir))
    subjects_by_topic = defaultdict(Counter)
    for course in courses:
        subjects_by_topic[course["topic"], *course["top_words"]][course["subject"]] += 1
    assert sorted(topic for topic, *_ in subjects_by_topic) == list(range(20))
    # A topic built from a single boilerplate sentence has fewer than five top words.
    assert all(len(set(words)) == len(words) <= 5 for _, *words in subjects_by_topic)
    assert all("".join(words).islower() for _, *words in subjects_by_topic)
    assert (
        max(counts.total() for counts in subjects_by_topic.values()) < len(courses) / 3
    )
    max_subject_size = max(Counter(course["subject"] for course in courses).values())
    assert (
        sum(max(counts.values()) for counts in subjects_by_topic.values())
        > 3 * max_subject_size
    )


@pytest.mark.parametrize(
    "texts", [[], ["42"], ["Clay."], ["Clay."] * 3, ["Clay.", "Clay.", "7"]]
)
def test_topic_assignment_handles_very_few_courses(spark, texts):
    course_desc = described(
        spark, *[("ART", str(number), text) for number, text in enumerate(texts)]
    )
    courses = collect_dicts(topics.assign_course_topics(course_desc))
    assert len(courses) == len(texts)
    assert len({(texts[int(row["number"])], row["topic"]) for row in courses}) == len(
        set(texts)
    )
    assert all(
        0 <= row["topic"] < 20 and row["top_words"] is not None for row in courses
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.75, 1])
def test_similar_courses_match_brute_force_jaccard(spark, threshold):
    rng = np.random.default_rng(5)
    vocabulary = [first + second for first in "abcd" for second in "wxyz"]
    word_sets = [set(rng.choice(vocabulary, rng.integers(1, 25))) for _ in range(150)]
    courses = [("ART", f"{i:04}", " ".join(words)) for i, words in enumerate(word_sets)]
    expected = [
        {
            "number_a": f"{i:04}",
            "number_b": f"{j:04}",
            "similarity": len(x & y) / len(x | y),
        }
        for j, y in enumerate(word_sets)
        for i, x in enumerate(word_sets[:j])
        if len(x & y) / len(x | y) >= threshold
    ]
    actual_df = similarity.find_similar_courses(described(spark, *courses), threshold)
    assert expected
    assert_same_rows(actual_df.select("number_a", "number_b", "similarity"), expected)


def test_word_ranking_shuffles_once_and_matches_skew_path(spark, monkeypatch):
    word_sets_df = spark.range(300).selectExpr(
        "least(id % 10, 2) AS site_id",
        "id AS set_id",
        "array('the', 'a' || id % 7, 'b' || id % 11, 'own' || id) AS words",
    )
    ranked_df = similarity._rank_shared_words(word_sets_df)
    assert get_final_plan(ranked_df).count("Exchange") == 1
    monkeypatch.setattr(similarity, "WORDS_PER_TASK", 200)
    assert_same_rows(similarity._rank_shared_words(word_sets_df), ranked_df)
