"""Forecasts for the latest term: course enrollment and which sections will be full.

A section's features are its season, its start hour, and the fill rates of its course and its
instructor in earlier terms. Training rows are built the same way, and the latest term's enrollment
is masked before any feature is computed to prevent target leakage.
"""

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    least,
    lit,
    when,
)

from courseloom.functions.meetings import parse_meeting_time
from courseloom.functions.text import is_named_instructor
from courseloom.operators.normalize import section_counts
from courseloom.operators.skew import lookup_join
from courseloom.schemas import COURSE_CODE_KEY, SEASON_CODES, SITE_COURSE_KEY
from courseloom.workspace import materialize

# Sentinel seat count that registrars use for sections with no seat limit.
UNLIMITED_SEATS = 999
# Prior weight, in sections, for shrinking course and instructor history towards the mean.
PRIOR_SECTIONS = 2
# Cap historical fill rates so that one incorrect seat limit does not skew the whole course.
MAX_PAST_FILL_RATE = 1.5

_HAS_SEAT_LIMIT = f"seats > 0 AND seats != {UNLIMITED_SEATS}"
_HOUR_BUCKETS = [(1, 8), (9, 11), (12, 14), (15, 23)]
_FEATURES = [
    "season_fill",
    "course_record",
    "instructor_record",
    "instructor IS NULL",
    f"NOT coalesce({_HAS_SEAT_LIMIT}, false)",
    *[f"hour BETWEEN {first} AND {last}" for first, last in _HOUR_BUCKETS],
]


def forecast_course_enrollment(
    enrollment: DataFrame, max_past_fill: float = MAX_PAST_FILL_RATE
) -> DataFrame:
    """Return ``actual``, ``baseline`` and ``predicted`` enrollment per course in the latest term.

    The baseline is the course's mean over earlier terms, or the mean of all courses for a new one.
    The forecast sums each section's seats times its predicted fill rate, which may exceed 1.
    Sections without a valid seat limit use the course's historical mean section size. Training fill
    rates are capped at ``max_past_fill``; pass ``math.inf`` to disable the cap.
    """
    sections_df = _flag_latest_term(_aggregate_sections(enrollment), max_past_fill)
    features_df = materialize(_add_features(sections_df))
    expected_fill = _fit_and_score(
        LinearRegression(solver="normal", regParam=1e-4), features_df, "fill", 1.0
    )

    totals_df = sections_df.groupBy(*COURSE_CODE_KEY, "is_newest").agg(
        expr("sum(coalesce(students, 0)) AS total"), count("*").alias("n_sections")
    )
    past_totals_df = totals_df.filter("NOT is_newest")
    means = expr("struct(avg(total) AS total, sum(total) / sum(n_sections) AS section)")
    history_df = past_totals_df.groupBy(*SITE_COURSE_KEY).agg(means.alias("means"))
    imputed_means = coalesce("means", past_totals_df.agg(means).scalar())

    expected_students = when(expr(_HAS_SEAT_LIMIT), col("seats") * expected_fill)
    latest_df = (
        features_df.filter("is_newest")
        .groupBy(*COURSE_CODE_KEY)
        .agg(
            expr("sum(coalesce(students, 0)) AS actual"),
            F.sum(expected_students).alias("seated"),
            (count("*") - count(expected_students)).alias("n_unlimited"),
        )
    )
    return (
        latest_df.join(history_df, SITE_COURSE_KEY, "left")
        .withColumn("means", imputed_means)
        .selectExpr(
            *COURSE_CODE_KEY,
            "actual",
            "coalesce(means.total, 0) AS baseline",
            "greatest(coalesce(seated, 0) + n_unlimited * coalesce(means.section, 0), 0) AS predicted",
        )
    )


def predict_full_sections(
    enrollment: DataFrame, max_past_fill: float = MAX_PAST_FILL_RATE
) -> DataFrame:
    """Return actual ``is_full`` and its predicted ``probability`` per section in the latest term."""
    valid_df = _aggregate_sections(enrollment).filter(
        "seats > 0 AND students IS NOT NULL"
    )
    sections_df = _flag_latest_term(valid_df, max_past_fill)
    features_df = materialize(
        _add_features(sections_df).selectExpr("*", "students >= seats AS is_full")
    )
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=30, tol=1e-4
    )
    log_odds = _fit_and_score(estimator, features_df, "is_full", 0.0)
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    return features_df.filter("is_newest").select(
        *COURSE_CODE_KEY, "crn", "sec", "is_full", probability
    )


def _aggregate_sections(enrollment: DataFrame) -> DataFrame:
    instructor = when(is_named_instructor(col("instructor")), col("instructor"))
    hour = parse_meeting_time(col("start_time")).substr(1, 2).cast("int")
    return section_counts(
        enrollment, F.min(instructor).alias("instructor"), F.max(hour).alias("hour")
    )


def _flag_latest_term(sections_df: DataFrame, max_fill: float) -> DataFrame:
    """Add ``is_newest`` and ``fill``, the fraction of seats taken (null in the latest term)."""
    sections_df = materialize(sections_df)
    latest_term_id = sections_df.agg(F.max("term_id")).first()[0]
    has_known_fill = expr(f"NOT is_newest AND {_HAS_SEAT_LIMIT} AND students >= 0")
    fill = when(has_known_fill, least(col("students") / col("seats"), lit(max_fill)))
    flagged_df = sections_df.withColumn("is_newest", col("term_id") == latest_term_id)
    return flagged_df.withColumn("fill", fill)


def _add_features(sections_df: DataFrame) -> DataFrame:
    season_filters = [col("term_id").endswith(code) for code in SEASON_CODES.values()]
    overall_mean, *season_means = sections_df.agg(
        avg("fill"),
        *[avg(when(in_season, col("fill"))) for in_season in season_filters],
    ).first()
    season_fill = coalesce(
        *map(when, season_filters, season_means), lit(overall_mean), lit(0.0)
    )
    features_df = base_df = sections_df.withColumn("season_fill", season_fill)

    feature_keys = {
        "course_record": SITE_COURSE_KEY,
        "instructor_record": ["site_id", "instructor"],
    }
    for name, keys in feature_keys.items():
        residuals_df = base_df.groupBy(*keys, "term_id").agg(
            expr("sum(fill - season_fill) AS excess"), count("fill").alias("n")
        )
        term_window = Window.partitionBy(*keys).orderBy("term_id")
        past_window = term_window.rowsBetween(Window.unboundedPreceding, -1)
        smoothed_residual = F.sum("excess").over(past_window) / (
            F.sum("n").over(past_window) + PRIOR_SECTIONS
        )
        history_df = residuals_df.select(
            *keys, "term_id", smoothed_residual.alias(name)
        )
        features_df = lookup_join(features_df, history_df, [*keys, "term_id"], "left")
    return features_df.fillna(0.0, subset=list(feature_keys))


def _fit_and_score(
    estimator: Estimator, features_df: DataFrame, label: str, default_score: float
) -> Column:
    """Fit a linear model on earlier terms and return its score, or ``default_score`` if no data."""
    features = [expr(feature).cast("double") for feature in _FEATURES]
    train_df = features_df.filter(f"NOT is_newest AND {label} IS NOT NULL").select(
        array_to_vector(array(*features)).alias("features"),
        col(label).cast("double").alias("label"),
    )
    if train_df.isEmpty():
        return lit(default_score)
    model = estimator.fit(train_df)
    # Round to remove floating-point noise from the nondeterministic summation order across tasks.
    weighted_features = [
        x * round(float(weight), 6) for x, weight in zip(features, model.coefficients)
    ]
    return sum(weighted_features, lit(round(model.intercept, 6)))
