"""Heuristic quality rules with statistically calibrated cutoffs, in plain Spark SQL.

Each rule has candidate cutoffs ordered from lenient to strict, and a level is an index into all of
these lists. Labelled documents are used to certify, per stratum, the levels at which the combined
rules have a low false rejection rate. No cutoff is stricter than the certified levels.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    factorial,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    max_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from courseloom.llm.arrays import let, null_to_empty
from courseloom.operators.columns import compute_once
from courseloom.operators.pruning import split_by_bloom_filter
from courseloom.operators.skew import lookup_join
from courseloom.workspace import stage_as_parquet

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
N_LEVELS = 6
# Rule name -> (numerator, denominator, cutoffs). A rule rejects when the ratio exceeds the cutoff.
RULES = {
    "symbols": ("n_symbols", "n_words", [2.0, 1.0, 0.6, 0.4, 0.3, 0.2]),
    "shouting": ("n_capital_runs", "n_words", [0.9, 0.7, 0.6, 0.5, 0.4, 0.3]),
    "duplicate_lines": ("n_dup_lines", "n_lines", [0.9, 0.8, 0.7, 0.6, 0.5, 0.4]),
    "repetition": ("n_repeat_words", "n_words", [0.48, 0.46, 0.44, 0.42, 0.4, 0.35]),
    "long_words": ("word_chars", "n_words", [60.0, 40.0, 30.0, 20.0, 16.0, 13.0]),
}


def compute_text_stats(text: Column | str) -> Column:
    """Return a struct of counts over the full text, or all zeros for null.

    Words are split on ASCII whitespace. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a word
    trigram that occurs more than once in the text.
    """
    text = null_to_empty(text)

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capital_runs": regexp_count(text, lit(r"\p{Lu}\p{Lu}+")),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in stats.items()]
        )

    all_words = regexp_extract_all(text, lit(r"\S+"), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: build_stats(words, lines))
    )


def fails_base_rules(counts: Column) -> Column:
    """Return whether a text is too short or too repetitive, regardless of calibration."""
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate ``cutoffs`` per ``stratum`` from all documents with a ``quality`` label of 0 or 1.

    With probability ``confidence``, simultaneously across all strata, the cutoffs reject at most a
    fraction ``max_false_rejection`` of the good documents that pass the base rules. Each level is
    certified by an exact binomial test, with a Bonferroni correction across strata. Levels need no
    correction because they are nested, which makes this a fixed-sequence test. Each rule uses the
    certified cutoff with the highest gain (bad documents rejected minus good documents rejected),
    or null if no cutoff has a positive gain.

    Strata with too few labels to certify any level are omitted. Duplicate documents and labels are
    counted once, and a document with conflicting labels counts as good. Null is a valid stratum.
    """
    level_stats_df = stage_as_parquet(_aggregate_by_level(docs, labels, stratum))
    n_strata = max(level_stats_df.filter("level = 0").count(), 1)
    p_value = binomial_cdf(col("n_good_rejected"), col("n_good"), max_false_rejection)
    certified_df = level_stats_df.filter(p_value <= (1 - confidence) / n_strata)

    def select_best_cutoff(rule: str) -> Column:
        best_level = max_by("level", struct(col(rule), -col("level")))
        return when(F.max(rule) > 0, lit(RULES[rule][2])[best_level]).alias(rule)

    cutoffs = struct(*map(select_best_cutoff, RULES)).alias("cutoffs")
    return stage_as_parquet(certified_df.groupBy("stratum", "n_good").agg(cutoffs))


def apply_quality_rules(
    docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add or replace a ``verdict`` struct with the result of the quality rules.

    It holds the fields of ``compute_text_stats`` plus ``base_failed, failed_rules, kept``. No rows
    are dropped, and each is evaluated on its own text and stratum only. A null or empty text fails
    the base rules. For a stratum without cutoffs, only the base rules apply.
    """
    rows_df = docs.select(struct("*").alias("row"), col(stratum).alias("stratum"))
    stats_df = compute_once(rows_df, counts=compute_text_stats("row.text"))
    cutoffs_df = cutoffs.select("stratum", "cutoffs")
    joined_df = lookup_join(stats_df, cutoffs_df, ["stratum"], "left", null_safe=True)

    counts = col("counts")
    exceeded = [
        when(_rule_ratio(counts, rule) > col("cutoffs")[rule], rule) for rule in RULES
    ]
    failed_rules = array_compact(array(*exceeded))
    verdict = (
        counts.withField("base_failed", fails_base_rules(counts))
        .withField("failed_rules", failed_rules)
        .withField("kept", ~fails_base_rules(counts) & (size(failed_rules) == 0))
    )
    return joined_df.select(
        col("row").withField("verdict", verdict).alias("row")
    ).select("row.*")


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability of at most ``successes`` successes.

    Terms more than ten standard deviations from the largest term are negligible in double precision
    and are skipped, so the sum stays short even with billions of labels in one stratum.
    """
    mean = trials * probability
    margin = 10 * sqrt(mean) + 50
    lower = greatest(floor(least(successes, mean) - margin), lit(0))
    upper = least(successes, ceil(mean + margin))

    def add_term(acc: Column, k: Column) -> Column:
        log_choose = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        log_prob = k * math.log(probability) + (trials - k) * math.log1p(-probability)
        return acc + exp(log_choose + log_prob)

    return aggregate(sequence(lower, upper), lit(0.0), add_term)


def _log_factorial(n: Column) -> Column:
    """Return log(n!), using Stirling's series (accurate to 12 digits) when n! overflows a long."""
    series = 1 / (12 * n) - F.pow(n, -3) / 360 + F.pow(n, -5) / 1260
    stirling = (n + 0.5) * log(n) - n + math.log(2 * math.pi) / 2 + series
    return when(n <= 20, log(factorial(n))).otherwise(stirling)


def _rule_ratio(counts: Column, rule: str) -> Column:
    numerator, denominator, _ = RULES[rule]
    return try_divide(counts[numerator], counts[denominator])


def _aggregate_by_level(docs: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """Compute ``n_good``, ``n_good_rejected`` (by any rule) and rule gains per stratum and level."""
    labels_df = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    texts_df = docs.select("doc_id", "text", col(stratum).alias("stratum"))
    stats_df = compute_once(
        split_by_bloom_filter(texts_df, labels_df, ["doc_id"])[0],
        counts=compute_text_stats("text"),
    )

    def first_failing_level(rule: str) -> Column:
        ratio = _rule_ratio(col("counts"), rule)
        return size(F.filter(lit(RULES[rule][2]), lambda cutoff: ratio <= cutoff))

    calibration_df = (
        stats_df.filter(~fails_base_rules(col("counts")))
        .select(
            "doc_id",
            "stratum",
            *[first_failing_level(rule).alias(rule) for rule in RULES]
        )
        .distinct()
        .join(labels_df.groupBy("doc_id").agg(F.max("quality").alias("good")), "doc_id")
    )
    good, level = col("good"), col("level")
    gains = [
        F.sum(when(col(rule) <= level, 1 - 2 * good).otherwise(0)).alias(rule)
        for rule in RULES
    ]
    n_good_rejected = count_if((good == 1) & (least(*RULES) <= level))
    return (
        calibration_df.withColumn("level", explode(sequence(lit(0), lit(N_LEVELS - 1))))
        .groupBy("stratum", "level")
        .agg(
            F.sum(good).alias("n_good"),
            n_good_rejected.alias("n_good_rejected"),
            *gains
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    For speed, all trigrams are sorted by hash, and only the candidate duplicates by their words.
    """
    position_mask = (1 << 32) - 1

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def find_duplicates(
        sorted_items: Column, key: Callable[[Column], Column]
    ) -> Column:
        def is_duplicate(items: Column, item: Column, i: Column) -> Column:
            prev_item = get(items, i - 1)
            next_item = get(items, i + 1)
            return (key(prev_item) == key(item)) | (key(next_item) == key(item))

        return let(
            sorted_items,
            lambda items: F.filter(items, lambda x, i: is_duplicate(items, x, i)),
        )

    def pack_hash_and_position(pos: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(pos)), 32).bitwiseOR(pos)

    def build_trigram_struct(pos: Column) -> Column:
        return struct(concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda x, i: least(x - get(starts, i - 1), lit(3))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashed = sort_array(
        transform(sequence(lit(0), size(words) - 3), pack_hash_and_position)
    )
    candidates = find_duplicates(hashed, lambda x: shiftright(x, 32))
    positions = transform(candidates, lambda x: x.bitwiseAND(position_mask).cast("int"))
    repeated = find_duplicates(
        sort_array(transform(positions, build_trigram_struct)), lambda x: x["words"]
    )
    return when(
        size(words) > 3, let(sort_array(repeated["at"]), count_covered_words)
    ).otherwise(0)
