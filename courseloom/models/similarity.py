"""Find courses within a site whose descriptions have similar word sets.

The search is exact and uses a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu, 2008).
With words sorted by ascending frequency, similar sets must share a word in their prefixes, so only
rare words generate candidate pairs. Identical word sets are deduplicated before the search.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    expr,
    size,
    sort_array,
    struct,
)

from courseloom.functions.text import extract_distinct_words
from courseloom.models.texts import get_latest_descriptions
from courseloom.operators.columns import compute_once
from courseloom.operators.skew import (
    fan_out_join,
    lookup_join,
    split_hot_keys,
    estimate_task_count,
)
from courseloom.workspace import materialize, stage_as_parquet

WORDS_PER_TASK = 1_000_000

_SET_KEY = ["site_id", "set_id"]


def find_similar_courses(course_desc: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Return same-site course pairs whose Jaccard ``similarity`` is at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    words = sort_array(extract_distinct_words(col("text"), "A-Za-z")).alias("words")
    descriptions = get_latest_descriptions(course_desc).filter(
        col("text").rlike("[A-Za-z]")
    )
    courses = descriptions.select(
        "site_id", struct("subject", "number").alias("course"), words
    )
    courses = materialize(
        courses.withColumn("set_id", expr("unhex(sha2(string(words), 256))"))
    )

    word_sets = stage_as_parquet(courses.groupBy(*_SET_KEY, "words").count())
    exact_matches = word_sets.filter("count > 1").selectExpr(
        "site_id", "set_id AS set_a", "set_id AS set_b", "1D AS similarity"
    )
    matches = exact_matches.unionByName(
        _find_similar_sets(word_sets, Fraction(str(threshold)))
    )

    def alias_courses(side: str) -> DataFrame:
        return courses.selectExpr(
            "site_id", f"set_id AS set_{side}", f"course AS {side}"
        )

    left_matches = materialize(
        lookup_join(alias_courses("a"), matches, ["site_id", "set_a"])
    )
    pairs = fan_out_join(left_matches, alias_courses("b"), ["site_id", "set_b"])
    return pairs.filter("set_a != set_b OR a < b").selectExpr(
        "site_id",
        "least(a, b).subject AS subject_a",
        "least(a, b).number AS number_a",
        "greatest(a, b).subject AS subject_b",
        "greatest(a, b).number AS number_b",
        "similarity",
    )


def _find_similar_sets(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs ``set_a, set_b`` of distinct word sets that meet the similarity threshold."""
    pairs = _generate_candidate_pairs(word_sets, threshold)
    for side in "ab":
        words = word_sets.selectExpr(
            "site_id", f"set_id AS set_{side}", f"words AS words_{side}"
        )
        pairs = lookup_join(pairs, words, ["site_id", f"set_{side}"])
    overlaps = compute_once(pairs, shared=size(array_intersect("words_a", "words_b")))
    similarity = "shared / (size(words_a) + size(words_b) - shared) AS similarity"
    scored = overlaps.selectExpr("site_id", "set_a", "set_b", similarity)
    return scored.filter(col("similarity") >= float(threshold))


def _generate_candidate_pairs(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs that pass the prefix, positional and bitmap filters.

    For threshold t, sets x and y must share at least t / (1 + t) * (|x| + |y|) words, so both need
    that many words remaining from their first shared word. Each word is also hashed into a 128-bit
    bitmap; the Hamming distance of two bitmaps cannot exceed the sets' symmetric difference size.
    """
    p, q = threshold.numerator, threshold.denominator
    prefixes = materialize(
        _rank_shared_words(word_sets).filter(f"remaining * {q} >= size * {p}")
    )

    def build_join_side(df: DataFrame, alias: str) -> DataFrame:
        entry = struct("size", "set_id", "remaining", "low_bits", "high_bits")
        return df.select("site_id", "word", entry.alias(alias))

    short_prefixes = build_join_side(
        prefixes.filter(f"remaining * {p + q} >= size * {2 * p}"), "x"
    )
    hamming_distance = (
        "bit_count(x.low_bits ^ y.low_bits) + bit_count(x.high_bits ^ y.high_bits)"
    )
    pairs = (
        fan_out_join(
            short_prefixes, build_join_side(prefixes, "y"), ["site_id", "word"]
        )
        .filter(f"least(x.remaining, y.remaining) * {p + q} >= (x.size + y.size) * {p}")
        .filter(f"({hamming_distance}) * {p + q}L <= (x.size + y.size) * {q - p}")
        .filter("x < y")
    )
    return pairs.selectExpr(
        "site_id", "x.set_id AS set_a", "y.set_id AS set_b"
    ).distinct()


def _rank_shared_words(word_sets: DataFrame) -> DataFrame:
    """Rank each set's words that also occur in other sets, rarest first.

    ``remaining`` counts the words from that position to the end of the set. Sets are partitioned
    by site; only sites too large for one task are partitioned by word instead.
    """

    def explode_words(df: DataFrame) -> DataFrame:
        return df.select(*_SET_KEY, explode("words").alias("word"))

    unskewed, skewed = split_hot_keys(
        word_sets, ["site_id"], WORDS_PER_TASK, size("words")
    )
    [n_words] = unskewed.agg(F.sum(size("words"))).fillna(0).first()
    partitioned = unskewed.repartition(
        estimate_task_count(word_sets.sparkSession, n_words, WORDS_PER_TASK), "site_id"
    )
    doc_frequency = count("*").over(Window.partitionBy("word", "site_id"))
    ranked = _rank_words_in_set(
        explode_words(partitioned).withColumn("n_sets", doc_frequency)
    )
    if skewed is None:
        return ranked
    word_counts = (
        explode_words(skewed).groupBy("site_id", "word").agg(count("*").alias("n_sets"))
    )
    return ranked.unionByName(
        _rank_words_in_set(
            lookup_join(explode_words(skewed), word_counts, ["site_id", "word"])
        )
    )


def _rank_words_in_set(tokens: DataFrame) -> DataFrame:
    bit_mask = "shiftleft(1L, hash(word) & 63)"
    shared_word = "if(n_sets > 1, struct(n_sets, word), NULL)"
    ranked = tokens.groupBy(*_SET_KEY).agg(
        count("*").alias("size"),
        expr(f"bit_or(if(hash(word) < 0, {bit_mask}, 0)) AS low_bits"),
        expr(f"bit_or(if(hash(word) < 0, 0, {bit_mask})) AS high_bits"),
        expr(f"sort_array(collect_list({shared_word})).word AS words"),
    )
    exploded = ranked.selectExpr(
        "*", "size(words) AS n_shared", "posexplode(words) AS (pos, word)"
    )
    return exploded.selectExpr(
        *_SET_KEY,
        "word",
        "size",
        "low_bits",
        "high_bits",
        "bigint(n_shared - pos) AS remaining",
    )
