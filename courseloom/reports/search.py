"""Inverted keyword index over each term's course catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_union,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from courseloom.functions.text import (
    LETTERS_AND_DIGITS,
    extract_distinct_words,
    extract_words,
)
from courseloom.operators.columns import filter_not_null
from courseloom.operators.skew import (
    find_hot_key_hashes,
    lookup_join,
    split_by_key_hashes,
    estimate_task_count,
)
from courseloom.schemas import COURSE_KEY, COURSE_CODE_KEY, TERM_KEY

TEXTS_PER_TASK = 200_000


def course_search_index(
    enrollment: DataFrame,
    course_desc: DataFrame,
    max_rows_per_term: int = TEXTS_PER_TASK // 2,
) -> DataFrame:
    """Build an inverted index from term and word to a sorted list of scheduled ``courses``.

    Titles and descriptions are tokenized into lowercase alphanumeric words, without stemming or
    stop word removal. Texts are shuffled once, by term, before tokenization. Only skewed terms
    with more than ``max_rows_per_term`` rows are partitioned by word instead. Both inputs are
    scanned several times, so they should be cheap to recompute.
    """
    term_keys = enrollment.select(*TERM_KEY).union(course_desc.select(*TERM_KEY))
    num_partitions = estimate_task_count(
        term_keys.sparkSession, term_keys.count(), TEXTS_PER_TASK
    )
    key_hashes = term_keys.select(
        xxhash64(*TERM_KEY).alias("_key"), lit(1).alias("_weight")
    )
    hot_key_hashes = find_hot_key_hashes(key_hashes, max_rows_per_term)
    if hot_key_hashes is None:
        return _build_index_by_term(enrollment, course_desc, num_partitions)
    regular_dfs, skewed_dfs = zip(
        *(
            split_by_key_hashes(df, TERM_KEY, hot_key_hashes)
            for df in (enrollment, course_desc)
        )
    )
    return _build_index_by_term(*regular_dfs, num_partitions).unionByName(
        _build_index_by_word(*skewed_dfs)
    )


def _build_index_by_term(
    enrollment: DataFrame, course_desc: DataFrame, num_partitions: int
) -> DataFrame:
    def collect_distinct_words(column: str) -> Column:
        return extract_distinct_words(
            array_join(collect_set(column), " "), LETTERS_AND_DIGITS
        )

    titles = filter_not_null(enrollment, "subject", "number").selectExpr(
        *COURSE_KEY, "true AS scheduled"
    )
    descriptions = filter_not_null(course_desc, *COURSE_CODE_KEY).select(
        *COURSE_CODE_KEY, "description"
    )
    texts = titles.unionByName(descriptions, allowMissingColumns=True).repartition(
        num_partitions, *TERM_KEY
    )
    courses = texts.groupBy(*COURSE_CODE_KEY).agg(
        bool_or("scheduled").alias("scheduled"),
        collect_distinct_words("title").alias("in_title"),
        collect_distinct_words("description").alias("in_description"),
    )
    # array_union puts title words first, so pos < n_title_words identifies them.
    postings = courses.filter("scheduled").select(
        *COURSE_CODE_KEY,
        size("in_title").alias("n_title_words"),
        posexplode(array_union("in_title", "in_description")).alias("pos", "word"),
    )
    # Group by word first: it is the most selective sort key within a partition.
    posting_lists = postings.groupBy("word", *TERM_KEY).agg(
        sort_array(collect_list(struct("subject", "number"))).alias("courses"),
        count("*").alias("n_courses"),
        expr("count_if(pos < n_title_words) AS n_in_title"),
    )
    return posting_lists.select(*TERM_KEY, "word", "courses", "n_courses", "n_in_title")


def _build_index_by_word(enrollment: DataFrame, course_desc: DataFrame) -> DataFrame:
    titles = (
        filter_not_null(enrollment, "subject", "number").select(*COURSE_KEY).distinct()
    )
    descriptions = lookup_join(course_desc, titles, COURSE_CODE_KEY, "left_semi")
    title_postings = (
        _extract_postings(titles, "title").distinct().withColumn("in_title", lit(True))
    )
    postings = title_postings.unionByName(
        _extract_postings(descriptions, "description"), allowMissingColumns=True
    )
    posting_lists = postings.groupBy(*TERM_KEY, "word").agg(
        sort_array(collect_set("course")).alias("courses"),
        count("in_title").alias("n_in_title"),
    )
    n_courses_expr = "bigint(size(courses)) AS n_courses"
    return posting_lists.selectExpr(
        *TERM_KEY, "word", "courses", n_courses_expr, "n_in_title"
    )


def _extract_postings(df: DataFrame, column: str) -> DataFrame:
    course = struct("subject", "number").alias("course")
    words = df.select(
        *TERM_KEY, course, explode(extract_words(col(column))).alias("word")
    )
    return words.withColumn("word", lower("word"))
