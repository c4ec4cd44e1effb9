"""Cluster course descriptions into topics across sites and subjects using spherical k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    log,
    row_number,
    sort_array,
    struct,
)

from courseloom.models.texts import extract_course_words
from courseloom.schemas import SITE_COURSE_KEY
from courseloom.workspace import materialize

N_FEATURES = 1 << 16
N_TOP_WORDS = 5


def assign_course_topics(
    course_desc: DataFrame,
    n_topics: int = 20,
    seed: int = 0,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Assign each course a zero-based ``topic`` and that topic's ``top_words``.

    Words are hashed into ``n_features`` buckets and weighted by IDF, so the model size is
    independent of the vocabulary size and boilerplate is down-weighted.
    """
    courses = materialize(extract_course_words(course_desc))
    n_courses = courses.count()
    if n_courses and n_topics > 1:
        assignments = materialize(_cluster_courses(courses, n_topics, seed, n_features))
    else:
        assignments = courses.withColumn("topic", lit(0))
    # Safe to broadcast: the top words table has at most ``n_topics`` rows.
    labeled = assignments.join(
        broadcast(_get_top_words(assignments, n_courses)), "topic", "left"
    )
    return labeled.selectExpr(
        *SITE_COURSE_KEY, "topic", "coalesce(top_words, array()) AS top_words"
    )


def _cluster_courses(
    courses: DataFrame, n_topics: int, seed: int, n_features: int
) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=n_features, binary=True, inputCol="words", outputCol="present"
    )
    hashed = hashing_tf.transform(courses)
    tfidf = IDF(inputCol="present", outputCol="weights").fit(hashed).transform(hashed)
    # Cosine distance is undefined for zero vectors (e.g. empty texts), so add a constant feature.
    assembler = VectorAssembler(inputCols=["weights", "floor"], outputCol="features")
    vectors = assembler.transform(tfidf.withColumn("floor", lit(1e-3)))
    kmeans = KMeans(
        k=n_topics, distanceMeasure="cosine", maxIter=10, predictionCol="topic"
    )
    return (
        kmeans.setSeed(seed)
        .fit(vectors)
        .transform(vectors)
        .select(*courses.columns, "topic")
    )


def _get_top_words(assignments: DataFrame, n_courses: int) -> DataFrame:
    """Return each topic's top words, ranked by in-topic frequency times corpus-wide IDF."""
    grouped = assignments.select("topic", explode("words").alias("word")).groupBy(
        "topic", "word"
    )
    doc_frequency = F.sum("count").over(Window.partitionBy("word"))
    scored = grouped.count().withColumn(
        "weight", col("count") * log((n_courses + 1) / doc_frequency)
    )
    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("weight"), "word")
    )
    top_words = scored.withColumn("place", rank).filter(col("place") <= N_TOP_WORDS)
    sorted_words = sort_array(collect_list(struct("place", "word")))
    return top_words.groupBy("topic").agg(sorted_words["word"].alias("top_words"))
