"""Select and tokenize one description per course as input to the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from courseloom.functions.text import extract_distinct_words, remove_course_codes
from courseloom.operators.normalize import HAS_CODE
from courseloom.operators.skew import lookup_join
from courseloom.schemas import SITE_COURSE_KEY


def get_latest_descriptions(course_desc: DataFrame) -> DataFrame:
    """Return each course's latest description as ``text``, breaking ties lexicographically."""
    valid_desc = course_desc.filter(f"{HAS_CODE} AND description != ''")
    latest_terms = valid_desc.groupBy(*SITE_COURSE_KEY).agg(
        F.max("term_id").alias("term_id")
    )
    latest = lookup_join(
        valid_desc, latest_terms, [*SITE_COURSE_KEY, "term_id"], "left_semi"
    )
    return latest.groupBy(*SITE_COURSE_KEY).agg(F.min("description").alias("text"))


def extract_course_words(course_desc: DataFrame) -> DataFrame:
    """Return each course's distinct ``words``, minus course codes, which would leak its subject."""
    words = extract_distinct_words(remove_course_codes(col("text")), r"\p{L}")
    return get_latest_descriptions(course_desc).select(
        *SITE_COURSE_KEY, words.alias("words")
    )
