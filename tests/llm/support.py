"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\ntwo  words\n",
    "﻿mark, no-break\xa0space, wide 　 and\x85more \x1c \x00",
    "emoji 🙂🙂 é 漢字 ▁under ▁▁ it's we'll 12345 <s> </s> <unk> <0x41> <|endoftext|>",
    "x" * 70_000,
]
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """
    row original counts cutoffs stratum level spans ids piece start end length rank shard count node
    label block digest column text_hash cuts first n pattern features toxic quality _digest _slot
    _word leads n_rows component_id n_shingles segment turns
""".split()


def documents(spark, texts, doc_ids=None, lang="en"):
    """Create a documents DataFrame. IDs default to a sequence starting at 0."""
    doc_ids = range(len(texts)) if doc_ids is None else doc_ids
    rows = [
        (doc_id, text, lang, "web", text and len(text) or 0)
        for doc_id, text in zip(doc_ids, texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_colliding_columns(df):
    """Add a string column for each name in ``COLLIDING_COLUMN_NAMES`` that ``df`` lacks."""
    missing_columns = [
        name for name in COLLIDING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns({name: lit(name) for name in missing_columns})


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def prose(seed, n_words=80, words_per_line=20):
    """Generate sentences of random pseudo-words. Different seeds share almost no phrases."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ji ko lu me ni po ra si tu ve".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    for i in range(0, n_words, 10):
        words[i], words[i - 1] = words[i].title(), words[i - 1] + "."
    lines = [words[i : i + words_per_line] for i in range(0, n_words, words_per_line)]
    return "\n".join(map(" ".join, lines))


def assert_no_python_udfs(df):
    """Assert that the physical plan contains no Python, pandas or Arrow UDFs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)
