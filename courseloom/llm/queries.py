"""Predefined corpus queries that take a SparkSession and the directory containing the tables.

Each query applies one operator to a full table and reports counts and digests of the output, so
two runs or two copies of a corpus can be compared without transferring the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from courseloom.llm import (
    byte_bpe,
    chat,
    jaccard,
    line_dedup,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    toxicity,
)
from courseloom.llm.tables import read_documents, read_labels, get_tokenizer_path
from courseloom.llm.token_ids import count_ids
from courseloom.operators.columns import compute_once

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
HOLDOUT_CONDITION = "crc32(cast(doc_id AS string)) % 5 = 0"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    tokenized_df = byte_bpe.tokenize(
        read_documents(spark, data_dir), get_tokenizer_path(BYTE_BPE_FILE)
    )
    pieces_df = packing.split_into_pieces(tokenized_df)
    return packing.pack(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.75 (5-word shingles)."""
    return jaccard.find_jaccard_components(read_documents(spark, data_dir))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    docs = read_documents(spark, data_dir)
    model_path = get_tokenizer_path(SENTENCE_PIECE_FILE)
    return sentence_pieces.round_trip(docs, model_path, check_texts=True).select(
        "doc_id",
        count_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the three-line spans that occur earlier in the corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text stats and whether it passes its language's calibrated rules."""
    docs = read_documents(spark, data_dir)
    cutoffs = quality_rules.calibrate(docs, read_labels(spark, data_dir))
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    fields = [
        f"verdict.{name}"
        for name in [*count_fields, "base_failed", "kept", "failed_rules"]
    ]
    return quality_rules.apply_quality_rules(docs, cutoffs).select("doc_id", *fields)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    model = toxicity.train(
        docs, read_labels(spark, data_dir).filter(f"NOT ({HOLDOUT_CONDITION})")
    )
    return toxicity.score(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on heuristics instead of labels."""
    docs = read_documents(spark, data_dir)
    scored_df = quality_classifier.score(docs, quality_classifier.train(docs))
    return scored_df.selectExpr("doc_id", "score", "score >= 0.5 AS kept")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the high-confidence kinds."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(entries, ",")

    return compute_once(docs, spans=pii.find_spans("text")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ],
        sha2(serialize_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, parse the result back, and report counts and digests."""
    turns_df = conversations.withColumn("parts", chat.text_to_parts(col("text")))
    loss_text = array_join(chat.extract_loss_texts(col("text"), col("loss_spans")), "")
    formatted_df = chat.format_conversations(turns_df)
    parsed_df = compute_once(
        formatted_df, turns=chat.parse_turns("text"), loss=loss_text
    )
    lines = transform("turns", lambda x: concat_ws("\n", x["role"], x["text"], lit("")))
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
        col("text").alias("formatted"),
        "n_attachment_tokens",
    )
