"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and
read back by the next stage, so losing an executor only recomputes part of one stage. Every stage
but the last preserves its input columns, whatever their names, and keeps ``n_chars`` consistent
with the output text. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    length,
    min_by,
    struct,
    xxhash64,
)

from courseloom.llm import byte_bpe, jaccard, line_dedup, packing, pii, quality_rules
from courseloom.llm.queries import BYTE_BPE_FILE
from courseloom.llm.tables import read_documents, read_labels, get_tokenizer_path
from courseloom.operators.pruning import split_by_bloom_filter
from courseloom.operators.skew import lookup_join
from courseloom.session import get_session
from courseloom.workspace import stage_as_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality rules. Null, empty and short texts are dropped."""
    thresholds = quality_rules.calibrate(docs, read_labels(spark, sf_dir))
    evaluated = quality_rules.apply_quality_rules(
        _wrap_original_row(docs, "text", "lang"), thresholds
    )
    return evaluated.filter("verdict.kept").select("original.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines, and drop only the rows that become blank as a result."""
    deduplicated = line_dedup.remove_repeated_lines(
        _wrap_original_row(docs, "doc_id", "text")
    )
    should_keep = (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    return _restore_rows_with_text(deduplicated.filter(should_keep))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each cluster of near-duplicate documents.

    A document with no words forms its own cluster. Among rows that share an id, the one with the
    smallest text hash is kept. Rows with a null id cannot be compared and are always kept.
    """
    id_stats = (
        jaccard.find_jaccard_components(docs)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id = component_id) AS leads"), count("*").alias("n_rows")
        )
    )
    affected_ids = stage_as_parquet(id_stats.filter("NOT leads OR n_rows > 1"))
    candidates, unaffected = split_by_bloom_filter(
        _wrap_original_row(docs, "doc_id"), affected_ids, ["doc_id"]
    )
    has_id = col("doc_id").isNotNull()
    duplicate_ids = affected_ids.filter("NOT leads")
    representatives = lookup_join(
        candidates.filter(has_id), duplicate_ids, ["doc_id"], "left_anti"
    )
    min_hash_row = min_by("original", xxhash64("original.text")).alias("original")
    deduplicated = representatives.groupBy("doc_id").agg(min_hash_row)
    return (
        unaffected.unionByName(deduplicated)
        .unionByName(candidates.filter(~has_id))
        .select("original.*")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. All rows are kept, and null text stays null."""
    return _restore_rows_with_text(pii.redact(_wrap_original_row(docs, "text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with token ``ids`` and packed positions. Null text counts as empty."""
    pieces = packing.split_into_pieces(
        byte_bpe.tokenize(docs, get_tokenizer_path(BYTE_BPE_FILE))
    )
    piece_columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
    ]
    return packing.pack(pieces).select(*piece_columns, "sequence_id", "offset", "ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage_as_parquet(apply_stage(spark, docs, sf_dir))
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run all stages and write one row of token ids per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument(
        "--out", required=True, help="Parquet folder that does not exist yet"
    )
    options = parser.parse_args(arguments)
    packing.assemble_sequences(run(get_session(), options.data)).write.parquet(
        options.out
    )


def _wrap_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row, nested in ``original`` to avoid name collisions."""
    return docs.select(*columns, struct("*").alias("original"))


def _restore_rows_with_text(edited: DataFrame) -> DataFrame:
    """Unnest the original rows with the edited ``text``, updating ``n_chars`` if present."""
    row = col("original").withField("text", col("text"))
    original_schema = edited.schema["original"].dataType
    if "n_chars" in original_schema.names:
        row = row.withField(
            "n_chars", length("text").cast(original_schema["n_chars"].dataType)
        )
    return edited.select(row.alias("original")).select("original.*")


if __name__ == "__main__":
    main()
