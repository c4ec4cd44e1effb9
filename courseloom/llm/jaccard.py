"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Multiplying the document-shingle incidence matrix by its transpose gives all intersection sizes.
The product is computed only for candidates that pass prefix and size filtering:

1. Each row block sends its columns to column stripes and gets their frequencies back. Rows with too
   few shared shingles are pruned, and the rest get a short prefix of rare shingles.
2. Identical sets are deduplicated to their smallest id, and similar rows are grouped into a block.
3. Each row probes the blocks that contain one of its prefix columns. A task multiplies each tile
   (one block and a bounded number of probe rows) and discards pairs below the threshold.

A document's set is its distinct shingles of ``size`` words, split on ASCII whitespace with A-Z
lowercased. A shorter text is a single shingle. Rows with no words, a null text or a null id have no
edges. Duplicate rows get identical results; different texts with the same id each get their own
result, and may connect their components. Other columns are ignored. Shingles are compared by 64-bit
hash.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    max_by,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from courseloom.llm.batches import release_memory
from courseloom.llm.incidence import (
    ROW_SCHEMA,
    count_block_shingles,
    grade_stripe,
    build_reduced_rows,
    compute_tile_edges,
)
from courseloom.operators.graphs import connected_components_by_joins
from courseloom.operators.pruning import split_by_bloom_filter
from courseloom.operators.skew import (
    repartition_for_compute,
    lookup_join,
    get_shuffle_partition_count,
)
from courseloom.workspace import materialize, stage_as_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.75
TEXT_BYTES_PER_BLOCK = 8 << 20
ROWS_PER_BLOCK = 1000
# A row with more shingles than this counts as multiple rows when sizing blocks.
SHINGLES_PER_ROW = 1000
_COUNTS_SCHEMA = "stripe int, block int, keys binary, counts binary"
_GRADES_SCHEMA = "block int, stripe int, grades binary"


def find_jaccard_components(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    size: int = SHINGLE_WORDS,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, using each component's smallest id.

    Rows already known to be connected are not compared, so a large cluster of near-duplicates takes
    linear work. The first pass probes only the lowest-numbered block of each prefix column. Rows
    still outside that column's largest component then probe its other blocks too.
    """
    matrix = _IncidenceMatrix(docs, threshold, size, rows_per_block)
    first_blocks = matrix.entries.groupBy("column").agg(F.min("block").alias("host"))
    probes = lookup_join(matrix.entries, first_blocks, ["column"])
    labels = _find_connected_components(
        matrix.multiply(probes, matrix.placed, spanning=True)
    )

    relabelled = _relabel_nodes(matrix.placed, labels)
    probes = materialize(
        _find_cross_component_visits(_relabel_nodes(matrix.entries, labels))
    )
    members = _relabel_nodes(matrix.members(), labels)
    if not probes.isEmpty():
        edges = matrix.multiply(probes, relabelled, spanning=True, within_blocks=False)
        members = _relabel_nodes(members, _find_connected_components(edges))
    return members.select("doc_id", "n_shingles", col("node").alias("component_id"))


def find_jaccard_edges(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    size: int = SHINGLE_WORDS,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct sets, and a mapping from documents to representatives.

    Edges are ``doc_id, other_id, similarity`` with the smaller id first. The mapping has ``doc_id,
    n_shingles, representative`` for each row. A cluster of near-duplicates produces a quadratic
    number of edges.
    """
    matrix = _IncidenceMatrix(docs, threshold, size, rows_per_block)
    probes = _join_size_compatible_hosts(
        matrix.entries, _build_host_index(matrix.entries)
    ).where("host < block")
    edges = matrix.multiply(probes, matrix.placed, spanning=False).selectExpr(
        "least(src, dst) AS doc_id", "greatest(src, dst) AS other_id", "similarity"
    )
    return edges, matrix.members().withColumnRenamed("node", "representative")


class _IncidenceMatrix:
    """Candidate rows, one per distinct shingle set, partitioned into blocks of bounded size.

    ``placed`` holds their block assignments as ``row_key, node, n_shingles, weight, block``, and
    ``entries`` has one row per ``column`` of their prefixes. Larger groups get lower block ids, so
    that the rows of small groups are shuffled to the large ones rather than the reverse.
    """

    def __init__(
        self, docs: DataFrame, threshold: float, size: int, rows_per_block: int
    ):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        self._threshold = Fraction(threshold).limit_denominator()
        self._rows_per_block = rows_per_block
        self._rows = stage_as_parquet(
            _compute_reduced_rows(docs, self._threshold, size)
        )

        grouped_by_set = self._rows.where("anchor IS NOT NULL").groupBy(
            "digest", "anchor", "n_shingles"
        )
        distinct_sets = grouped_by_set.agg(F.min("doc_id").alias("node"))
        weight = greatest(col("n_shingles") / SHINGLES_PER_ROW, lit(1.0))
        distinct_sets = distinct_sets.withColumns(
            {"row_key": xxhash64("node", "digest"), "weight": weight}
        )
        anchor_weights = distinct_sets.groupBy("anchor").agg(
            F.sum("weight").alias("total")
        )
        size_rank_bits = shiftleft(63 - floor(log2("total")), 56)
        shard_hash = xxhash64("anchor", self._shard(col("total")))
        block = size_rank_bits + shiftrightunsigned(shard_hash, 8)
        self.placed = stage_as_parquet(
            lookup_join(distinct_sets, anchor_weights, ["anchor"]).select(
                "row_key",
                "digest",
                "node",
                "n_shingles",
                "weight",
                block.alias("block"),
            )
        )
        prefixes = self._keyed("prefix").join(self.placed, "row_key")
        self.entries = materialize(prefixes.drop("digest")).select(
            "row_key",
            "node",
            "block",
            "n_shingles",
            floor(col("n_shingles") * float(self._threshold)).alias("min_overlap"),
            explode("prefix").alias("column"),
        )

    def members(self) -> DataFrame:
        """Return ``doc_id, n_shingles`` for every document, with its representative as ``node``."""
        joined = lookup_join(
            self._rows, self.placed.select("digest", "node"), ["digest"], "left"
        )
        return joined.select(
            "doc_id", "n_shingles", coalesce("node", "doc_id").alias("node")
        )

    def multiply(
        self,
        probes: DataFrame,
        assignments: DataFrame,
        spanning: bool,
        within_blocks: bool = True,
    ) -> DataFrame:
        """Compute edges from each ``row_key`` to its ``host`` block, using ``assignments`` nodes."""
        cross_block_probes = (
            probes.where("host != block").select("row_key", "host").distinct()
        )
        probe_rows = materialize(
            lookup_join(cross_block_probes, assignments.drop("digest"), ["row_key"])
        )
        host_loads = probe_rows.groupBy("host").agg(F.sum("weight").alias("total"))
        first_tile = lit(0 if within_blocks else 1)
        probe_tile = first_tile + self._shard(col("total"))
        all_tiles = sequence(first_tile, first_tile + self._n_shards(col("total")) - 1)

        block_rows = assignments.drop("digest").withColumn("host", col("block"))
        host_rows = lookup_join(
            block_rows, host_loads, ["host"], "left" if within_blocks else "inner"
        )
        row_columns = ["row_key", "node", "n_shingles", "host"]
        build_side = host_rows.select(*row_columns, lit(False), explode(all_tiles))
        probe_side = lookup_join(probe_rows, host_loads, ["host"]).select(
            *row_columns, lit(True), probe_tile
        )
        routes = materialize(
            build_side.union(probe_side).toDF(*row_columns, "visits", "tile")
        )
        shared_shingles, _ = split_by_bloom_filter(
            self._keyed("shared"), routes, ["row_key"]
        )
        tiles = repartition_for_compute(
            lookup_join(routes, shared_shingles, ["row_key"]).drop("row_key"),
            "host",
            "tile",
        )
        threshold = self._threshold
        return tiles.sortWithinPartitions("host", "tile", "visits").mapInArrow(
            lambda batches: compute_tile_edges(batches, threshold, spanning),
            "src long, dst long, similarity double",
        )

    def _keyed(self, column: str) -> DataFrame:
        candidates = self._rows.where("anchor IS NOT NULL")
        return candidates.select(xxhash64("doc_id", "digest").alias("row_key"), column)

    def _n_shards(self, total_weight: Column) -> Column:
        return coalesce(ceil(total_weight / self._rows_per_block), lit(1))

    def _shard(self, total_weight: Column) -> Column:
        return pmod("row_key", self._n_shards(total_weight))


def _compute_reduced_rows(docs: DataFrame, threshold: Fraction, size: int) -> DataFrame:
    """Return one row per document, as produced by ``build_reduced_rows``.

    Each block emits each of its columns once, in four bytes, so no shingle becomes a hot key.
    """
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_bytes // TEXT_BYTES_PER_BLOCK + 1, n_cores)
    n_tasks = min(n_blocks, get_shuffle_partition_count(docs))

    def count_shingles(block: pa.Table) -> pa.Table:
        return count_block_shingles(block, size, n_stripes=n_blocks)

    def reduce_block(block: pa.Table, grades: pa.Table) -> pa.Table:
        reduced = build_reduced_rows(block, grades, size, threshold)
        release_memory()
        return reduced

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(n_tasks, key).groupBy(key)

    block = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int").alias("block")
    texts = docs.select(col("doc_id").cast("bigint"), "text", block)
    shingle_counts = repartition_and_group(texts, "block").applyInArrow(
        count_shingles, _COUNTS_SCHEMA
    )
    grades = repartition_and_group(shingle_counts, "stripe").applyInArrow(
        grade_stripe, _GRADES_SCHEMA
    )
    cogrouped = repartition_and_group(texts, "block").cogroup(
        repartition_and_group(grades, "block")
    )
    return cogrouped.applyInArrow(reduce_block, from_arrow_schema(ROW_SCHEMA))


def _build_host_index(entries: DataFrame, *aggregates: Column) -> DataFrame:
    """Build an inverted index from ``column`` to its blocks (``host``), with row size bounds."""
    bounds = [
        F.max("n_shingles").alias("host_size"),
        F.min("min_overlap").alias("host_needs"),
    ]
    return entries.groupBy("column", col("block").alias("host")).agg(
        *bounds, *aggregates
    )


def _join_size_compatible_hosts(entries: DataFrame, host_index: DataFrame) -> DataFrame:
    """Join each entry to the other blocks that contain its column and pass the size filter."""
    joined = lookup_join(entries, host_index, ["column"])
    return joined.where(
        "host != block AND host_size >= min_overlap AND n_shingles >= host_needs"
    )


def _find_cross_component_visits(entries: DataFrame) -> DataFrame:
    """Return the probes needed to compare rows that share a prefix column but differ in ``node``."""
    node_counts = entries.groupBy("column", "node").count()
    largest_components = node_counts.groupBy("column").agg(
        max_by("node", struct("count", "node")).alias("main"),
        count("*").alias("n_nodes"),
    )
    unresolved_entries = materialize(
        lookup_join(entries, largest_components.where("n_nodes > 1"), ["column"])
    )
    host_index = _build_host_index(
        unresolved_entries, expr("bool_or(node = main) AS has_main")
    )
    probes = _join_size_compatible_hosts(
        unresolved_entries.where("node != main"), host_index
    )
    return (
        probes.where("has_main OR host < block")
        .select("row_key", "block", "host")
        .distinct()
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    return connected_components_by_joins(
        stage_as_parquet(edges.select("src", "dst")), graph=[]
    )


def _relabel_nodes(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each ``node`` with its label, if it has one."""
    joined = lookup_join(df, labels, ["node"], "left")
    return joined.withColumn("node", coalesce("label", "node")).drop("label")
