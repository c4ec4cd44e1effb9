"""Nest blocks, days and sections into one document per course.

A parent without children holds one all-null placeholder instead of an empty array, as consumers
of the published catalog expect. Each aggregation is bounded: it collects either the contents of a
single output row or the rows of a key whose size was checked beforehand.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from courseloom.functions.meetings import clean_days
from courseloom.operators.columns import filter_not_null
from courseloom.operators.normalize import (
    HAS_COURSE_KEY,
    HAS_REGISTRATION,
    attach_descriptions,
    partition_by_crn,
    course_id,
    distinct_blocks,
    distinct_sections,
    section_id,
    with_clean_times,
)
from courseloom.operators.skew import (
    ROWS_PER_SHARD,
    ROWS_PER_WINDOW,
    SHARDS_PER_TASK,
    find_hot_key_hashes,
    lookup_join,
    split_by_key_hashes,
    estimate_task_count,
)
from courseloom.schemas import (
    BLOCK_FIELDS,
    COURSE_KEY,
    COURSE_CODE_KEY,
    REGISTRATION_KEY,
    SECTION_KEY,
    TERM_KEY,
)
from courseloom.workspace import stage_as_parquet


def build_catalog(enrollment: DataFrame, course_desc: DataFrame) -> DataFrame:
    """Build the catalog for all terms: ``site_id``, ``term_id`` and a ``course`` document per row.

    A course has one document per distinct description. A description that was scraped k times
    lists each section k times. Both inputs are read repeatedly and should be cheap to recompute.
    """
    return build_compact_catalog(enrollment, course_desc).select(
        *TERM_KEY, build_course_document().alias("course")
    )


def build_compact_catalog(
    enrollment: DataFrame, course_desc: DataFrame, rows_per_task: int = ROWS_PER_WINDOW
) -> DataFrame:
    """Build the compact catalog: one row per document, for ``build_course_document`` to expand.

    Rows are counted per key first to detect skew. Terms small enough to partition evenly need one
    shuffle of each input. Skewed terms (or all terms, if the skewed ones hold most rows) are
    shuffled by CRN and then by course code, where descriptions are joined. CRNs and codes with more
    than ``rows_per_task`` rows are handled separately, using joins that Spark can split.
    """
    spark = enrollment.sparkSession
    tables = (enrollment, course_desc)
    term_counts = (
        enrollment.select(*TERM_KEY)
        .union(course_desc.select(*TERM_KEY))
        .groupBy(*TERM_KEY)
        .count()
    )
    term_counts = stage_as_parquet(term_counts)
    n_rows, max_term_rows = (
        term_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    skew_threshold = min(
        rows_per_task, n_rows / spark.sparkContext.defaultParallelism / SHARDS_PER_TASK
    )
    if max_term_rows <= skew_threshold:
        return _build_courses_by_term(*tables, estimate_task_count(spark, n_rows))

    skewed_terms = stage_as_parquet(term_counts.filter(col("count") > skew_threshold))
    [n_skewed_rows] = skewed_terms.agg(F.sum("count")).first()
    if 2 * n_skewed_rows > n_rows:
        return _build_courses_by_code(*tables, rows_per_task)

    def join_skewed_terms(how: str) -> list[DataFrame]:
        return [
            table.join(
                skewed_terms,
                [table[key].eqNullSafe(skewed_terms[key]) for key in TERM_KEY],
                how,
            )
            for table in tables
        ]

    unskewed = _build_courses_by_term(
        *join_skewed_terms("left_anti"),
        estimate_task_count(spark, n_rows - n_skewed_rows),
    )
    return unskewed.unionByName(
        _build_courses_by_code(*join_skewed_terms("left_semi"), rows_per_task)
    )


def collect_meeting_patterns(enrollment: DataFrame) -> DataFrame:
    """Collect distinct ``patterns`` (a block and its day letters) per CRN and section label.

    Patterns are several times smaller than per-day blocks, which reduces the shuffle size.
    """
    records = with_clean_times(enrollment.filter(HAS_REGISTRATION))
    return records.groupBy(*REGISTRATION_KEY).agg(
        _collect_distinct_patterns().alias("patterns")
    )


def nest_blocks(
    sections: DataFrame, blocks: DataFrame, together: bool = False
) -> DataFrame:
    """Return one row per section and ``day``, with that day's sorted ``blocks``.

    Set ``together`` for inputs co-partitioned by ``partition_by_crn`` to join without a reshuffle.
    """
    sorted_blocks = sort_array(collect_list(struct(*BLOCK_FIELDS))).alias("blocks")
    daily_blocks = (
        blocks.filter(HAS_REGISTRATION)
        .groupBy(*REGISTRATION_KEY, "day")
        .agg(sorted_blocks)
    )
    if together:
        joined = sections.join(daily_blocks.hint("merge"), REGISTRATION_KEY, "left")
    else:
        joined = lookup_join(sections, daily_blocks, REGISTRATION_KEY, "left")
    blocks_or_placeholder = coalesce("blocks", _placeholder_array(*BLOCK_FIELDS)).alias(
        "blocks"
    )
    return joined.select(*sections.columns, "day", blocks_or_placeholder)


def build_daily_blocks(
    enrollment: DataFrame, records_per_crn: int = ROWS_PER_SHARD
) -> DataFrame:
    """Apply ``nest_blocks`` to distinct sections and blocks, shuffling records instead of blocks."""
    unskewed, skewed = partition_by_crn(enrollment, records_per_crn)
    nested = nest_blocks(
        distinct_sections(unskewed), distinct_blocks(unskewed), together=True
    )
    if skewed is None:
        return nested
    return nested.unionByName(
        nest_blocks(distinct_sections(skewed), distinct_blocks(skewed))
    )


def nest_days(sections: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add ``days``, each section's weekly timetable, from ``collect_meeting_patterns`` output."""
    joined = lookup_join(sections, patterns, REGISTRATION_KEY, "left")
    return joined.withColumn("days", _build_timetable(col("patterns"))).drop("patterns")


def nest_sections(sections: DataFrame) -> DataFrame:
    """Return one row per course with its sorted ``sections`` and their ``patterns``.

    Sections cannot be linked to a course with a null key column, so that course gets none.
    """
    section = when(expr(HAS_COURSE_KEY), struct("crn", "sec", "section_id", "patterns"))
    return sections.groupBy(*COURSE_KEY).agg(
        sort_array(collect_list(section)).alias("sections")
    )


def count_descriptions(course_desc: DataFrame) -> DataFrame:
    """Count the ``copies`` of each distinct description per course code."""
    non_null = filter_not_null(course_desc, "subject", "number", "description")
    return non_null.groupBy(*COURSE_CODE_KEY, "description").agg(
        expr("int(count(*)) AS copies")
    )


def build_course_document() -> Column:
    """Build the published document from a row of ``build_compact_catalog``."""
    copies = col("copies")

    def expand_section(section: Column) -> Column:
        days = _build_timetable(section["patterns"]).alias("days")
        key_fields = [section[name].alias(name) for name in ("crn", "sec")]
        return array_repeat(
            struct(section["section_id"].alias("id"), *key_fields, days), copies
        )

    sections = when(
        size("sections") > 0, flatten(transform("sections", expand_section))
    )
    return struct(
        course_id().alias("id"),
        *["subject", "number", "title", "description"],
        sections.otherwise(_placeholder_array("id", "crn", "sec", days=array())).alias(
            "sections"
        ),
    )


def sort_catalog(catalog: DataFrame, n_records: int | None = None) -> DataFrame:
    """Sort documents in publication order: by term, then by course id.

    Spark sizes tasks by shuffle size, but documents are far larger in memory. Pass ``n_records``,
    the source record count, to sort with enough partitions to avoid spilling.
    """
    sort_keys = [*TERM_KEY, "course.id"]
    if n_records is None:
        return catalog.orderBy(*sort_keys)
    n_partitions = estimate_task_count(catalog.sparkSession, n_records)
    return catalog.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def course_columns() -> list[Column]:
    """Return a ``course`` document's scalar fields as columns, aliasing its id to ``course_id``."""
    fields = [
        col(f"course.{name}") for name in ("subject", "number", "title", "description")
    ]
    return [col("course.id").alias("course_id"), *fields]


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """Flatten documents into top-level columns, with section ids in a separate array."""
    return catalog.select(
        *TERM_KEY,
        *course_columns(),
        col("course.sections.id").alias("section_ids"),
        transform("course.sections", lambda section: section.dropFields("id")).alias(
            "sections"
        ),
    )


def explode_catalog_meetings(catalog: DataFrame) -> DataFrame:
    """Explode documents into one row per meeting block. Placeholders produce rows of nulls."""
    courses = catalog.select(*TERM_KEY, "course.*")
    sections = courses.select(*COURSE_KEY, inline_outer("sections"))
    days = sections.select(*COURSE_KEY, "crn", "sec", inline_outer("days"))
    blocks = days.select(
        *COURSE_KEY, "crn", "sec", "day", explode_outer("blocks").alias("block")
    )
    block_columns = [
        f"block.{name}" for name in BLOCK_FIELDS if name not in REGISTRATION_KEY
    ]
    return blocks.select(*COURSE_KEY, "crn", "sec", "day", *block_columns)


def compute_catalog_sizes(catalog: DataFrame) -> DataFrame:
    """Count documents (``n_documents``) and their listed sections (``n_sections``) per term."""
    return catalog.groupBy(*TERM_KEY).agg(
        count("*").alias("n_documents"),
        F.sum(size("course.sections")).alias("n_sections"),
    )


def _build_courses_by_code(
    enrollment: DataFrame, course_desc: DataFrame, rows_per_task: int
) -> DataFrame:
    """Build courses for terms of any size by partitioning on CRN, then on course code."""
    hot_keys = _find_skewed_crns_and_codes(enrollment, course_desc, rows_per_task)
    if hot_keys is None:
        return _aggregate_unskewed_courses(
            _aggregate_unskewed_sections(enrollment), course_desc
        )

    unskewed_records, skewed_records = split_by_key_hashes(
        enrollment, REGISTRATION_KEY, hot_keys
    )
    skewed_records = stage_as_parquet(skewed_records)
    patterns = collect_meeting_patterns(skewed_records)
    joined = lookup_join(
        distinct_sections(skewed_records), patterns, REGISTRATION_KEY, "left"
    )
    sections = stage_as_parquet(
        _aggregate_unskewed_sections(unskewed_records).unionByName(joined)
    )
    unskewed_sections, skewed_sections = split_by_key_hashes(
        sections, COURSE_CODE_KEY, hot_keys
    )
    unskewed_desc, skewed_desc = split_by_key_hashes(
        course_desc, COURSE_CODE_KEY, hot_keys
    )
    desc_counts = stage_as_parquet(count_descriptions(skewed_desc))
    # If Spark only finds a join side empty at runtime, it drops the join but leaves the skewed
    # shuffle unsplit.
    desc_counts = desc_counts.limit(0) if desc_counts.isEmpty() else desc_counts
    skewed_courses = attach_descriptions(nest_sections(skewed_sections), desc_counts)
    return _aggregate_unskewed_courses(unskewed_sections, unskewed_desc).unionByName(
        skewed_courses.fillna({"copies": 1})
    )


def _find_skewed_crns_and_codes(
    enrollment: DataFrame, course_desc: DataFrame, skew_threshold: int
) -> DataFrame | None:
    code_hash = xxhash64(*COURSE_CODE_KEY)
    enrollment_hashes = enrollment.select(
        explode(array(xxhash64(*REGISTRATION_KEY), code_hash)).alias("_key")
    )
    all_hashes = enrollment_hashes.union(course_desc.select(code_hash))
    return find_hot_key_hashes(all_hashes.withColumn("_weight", lit(1)), skew_threshold)


def _aggregate_unskewed_sections(records: DataFrame) -> DataFrame:
    """Return distinct sections with their ``patterns``, using a single aggregation by CRN."""
    identity = struct(*[name for name in SECTION_KEY if name not in REGISTRATION_KEY])
    patterns = when(expr(HAS_REGISTRATION), _collect_distinct_patterns())
    by_crn = with_clean_times(records).groupBy(*REGISTRATION_KEY)
    aggregated = by_crn.agg(
        collect_set(identity).alias("identities"), patterns.alias("patterns")
    )
    sections = aggregated.select(*REGISTRATION_KEY, "patterns", inline("identities"))
    return sections.withColumn("section_id", section_id())


def _aggregate_unskewed_courses(
    sections: DataFrame, course_desc: DataFrame
) -> DataFrame:
    """Nest sections, count descriptions and join them, reusing one partitioning by course code."""
    courses = nest_sections(sections.repartition(*COURSE_CODE_KEY))
    desc_counts = count_descriptions(course_desc.repartition(*COURSE_CODE_KEY))
    joined = courses.join(desc_counts.hint("merge"), COURSE_CODE_KEY, "left")
    return joined.fillna({"description": "", "copies": 1})


def _build_courses_by_term(
    enrollment: DataFrame, course_desc: DataFrame, n_partitions: int
) -> DataFrame:
    """Build courses partitioned by term, using a window instead of a join to avoid a reshuffle."""
    courses = nest_sections(
        _aggregate_unskewed_sections(enrollment.repartition(n_partitions, *TERM_KEY))
    )
    desc_counts = count_descriptions(
        filter_not_null(course_desc, *TERM_KEY).repartition(n_partitions, *TERM_KEY)
    )
    descriptions = desc_counts.select(
        *COURSE_CODE_KEY, struct("description", "copies").alias("text")
    )
    desc_per_code = collect_list("text").over(Window.partitionBy(*COURSE_CODE_KEY))
    combined = courses.unionByName(descriptions, allowMissingColumns=True).withColumn(
        "texts", desc_per_code
    )
    courses_with_desc = combined.filter("text IS NULL").select(
        *courses.columns, inline_outer("texts")
    )
    return courses_with_desc.fillna({"description": "", "copies": 1})


def _collect_distinct_patterns() -> Column:
    block = struct(*BLOCK_FIELDS).alias("block")
    return sort_array(collect_set(struct(block, clean_days(col("days")).alias("days"))))


def _build_timetable(patterns: Column) -> Column:
    """Expand sorted patterns into sorted days, each with its distinct blocks."""

    def with_matching_blocks(day: Column) -> Column:
        matching = F.filter(patterns, lambda pattern: pattern["days"].contains(day))
        return struct(day.alias("day"), matching["block"].alias("blocks"))

    def deduplicate_blocks(day: Column) -> Column:
        blocks = day["blocks"]
        distinct = F.filter(
            blocks, lambda block, i: ~block.eqNullSafe(get(blocks, i - 1))
        )
        return day.withField("blocks", distinct)

    def with_all_blocks(day: Column) -> Column:
        return struct(day.alias("day"), patterns["block"].alias("blocks"))

    day_letters = sort_array(
        array_distinct(split(array_join(patterns["days"], ""), ""))
    )
    # Fast path: most sections have a single pattern, which needs no filtering or deduplication.
    days = when(size(patterns) == 1, transform(day_letters, with_all_blocks)).otherwise(
        transform(transform(day_letters, with_matching_blocks), deduplicate_blocks)
    )
    return coalesce(
        days, _placeholder_array("day", blocks=_placeholder_array(*BLOCK_FIELDS))
    )


def _placeholder_array(*null_fields: str, **other_fields: Column) -> Column:
    fields = {**dict.fromkeys(null_fields, lit(None)), **other_fields}
    return array(struct(*[value.alias(name) for name, value in fields.items()]))
