"""Format multimodal conversations (text, images, audio, documents) for training in pure Spark SQL.

Each turn is rendered as ``<turn><role>user</role>`` LF, its parts in order, then ``</turn>`` LF.
Attachments become placeholders such as ``<image/>``. In texts and roles, a backslash is inserted
after any ``<`` that could start a marker or an escape sequence; all other content is unchanged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from courseloom.llm.arrays import extract_span_texts, let, null_to_empty, cumulative_sum

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURNS_PER_SEGMENT = 1000
TURN_START = "<turn><role>"
ROLE_END = "</role>\n"
TURN_END = "</turn>\n"
# The last alternative matches a trailing partial marker that the next part could complete.
_ESCAPE_PATTERN = r"<(?=\\|/?(?:turn|role|image|audio|document)|/?[a-z]{0,7}\z)"
_TURN_PATTERN = f"(?s){TURN_START}(.*?){ROLE_END}(.*?){TURN_END}"


@dataclass(frozen=True)
class PartVisitor:
    """Renders each part type as text and counts the tokens its placeholder expands to.

    Null, non-positive and non-finite sizes are treated as the minimum size. Override a ``visit``
    method for models that count tokens differently.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Render a part as ``text, type, uri, n_tokens``. Unknown or null types default to text."""
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _build_part_struct(part, escape_markers(part["text"]), lit(None))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_at_least_one(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return attachment_placeholder(part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return attachment_placeholder(
            part, _ceil_at_least_one(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return attachment_placeholder(
            part, _ceil_at_least_one(part["pages"]) * self.tokens_per_page
        )


def attachment_placeholder(part: Column, n_tokens: Column) -> Column:
    """Build the ``visit`` result for an attachment that expands to ``n_tokens`` tokens."""
    return _build_part_struct(part, concat(lit("<"), part["type"], lit("/>")), n_tokens)


def text_to_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    values = {"type": lit("text"), "text": text}
    fields = {
        name: values.get(name, lit(None)).cast(dtype)
        for name, dtype in PART_FIELDS.items()
    }
    return array(struct(*[value.alias(name) for name, value in fields.items()]))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Aggregate ``conv_id, turn, role, parts`` rows into one formatted row per ``conv_id``.

    Parts follow the ``PART_FIELDS`` schema. In the output, ``text`` is the formatted conversation.
    ``loss_spans`` holds the ``start, end`` code point offsets of the content of each
    ``trained_role`` turn. ``attachments`` lists the ``type, uri, start, n_tokens`` of each
    placeholder in order, and ``n_attachment_tokens`` is their total token count.

    Each input row is one turn; duplicates are kept. Turns are sorted by ``turn`` with nulls last,
    and ties are broken by role and content. Null roles, texts and parts are treated as empty, rows
    with a null ``conv_id`` form a single conversation, and other columns are ignored. Each
    conversation must fit in a single 2 GB value; use ``format_segments`` for longer ones.
    """
    return _format_groups(turns.groupBy("conv_id"), visitor, trained_role)


def format_segments(
    turns: DataFrame,
    turns_per_segment: int = TURNS_PER_SEGMENT,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Like ``format_conversations``, but return one row per ``conv_id, segment``.

    This avoids materializing a long conversation in one task. Each segment covers a range of
    ``turns_per_segment`` turn numbers, and turns with a null number go in a null segment.
    Concatenating the segment texts in order, nulls last, gives the full conversation. Offsets are
    relative to the start of each segment.
    """
    segment = floor(col("turn") / turns_per_segment).alias("segment")
    return _format_groups(turns.groupBy("conv_id", segment), visitor, trained_role)


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted conversation into unescaped ``role, text`` turns, keeping placeholders."""

    def build_turn(role: Column, content: Column) -> Column:
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    roles, texts = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(roles, texts, build_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return transform(extract_span_texts(text, loss_spans), unescape)


def escape_markers(text: Column) -> Column:
    """Escape anything that could be parsed as a marker. Null becomes an empty string."""
    return regexp_replace(null_to_empty(text), _ESCAPE_PATTERN, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape_markers``. Also works on a concatenation of escaped texts."""
    return replace(text, lit("<\\"), lit("<"))


def _format_groups(
    groups: GroupedData, visitor: PartVisitor, trained_role: str
) -> DataFrame:
    parts = coalesce("parts", array())
    sort_keys = [isnull("turn").alias("is_last"), "turn"]
    turn = struct(*sort_keys, null_to_empty("role").alias("role"), parts.alias("parts"))
    collected_df = groups.agg(sort_array(collect_list(turn)).alias("turns"))
    rendered_turns = transform("turns", lambda x: _render_turn(x, visitor))
    conversation = let(rendered_turns, lambda turns: _concat_turns(turns, trained_role))
    n_tokens = aggregate(
        "attachments.n_tokens", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    formatted_df = collected_df.select("*", inline(array(conversation))).drop("turns")
    return formatted_df.withColumn("n_attachment_tokens", n_tokens)


def _ceil_at_least_one(size: Column) -> Column:
    return greatest(when(size < math.inf, ceil(size)), lit(1))


def _build_part_struct(part: Column, text: Column, n_tokens: Column) -> Column:
    return struct(
        text.alias("text"),
        part["type"].alias("type"),
        part["uri"].alias("uri"),
        n_tokens.cast("bigint").alias("n_tokens"),
    )


def _render_turn(turn: Column, visitor: PartVisitor) -> Column:
    header = concat(lit(TURN_START), escape_markers(turn["role"]), lit(ROLE_END))

    def build_turn(parts: Column) -> Column:
        text = concat(header, array_join(parts["text"], ""), lit(TURN_END))
        rendered_turn = turn.withField("parts", parts).withField("text", text)
        return rendered_turn.withField("n_head", length(header))

    return let(transform(turn["parts"], lambda part: visitor.visit(part)), build_turn)


def _concat_turns(turns: Column, trained_role: str) -> Column:
    """Combine rendered turns into a ``text, loss_spans, attachments`` struct."""

    def build_loss_span(turn: Column, start: Column) -> Column:
        end = start + length(turn["text"]) - len(TURN_END)
        span = struct((start + turn["n_head"]).alias("start"), end.alias("end"))
        return when(turn["role"] == trained_role, span)

    def extract_attachments(turn: Column, turn_start: Column) -> Column:
        def build_attachment(part: Column, start: Column) -> Column:
            attachment = struct(
                part["type"].alias("type"),
                part["uri"].alias("uri"),
                (turn_start + turn["n_head"] + start).alias("start"),
                part["n_tokens"].alias("n_tokens"),
            )
            return when(part["n_tokens"].isNotNull(), attachment)

        return _map_with_offsets(turn["parts"], build_attachment)

    return struct(
        array_join(turns["text"], "").alias("text"),
        _map_with_offsets(turns, build_loss_span).alias("loss_spans"),
        flatten(_map_with_offsets(turns, extract_attachments)).alias("attachments"),
    )


def _map_with_offsets(
    items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each item and its start offset in the concatenated text, dropping nulls."""
    end_offsets = cumulative_sum(transform(items["text"], length))
    results = zip_with(
        items, end_offsets, lambda item, end: func(item, end - length(item["text"]))
    )
    return array_compact(results)
