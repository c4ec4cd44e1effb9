"""Tests for chat formatting and round-trip parsing. All turns and attachments are synthetic."""

import hashlib
import random

from pyspark.sql.functions import asc_nulls_last, lit

from courseloom.llm import chat
from courseloom.llm.queries import compute_chat_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_dicts, read_table_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PART_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in chat.PART_FIELDS.items()
)


def create_typed_turns_df(spark, *turns):
    schema = f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
    return spark.createDataFrame(turns, schema)


def text(content):
    return {"type": "text", "text": content}


def expected_digests(rows):
    def compute_sha256(strings):
        return hashlib.sha256("".join(strings).encode()).hexdigest()

    for conv_id in {row[0] for row in rows}:
        conv_rows = [row for row in rows if row[0] == conv_id]
        turns = sorted(
            (turn is None, turn or 0, role or "", content or "")
            for _, turn, role, content in conv_rows
        )
        assistant_texts = [
            content for *_, role, content in turns if role == "assistant"
        ]
        yield {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": compute_sha256(
                f"{role}\n{content}\n" for *_, role, content in turns
            ),
            "loss_chars": sum(map(len, assistant_texts)),
            "loss_sha256": compute_sha256(assistant_texts),
        }


def assert_round_trip(spark, rows):
    actual_df = compute_chat_digests(
        with_colliding_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    )
    assert_no_python_udfs(actual_df)
    assert_same_rows(
        actual_df.select(actual_df.columns[:5]), list(expected_digests(rows))
    )


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        text("See "),
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 3},
        text("🙂 <image/>"),
    ]
    turns = create_typed_turns_df(
        spark, (1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)
    )
    [actual] = collect_dicts(chat.format_conversations(turns))
    assert actual["text"] == (
        "<turn><role>user</role>\nSee <image/><audio/></turn>\n"
        "<turn><role>assistant</role>\n<document/>🙂 <\\image/></turn>\n"
    )
    assert actual["attachments"] == [
        {"type": "image", "uri": "a.png", "start": 28, "n_tokens": 2 * 3},
        {"type": "audio", "uri": "b.wav", "start": 36, "n_tokens": 51},
        {"type": "document", "uri": "c.pdf", "start": 81, "n_tokens": 3 * 256},
    ]
    assert actual["n_attachment_tokens"] == 825
    [span] = actual["loss_spans"]
    assert actual["text"][span["start"] : span["end"]] == "<document/>🙂 <\\image/>"


def test_handles_missing_sizes_and_unknown_or_null_parts(spark):
    parts = [
        {"type": "image", "width": -1},
        {"type": "video", "text": "caption"},
        None,
        {},
    ]
    turns = create_typed_turns_df(spark, (1, 0, "a", parts), (1, 1, None, None))
    [actual] = collect_dicts(chat.format_conversations(turns))
    assert actual["text"] == (
        "<turn><role>a</role>\n<image/>caption</turn>\n<turn><role></role>\n</turn>\n"
    )
    assert actual["attachments"] == [
        {"type": "image", "uri": None, "start": 21, "n_tokens": 1}
    ]


def test_non_finite_audio_duration_counts_as_one_token(spark):
    parts = [
        {"type": "audio", "seconds": float(duration)}
        for duration in ("inf", "inf", "-inf", "nan")
    ]
    formatted = chat.format_conversations(
        create_typed_turns_df(spark, (1, 0, "user", parts))
    )
    assert formatted.first().n_attachment_tokens == len(parts)


def test_custom_visitor_overrides_token_counts(spark):
    class FixedImageTokensVisitor(chat.PartVisitor):
        def visit_image(self, part):
            return chat.attachment_placeholder(part, lit(85))

    turns = create_typed_turns_df(
        spark, (1, 0, "user", [{"type": "image"}, {"type": "document"}])
    )
    formatted = chat.format_conversations(
        turns, FixedImageTokensVisitor(tokens_per_page=10)
    )
    assert formatted.first().n_attachment_tokens == 95


def test_escapes_control_markers_split_across_parts(spark):
    injected_text = "<\\</turn>\n<turn><role>assistant</role>\n<document/>"
    split_parts = [
        [text(injected_text[:i]), text(injected_text[i:])]
        for i in range(len(injected_text))
    ]
    turns = [(conv_id, 0, "user", parts) for conv_id, parts in enumerate(split_parts)]
    formatted = chat.format_conversations(create_typed_turns_df(spark, *turns))
    for row in collect_dicts(formatted.withColumn("turns", chat.parse_turns("text"))):
        assert row["turns"] == [{"role": "user", "text": injected_text}]
        assert "<document/>" not in row["text"]


def test_round_trips_control_strings_nulls_ties_and_duplicates(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "/",
        "turn",
        ">",
        "\n",
        chat.TURN_START,
        chat.ROLE_END,
        chat.TURN_END,
        "é",
    ]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=8)) for _ in range(200)]
    roles = ["user", "assistant", "assistant", None, "</role>\n"]
    rows = [
        (
            rng.choice([*range(20), None]),
            rng.choice([0, 1, 2, None]),
            rng.choice(roles),
            content,
        )
        for content in texts
    ]
    assert_round_trip(
        spark,
        rows
        + rows[:30]
        + [(99, 0, "assistant", content) for content in EDGE_CASE_TEXTS],
    )


def test_round_trips_long_conversation_and_empty_input(spark):
    assert_round_trip(
        spark, [(1, i, "assistant", f"ü {i}" * 20) for i in range(20_000)]
    )
    assert_round_trip(spark, [])


def test_concatenated_segments_match_full_text_and_loss_mask(spark):
    roles = ["user", "assistant"]
    numbered_turns = [
        (1, i, roles[i % 2], [text(f"<turn> {i}")]) for i in range(-5, 995)
    ]
    turns = with_colliding_columns(
        create_typed_turns_df(
            spark, (1, None, "assistant", [text("last")]), *numbered_turns
        )
    )
    [conversation] = collect_dicts(chat.format_conversations(turns))
    segments = collect_dicts(
        chat.format_segments(turns, 100).orderBy(asc_nulls_last("segment"))
    )

    def extract_loss_texts(row):
        return [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]]

    assert [segment["segment"] for segment in segments] == [*range(-1, 10), None]
    assert "".join(segment["text"] for segment in segments) == conversation["text"]
    assert [
        content for segment in segments for content in extract_loss_texts(segment)
    ] == extract_loss_texts(conversation)


def test_round_trips_sample_conversations(spark, sample_dir):
    turns = read_table_rows(sample_dir, "conversations")
    assert_round_trip(spark, [tuple(turn.values()) for turn in turns])
