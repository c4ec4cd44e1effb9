"""PII spans match the reference regexes. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import inline

from courseloom.llm import pii, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    with_colliding_columns,
)
from tests.support import collect_dicts, read_table_rows, collect_tuples


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    weighted = [
        digit * (pos % 2 + 1)
        for pos, digit in enumerate(reversed(extract_digits(match)))
    ]
    return (
        14 <= len(weighted) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RECOGNIZERS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def detect_spans(spark, texts, *recognizers):
    spans_df = documents(spark, texts).select(pii.find_spans("text", *recognizers))
    return [spans for [spans] in collect_tuples(spans_df)]


def test_high_confidence_recognizers_match_reference(spark):
    rng = random.Random(4)
    fragments = [
        *"a_.@+- (🙂",
        "b.c",
        "x@y.z",
        "1",
        "0",
        ".255",
        ".256",
        ".007",
        "1.2.3.4",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 555 010 9999",
        "00000000000000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    actual = [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in detect_spans(spark, texts, pii.HIGH_CONFIDENCE_RECOGNIZERS)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == set(
        REFERENCE_RECOGNIZERS
    )


def test_redact_handles_long_runs_and_many_spans_without_stack_overflow(spark):
    runs = [fragment * 500_000 for fragment in ("7", "7 ", "a", "1.")]
    texts = [
        *[f"@ 1.1 +1{run}" for run in runs[:3]],
        f"a@{runs[3]}1",
        "é a@b.c" * 50_000,
    ]
    redacted = collect_tuples(pii.redact(documents(spark, texts)).select("text"))
    assert [text for [text] in redacted] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL]" * 50_000,
    ]


def test_context_words_adjust_score(spark):
    texts = [
        "at 10.0.0.1",
        "Host: 10.0.0.1",
        "10.0.0.1 is the version",
        "ghost 10.0.0.1",
    ]
    texts.append("host" + " " * 40 + "10.0.0.1")
    assert [span["score"] for [span] in detect_spans(spark, texts)] == [
        0.7,
        1.0,
        0.5,
        0.7,
        0.7,
    ]


MASKING_CASES = {
    "GB82 WEST 1234 5698 7654 32.": "[IBAN].",
    "GB83WEST12345698765433": "GB83WEST12345698765433",
    "SSN 123-45-6789": "SSN [SSN]",
    "part 123-45-6789": "part 123-45-6789",
    "SSN 666-45-6789": "SSN 666-45-6789",
    "call (555) 010-9999": "call [LOCAL_PHONE]",
    "call about order 555-010-9999": "call about order 555-010-9999",
    'api_key = "0a1b2c3d4e5f6a7b8c9d0e"': 'api_key = "[SECRET]"',
    'id = "0a1b2c3d4e5f6a7b8c9d0e"': 'id = "0a1b2c3d4e5f6a7b8c9d0e"',
    "﻿🙂 a1.2.3.4b@example.com,﻿+1 555 010 9999": "﻿🙂 [EMAIL],﻿[PHONE]",
    "a@example.com_b@example.com": "[EMAIL][EMAIL]",
}


@pytest.mark.parametrize("texts", [[*MASKING_CASES, *EDGE_CASE_TEXTS] * 2, []])
def test_masking(spark, texts):
    docs = with_colliding_columns(documents(spark, texts, [None] * len(texts)))
    redacted_df = pii.redact(docs)
    assert_no_python_udfs(redacted_df)
    assert redacted_df.columns == [*docs.columns, "pii_spans"]
    assert [row["text"] for row in collect_dicts(redacted_df)] == [
        MASKING_CASES.get(text, text) for text in texts
    ]


def test_sample_corpus_matches_reference(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    for row in collect_dicts(queries.personal_data(spark, sample_dir)):
        spans = reference_spans(texts.pop(row["doc_id"]))
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RECOGNIZERS
        )
        assert set(serialized) <= set(row["spans"].split(","))
    assert not texts


def test_iban_span_excludes_trailing_uppercase_word(spark):
    # Synthetic data: example IBANs with valid check digits.
    ibans = [
        "ES91 2100 0418 4502 0005 1332",
        "BE68539007547034",
        "DE89 3704 0044 0532 0130 00",
    ]
    docs = documents(spark, [f"{iban} BIC ABCDEFGH" for iban in ibans])
    spans_df = docs.select(inline(pii.find_spans("text"))).filter("kind = 'iban'")
    assert collect_tuples(spans_df.select("start", "end")) == [
        (0, len(iban)) for iban in ibans
    ]


def test_masks_card_number_followed_by_more_digits(spark):
    # Synthetic data: the first two numbers pass the Luhn check but belong to no account.
    expected_redactions = {
        "Visa 4111 1111 1111 1111 12/27": "Visa [CARD_NUMBER] 12/27",
        "card 4111111111111111 123": "card [CARD_NUMBER] 123",
    }
    non_pii_texts = [
        "card 4111 1111 1111 1112 12/27",
        "readings 4111 1111 1111 1111 12",
    ]
    rows = pii.redact(
        documents(spark, [*expected_redactions, *non_pii_texts])
    ).collect()
    assert [row.text for row in rows] == [*expected_redactions.values(), *non_pii_texts]


def test_context_matches_only_whole_words_within_window(spark):
    # Synthetic data: a phone number from the range reserved for fictional use.
    number = "202-555-0143"
    gap = " " * (pii.CONTEXT_CHARS - len("tel"))
    with_context = [f"a tel{gap}{number}", f"tel{gap}{number}", f"{number}{gap}tel."]
    without_context = [
        f"hotel{gap}{number}",
        f"{number}{gap}telescope",
        f"tel {gap}{number}",
    ]
    rows = pii.redact(documents(spark, with_context + without_context)).collect()
    assert [len(row.pii_spans) for row in rows] == [1, 1, 1, 0, 0, 0]
