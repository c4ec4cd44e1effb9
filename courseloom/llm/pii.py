"""Detect and mask PII using only Spark SQL expressions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context
words raise or lower the score. Quantifiers in the patterns are possessive or anchored to the start
of a run, so a megabyte of digits or letters is matched in linear time without overflowing the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from courseloom.llm.arrays import extract_span_texts, let, null_to_empty, cumulative_sum
from courseloom.operators.columns import compute_once

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, 0.2
_CARD_CONTEXT_WORDS = [
    "card",
    "credit",
    "visa",
    "mastercard",
    "karte",
    "carte",
    "tarjeta",
]
# Countries whose IBANs end in a full group of four, keyed by the number of groups after the check
# digits. Only the length separates such an IBAN from a short uppercase word that follows it.
_IBAN_COUNTRIES_BY_GROUP_COUNT = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_PATTERNS = [
    *[
        rf"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n}}}"
        for n, codes in _IBAN_COUNTRIES_BY_GROUP_COUNT.items()
    ],
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
]


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    Its spans are the leftmost non-overlapping matches of ``pattern`` that pass the ``confirm``
    validator. Each starts at ``score``, gains ``SUPPORT`` if a ``supporting`` word is nearby and
    loses ``DOUBT`` if a ``doubting`` word is. ``sign`` is a cheap prefilter pattern that must match
    every text containing a span.
    """

    kind: str
    pattern: str
    sign: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an uppercase alphanumeric account number has valid IBAN check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_ip(match: Column) -> Column:
    octet = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
    return match.rlike(rf"\A{octet}(?:\.{octet}){{3}}\z")


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    account = replace(match, lit(" "))
    return let(account, lambda iban: length(iban).between(15, 34) & passes_mod_97(iban))


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike(r"\A(?:000|666|9)|-00-|-0000")


def _mixes_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


# The pattern and validator are sufficient for these: context never lowers them below MIN_SCORE.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
        score=0.9,
        supporting=["email", "mail", "contact", "courriel", "correo"],
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        sign=r"[0-9]\.[0-9]",
        score=0.7,
        confirm=_is_ip,
        supporting=["ip", "address", "host", "client", "server"],
        doubting=["version", "release", "section"],
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        sign="[0-9][ -]?[0-9][ -]?[0-9]",
        score=0.8,
        confirm=_is_card,
        supporting=_CARD_CONTEXT_WORDS,
        doubting=["order", "tracking", "serial"],
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        sign=r"\+[0-9]",
        score=0.7,
        confirm=_is_phone,
        supporting=[
            "phone",
            "tel",
            "call",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ],
    ),
)
# A valid checksum is sufficient for IBANs; the others need a supporting context word.
HEURISTIC_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"(?<!\w)(?:{'|'.join(_IBAN_PATTERNS)})(?!\w)",
        sign="[A-Z]{2}[0-9]{2}",
        score=0.6,
        confirm=_is_iban,
        supporting=["iban", "account", "bank", "konto", "compte", "cuenta"],
        doubting=["order", "tracking", "serial"],
    ),
    # An expiry date or security code after a card number extends the digit run, so it fails Luhn.
    Recognizer(
        "card_number",
        r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?=[ -][0-9])",
        sign="[0-9]{4}[ -][0-9]",
        score=0.3,
        confirm=_is_card,
        supporting=_CARD_CONTEXT_WORDS,
        doubting=["order", "tracking", "serial"],
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        sign="-[0-9]{2}-",
        score=0.3,
        confirm=_is_issued_ssn,
        supporting=["ssn", "social security"],
        doubting=["order", "tracking", "serial"],
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        sign="[0-9]{3}[ .-][0-9]{4}",
        score=0.3,
        supporting=["phone", "tel", "call", "mobile", "fax"],
        doubting=["order", "tracking", "serial"],
    ),
    Recognizer(
        "secret",
        r"""(?<=[=:] ?["']?)[A-Za-z0-9_/+-]{20,}+""",
        sign="[=:]",
        score=0.3,
        confirm=_mixes_letters_and_digits,
        supporting=["token", "key", "secret", "password", "passwort", "contraseña"],
        doubting=["checksum", "commit", "public"],
    ),
)
RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + HEURISTIC_RECOGNIZERS


def find_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return ``start, end, kind, score`` for each PII span in a text, or an empty array for null.

    Offsets are zero-based code points, with ``end`` exclusive. Spans are sorted by start and then by
    the order of ``recognizers``. Spans of different kinds may overlap.
    """
    candidates = concat(
        *[
            _find_recognizer_spans(null_to_empty(text), recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        ]
    )
    accepted = F.filter(candidates, lambda span: span["score"] >= min_score)
    return transform(sort_array(accepted), lambda span: span.dropFields("rank"))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and masked with the kind of the first.
    """

    def build_gap(start: Column, end: Column) -> Column:
        return when(start <= end, struct(start.alias("start"), end.alias("end")))

    def append_placeholder(gap_text: Column, kind: Column) -> Column:
        return concat(gap_text, null_to_empty(concat(lit("["), upper(kind), lit("]"))))

    # With starts and ends sorted independently, no span covers a gap from an end to the next start.
    gap_starts = concat(array(lit(0)), sort_array(spans["end"]))
    gap_ends = concat(spans["start"], array(length(text)))
    gap_texts = extract_span_texts(text, zip_with(gap_starts, gap_ends, build_gap))
    masked = array_join(zip_with(gap_texts, spans["kind"], append_placeholder), "")
    return when(size(spans) > 0, masked).otherwise(text)


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in each ``text``, and add or replace ``pii_spans`` with its original offsets.

    Rows are processed independently and all are returned. Null and empty texts are unchanged.
    """
    rows = docs.select(struct("*").alias("row"))
    with_spans = compute_once(
        rows, spans=find_spans("row.text", recognizers, min_score)
    )
    masked_text = mask_spans(col("row.text"), col("spans"))
    row = col("row").withField("text", masked_text).withField("pii_spans", col("spans"))
    return with_spans.select(row.alias("row")).select("row.*")


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's validated spans, deriving offsets from match and gap lengths."""

    def build_scored_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = let(
                _extract_context(gaps[i], gaps[i + 1]),
                lambda context: _score_match(recognizer, context),
            )
            span = struct(
                (end - length(matches[i])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                score.alias("score"),
            )
            return (
                when(recognizer.confirm(matches[i]), span)
                if recognizer.confirm
                else span
            )

        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return array_compact(transform(cumulative_sum(offset_deltas), build_span))

    def locate_matches(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(
            size(matches) > 0,
            let(gaps, lambda gap_texts: build_scored_spans(matches, gap_texts)),
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return coalesce(
        when(text.rlike(recognizer.sign), let(matches, locate_matches)), array()
    )


def _extract_context(before: Column, after: Column) -> Column:
    """Return the whole words within ``CONTEXT_CHARS`` of a span.

    Partial words are dropped so that a truncated 'hotel' does not match 'tel'.
    """

    def strip_partial_word(pattern: str, context: Column) -> Column:
        is_truncated = length(context) > CONTEXT_CHARS
        return when(is_truncated, regexp_replace(context, pattern, "")).otherwise(
            context
        )

    window_size = lit(CONTEXT_CHARS + 1)
    return concat_ws(
        " ",
        let(
            right(before, window_size),
            lambda context: strip_partial_word(r"\A\p{L}+", context),
        ),
        let(
            left(after, window_size),
            lambda context: strip_partial_word(r"\p{L}+\z", context),
        ),
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    score = lit(recognizer.score)
    for words, adjustment in [
        (recognizer.supporting, SUPPORT),
        (recognizer.doubting, -DOUBT),
    ]:
        if words:
            words_pattern = "|".join(rf"\Q{word}\E" for word in words)
            has_context_word = context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{words_pattern})(?!\p{{L}})"
            )
            score += when(has_context_word, adjustment).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 2)
