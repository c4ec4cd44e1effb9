"""Column expressions for extracting elements from HTML."""

import re
from collections.abc import Collection
from functools import reduce
from html.entities import html5
from operator import or_

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from courseloom.functions import markup
from courseloom.session import limit_arrow_batches

# Pickle the parser module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

# Parsed elements take many times more memory than their HTML, so pages are parsed in small chunks.
MAX_CHUNK_CHARS = 1 << 20

_ELEMENTS_SCHEMA = "array<struct<tag:string,attrs:map<string,string>,text:string,first_child_text:string>>"
_ELEMENTS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "tag": pa.string(),
            "attrs": pa.map_(pa.string(), pa.string()),
            "text": pa.string(),
            "first_child_text": pa.string(),
        }
    )
)


def extract_html_elements(
    html: Column,
    tags: str | Collection[str],
    within: str | None = None,
    revisit: bool = False,
) -> Column:
    """Return a page's matching elements as an array of ``tag, attrs, text, first_child_text``.

    ``within`` limits the search to descendants of ``#id`` or ``tag.class``. Elements are returned
    in document order. With ``revisit`` they are listed per container, so elements in nested
    containers are repeated. Text is entity-decoded and untrimmed. Null HTML yields an empty array.
    """
    target_tags = frozenset(
        tag.lower() for tag in ([tags] if isinstance(tags, str) else tags)
    )
    container = _parse_container_selector(within) if within else None
    find_elements = markup.find_elements
    limit_arrow_batches(SparkSession.active())

    @arrow_udf(_ELEMENTS_SCHEMA)
    def elements(pages: pa.Array) -> pa.Array:
        chunks, buffer, buffered_chars = [], [], 0
        for page in pages:
            text = page.as_py() or ""
            buffer.append(
                find_elements(text, target_tags, container, revisit) if text else []
            )
            buffered_chars += len(text)
            if buffered_chars >= MAX_CHUNK_CHARS:
                chunks.append(pa.array(buffer, _ELEMENTS_ARROW_TYPE))
                buffer, buffered_chars = [], 0
        return pa.concat_arrays([*chunks, pa.array(buffer, _ELEMENTS_ARROW_TYPE)])

    return elements(html)


def may_contain(
    html: Column, *containers: str, phrases: Collection[str] = ()
) -> Column:
    """Cheaply prefilter pages: false only if a page has none of the containers or phrases.

    A container's name appears either verbatim or with an entity-encoded character. A phrase either
    starts with an entity or appears verbatim up to a tag, an entity or its last character.
    """
    names = [_parse_container_selector(selector)[2] for selector in containers]
    first_chars = "".join(phrase[0] for phrase in phrases)
    suffix_patterns = [
        _entity_suffix_pattern("".join(names) + first_chars),
        *map(_phrase_suffix_pattern, phrases),
    ]
    has_partial_match = html.rlike(
        rf"[\Q&{first_chars}\E](?:{'|'.join(suffix_patterns)})"
    )
    return reduce(or_, [*map(html.contains, names), has_partial_match])


def get_attribute(attrs: Column, name: str) -> Column:
    """Return the value of an element's attribute, or '' if it is absent."""
    return coalesce(attrs[name], lit(""))


def has_class(attrs: Column, name: str) -> Column:
    """Check whether ``name`` is a whole token in the element's class list."""
    return get_attribute(attrs, "class").rlike(
        rf"(?<![^ \t\n\f\r])\Q{name}\E(?![^ \t\n\f\r])"
    )


def _parse_container_selector(selector: str) -> tuple[str, str, str]:
    parts = re.fullmatch(r"(\w*)([#.])([^\s#.]+)", selector)
    if not parts:
        raise ValueError(f"expected '#id' or 'tag.class', got {selector!r}")
    return parts[1].lower(), "id" if parts[2] == "#" else "class", parts[3]


def _entity_suffix_pattern(characters: str) -> str:
    """Build a regex for the part after ``&`` of any entity that encodes one of ``characters``."""
    code_points = sorted({ord(character) for character in characters})
    decimal = "|".join(f"{code}" for code in code_points)
    hexadecimal = "|".join(f"{code:x}" for code in code_points)
    numeric_refs = [
        f"#0*(?:{decimal})(?![0-9])",
        f"(?i:#x0*(?:{hexadecimal})(?![0-9a-f]))",
    ]
    named_refs = [name for name, text in html5.items() if set(text) & set(characters)]
    return f"(?<=&)(?:{'|'.join([*numeric_refs, *named_refs])})"


def _phrase_suffix_pattern(phrase: str) -> str:
    """Build a regex for ``phrase[1:]``, which a tag or an entity may interrupt at any point."""
    suffix = ""
    for character in reversed(phrase[1:]):
        suffix = rf"(?:[<&]|\Q{character}\E{suffix})"
    return rf"(?<=\Q{phrase[0]}\E){suffix}"
