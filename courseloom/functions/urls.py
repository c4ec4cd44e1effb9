"""Building and parsing of catalog page URLs and output partition directory names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_extract,
    replace,
    split,
    transform,
    url_decode,
    url_encode,
    when,
)


def build_catalog_page_url(template: Column, term: Column, subject: Column) -> Column:
    """Substitute ``{term}`` and ``{subject}`` verbatim, with no encoding or recursive expansion."""
    segments = split(template, r"\{term\}")
    substituted = transform(
        segments, lambda segment: replace(segment, lit("{subject}"), subject)
    )
    return call_function("array_join", substituted, term)


def get_query_parameter(url: Column, name: str) -> Column:
    """Return the undecoded value of the first query parameter called ``name``, or '' if absent."""
    return regexp_extract(
        url, rf"\A[^?#]*\?(?:[^#]*?&)??\Q{name}\E(?:=([^&#]*)|[&#]|\z)", 1
    )


def percent_encode(text: Column) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits, '-', '.', '_' and '~'."""
    encoded = url_encode(text)
    for form_encoded, path_encoded in [("+", "%20"), ("*", "%2A"), ("%7E", "~")]:
        encoded = replace(encoded, lit(form_encoded), lit(path_encoded))
    return encoded


def encode_partition_key(key: Column) -> Column:
    """Encode a partition key as a path-safe string. ASCII letters and digits are unchanged.

    Spark writes '' and null to the same partition, so '' is mapped to a tilde, which URL encoding
    never emits.
    """
    text = key.cast("string")
    return when(text == "", "~").otherwise(url_encode(text))


def decode_partition_key(encoded_key: Column) -> Column:
    """Decode the output of ``encode_partition_key`` back to the key as a string."""
    return when(encoded_key == "~", "").otherwise(url_decode(encoded_key))
