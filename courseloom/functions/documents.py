"""Surrogate ids and JSON serialization for catalog documents."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, md5, overlay, to_json


def surrogate_id(kind: str, *columns: str) -> Column:
    """Build a deterministic UUID string from ``kind`` and the values of the named columns.

    Retried tasks produce the same ids, and a row can derive its parent's id without a join.
    Values are length-prefixed, so null, '' and shifted value boundaries all hash differently.
    """
    encoded = [
        expr(f"coalesce(length(string(`{name}`)) || ':' || string(`{name}`), '~')")
        for name in columns
    ]
    digest = md5(concat_ws("|", lit(kind), *encoded))
    for position in (9, 14, 19, 24):
        digest = overlay(digest, lit("-"), position, 0)
    return digest


def to_document_json(document: Column) -> Column:
    """Serialize a struct to JSON, keeping null fields. Apply only once, to the outermost value."""
    return to_json(document, {"ignoreNullFields": "false"})
