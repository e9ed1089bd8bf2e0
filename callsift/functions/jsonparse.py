"""Strict JSON parsing of model answers without failing on malformed text.

Spark's ``try_parse_json`` accepts text after the first value (``{"a":1}
thanks`` parses). To demand exactly one value, the text is parsed inside a
two-element array whose second element is the text's own MD5: the array only
parses with that element intact when nothing in the text leaks out of the
first slot. The parser already refuses trailing commas, NaN, single quotes,
unquoted keys and duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def strict_json(text: Column) -> Column:
    """The text's single JSON value as a variant, or NULL when it is not exactly one value."""
    digest = F.md5(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    intact = F.try_variant_get(wrapped, "$[1]", "string") == digest
    return F.when(intact, F.variant_get(wrapped, "$[0]", "variant"))


def json_status(text: Column, value: Column) -> Column:
    """null_input, invalid, not_object or object."""
    kind = F.schema_of_variant(value)
    return (F.when(text.isNull(), F.lit("null_input"))
            .when(value.isNull(), F.lit("invalid"))
            .when(kind.startswith("OBJECT<"), F.lit("object"))
            .otherwise(F.lit("not_object")))


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object text, sorted by code point."""
    return F.array_sort(F.json_object_keys(text))


def object_span(text: Column) -> Column:
    """From the first brace of the text to the last, if one opens and the other closes, else NULL.

    Two objects give a span that no longer parses.
    """
    return F.nullif(F.regexp_extract(text, r"(?s)^[^{}]*+(\{.*\})[^{}]*+$", 1), F.lit(""))
