"""Reading fields of raw JSON payloads through Spark's VARIANT type.

A payload is parsed once with ``try_parse_json``; malformed text becomes
null instead of failing the job, and field access on the binary variant is
cheap compared with re-parsing text per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text) -> Column:
    """Parse JSON text into a variant; null for anything but exactly one JSON value.

    The parser itself stops after the first value and ignores what follows. The text is
    therefore parsed as the first element of an array whose second is a hash of the text: text
    after the first value, even one that closes the array, can't put that hash second.
    """
    text = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(text)
    closed = F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))
    parsed = F.array(F.try_variant_get(F.try_parse_json(closed), "$", "array<variant>"))  # named by the function below
    exact = F.filter(parsed, lambda values: (F.size(values) == 2) & (F.try_variant_get(values[1], "$", "bigint") == mark))
    return F.get(F.transform(exact, lambda values: values[0]), F.lit(0))


def as_object(variant) -> Column:
    """The variant as ``map<string, variant>`` when it is a JSON object, else null."""
    return F.try_variant_get(variant, "$", "map<string,variant>")


def is_object(variant) -> Column:
    return as_object(variant).isNotNull()


def field_text(variant, path: str) -> Column:
    """A field as text: strings unquoted, objects, arrays and numbers as JSON."""
    return F.try_variant_get(variant, path, "string")


def field_json(variant, path: str) -> Column:
    """A field as JSON text (strings keep their quotes); null when missing or null."""
    value = F.try_variant_get(variant, path, "variant")
    return F.when(F.is_variant_null(value) | value.isNull(), F.lit(None)).otherwise(F.to_json(value))


def is_number(variant_value) -> Column:
    """True when a variant value holds a JSON number."""
    kind = F.schema_of_variant(variant_value)
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def epoch_field(variant, path: str) -> Column:
    """A numeric epoch field as bigint; null when missing or not a JSON number."""
    value = F.try_variant_get(variant, path, "variant")
    return F.when(is_number(value), F.floor(F.try_variant_get(variant, path, "double")).cast("bigint"))


def non_empty_text(variant, path: str) -> Column:
    """True when the field's JSON text is non-empty: missing, null and "" fail; {} and [] pass."""
    return F.coalesce(F.length(field_text(variant, path)) > 0, F.lit(False))
