"""Checks that enforce the JSON standard on top of Spark's permissive parser."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    concat,
    from_json,
    json_object_keys,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    to_variant_object,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that a payload cannot spoof the marker.
_END_MARKER = f"end_{secrets.token_hex(8)}"

_BLANK_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# Spark's parser rejects an entire document if it contains a longer number.
MAX_NUMBER_LENGTH = 1000


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one standard JSON object. Never returns null.

    ``from_json`` ignores trailing content after the first value. Wrapping the text in an array,
    with an end marker as the second element, forces it to parse the entire input.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_END_MARKER}":true}}]'))
    elements = from_json(
        wrapped, f"array<struct<{_END_MARKER}:boolean>>", _STRICT_JSON_OPTIONS
    )
    expected = [
        struct(lit(flag).cast("boolean").alias(_END_MARKER)) for flag in (None, True)
    ]
    return elements.eqNullSafe(array(*expected))


def has_fields(text: Column, *names: str) -> Column:
    """Check whether a JSON object has all the given top-level fields. Nulls count as present."""
    return size(array_except(lit(list(names)), json_object_keys(text))) == 0


def has_string_fields(text: Column, *names: str) -> Column:
    """Check whether the given fields are all JSON strings, using variants to tell 7 from "7"."""
    fields = from_json(text, ", ".join(f"{name} variant" for name in names))
    expected_schema = ", ".join(f"{name}: STRING" for name in sorted(names))
    return schema_of_variant(to_variant_object(fields)) == f"OBJECT<{expected_schema}>"


def is_blank(variant: Column, text: Column) -> Column:
    """Check whether a field, parsed as both variant and text, is missing, null, false, 0 or empty.

    A value that cannot be parsed as a variant, such as an object with duplicate keys, is not blank.
    """
    return when(variant.isNull(), text.isNull()).otherwise(
        to_json(variant).isin(*_BLANK_VALUES)
    )


def string_or_null(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def mask_unreadable_integers(text: Column, fields: Sequence[str]) -> Column:
    """Replace integers in ``fields`` that Spark's parser would mishandle with -1.

    The parser drops the sign of ``-0`` and treats a document with an overlong number as malformed.
    Like -1, both are well-formed values that cannot be stored.
    """
    integer_pattern = rf"(?:-0|-?[1-9]\d{{{MAX_NUMBER_LENGTH - 1},}})"
    pattern = rf'("(?:{"|".join(fields)})"\s*:\s*){integer_pattern}(?=\s*[,}}])'
    may_need_masking = (octet_length(text) > MAX_NUMBER_LENGTH) | text.rlike(
        r"-0[\s,}]"
    )
    return when(may_need_masking, regexp_replace(text, pattern, "$1-1")).otherwise(text)
