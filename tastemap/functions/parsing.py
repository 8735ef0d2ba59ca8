"""Expressions that parse numbers and JSON from text. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    sha2,
    size,
    when,
)

_PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_plain_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``-1`` or ``3.5``. Return null for anything else, including scientific notation."""
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def parse_json_documents(line: Column, keys: Sequence[str]) -> Column:
    """Parse a line for :func:`extract_single_object`, keeping the given top-level keys as variants.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the line is parsed as
    the first element of an array, followed by a sentinel that is the second element only if there is no trailing
    content. The sentinel holds the line's own SHA-256, so the input cannot forge it.
    """
    fields = ", ".join(f"`{key}`: variant" for key in (*keys, "_end_of_line"))
    wrapped = concat(
        lit("["), line, lit(',{"_end_of_line":"'), sha2(line, 256), lit('"}]')
    )
    return from_json(wrapped, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS)


def extract_single_object(documents: Column, line: Column) -> Column:
    """Return the parsed struct of variants if the line is exactly one JSON object, otherwise null."""
    is_valid = (size(documents) == 2) & (
        get(documents, 1)["_end_of_line"].try_cast("string") == sha2(line, 256)
    )
    return when(is_valid, get(documents, 0))


def json_string(value: Column) -> Column:
    """Extract a JSON string, returning null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_double(value: Column) -> Column:
    """Extract a double from a JSON number or a string containing a plain decimal."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double")).otherwise(
        parse_plain_decimal(json_string(value))
    )


def json_int(value: Column) -> Column:
    """Extract a 32-bit integer from a JSON number or string."""
    is_integer = (schema_of_variant(value) == "BIGINT") | json_string(value).rlike(
        _PLAIN_INTEGER
    )
    return when(is_integer, value.try_cast("int"))
