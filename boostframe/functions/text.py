"""Strict parsers for numbers and JSON. Malformed input returns null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    sha2,
    size,
    when,
)

from boostframe.functions.columns import bind

# Spark's built-in casts also accept forms such as "1d", "0x1p3" and "inf", which are not valid numbers in a data file.
PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"
PADDED_INTEGER = r"\A *[+-]?[0-9]+ *\z"
NUMBER = r"\A *(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN) *\z"

_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def parse_as(text: Column, type_name: str) -> Column:
    """Parse text as a string, double or integer type. Numbers may have leading or trailing spaces."""
    if type_name == "string":
        return text
    if type_name not in ("double", "bigint", "int"):
        raise ValueError(f"cannot read text as {type_name}")
    return when(
        text.rlike(NUMBER if type_name == "double" else PADDED_INTEGER),
        text.try_cast(type_name),
    )


def is_valid_json(text: Column) -> Column:
    """Check whether the entire text is a single JSON value. Duplicate keys are allowed, and NaN counts as a number."""
    # The parser ignores anything after the first value, so parse the text as the first element of a two-element array.
    # The second is a sentinel: the text's own hash, which it cannot contain, so trailing content cannot spoof it.
    sentinel = sha2(text, 256)
    parsed = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _JSON_OPTIONS,
    )
    return F.slice(parsed, 2, 2).eqNullSafe(array(sentinel))


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of strings or raw JSON, or return null for any other value.

    For duplicate keys, the last value is kept.
    """

    def deduplicate_keys(fields: Column) -> Column:
        keys = map_keys(fields)
        last_entries = F.filter(
            map_entries(fields),
            lambda x, i: ~array_contains(_slice_after(keys, i), x.key),
        )
        return when(
            size(array_distinct(keys)) < size(keys), map_from_entries(last_entries)
        ).otherwise(fields)

    return bind(from_json(text, "map<string, string>", _JSON_OPTIONS), deduplicate_keys)


def parse_json_string_array(text: Column) -> Column:
    """Parse a JSON array into an array of strings, or return null for any other value."""
    return from_json(text, "array<string>", _JSON_OPTIONS)


def _slice_after(values: Column, index: Column) -> Column:
    return F.slice(values, index + 2, size(values))
