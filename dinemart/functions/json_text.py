"""Strict parsing of JSON Lines records.

``from_json`` alone is too lenient for a feed: it ignores trailing content after the first value, and it
reformats unquoted numbers that are read as strings (``12345678.0`` becomes ``1.2345678E7``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from dinemart.schemas import STRING, struct_of

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The quantifiers are possessive so that a line of any length is matched without recursion.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_STRING_VALUE = rf'(?s)\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}'

# An unquoted number ends in a digit before a comma or bracket. This pre-check is cheaper than scanning strings.
_NUMBER_END = r"\d\s*+[,\]}]"

# A regex can match nested brackets only to a fixed depth. Numbers in more deeply nested values end up quoted.
_MAX_NESTING_DEPTH = 8


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*+\z")


def parse_object(line: Column, schema: StructType) -> Column:
    """Parse the line into a struct, or return null unless it is exactly one JSON object matching ``schema``.

    Unquoted numbers and booleans in string fields keep their original text. An array or object in a
    string field becomes compact JSON, in which numbers stay unquoted (``2.50`` is normalised to ``2.5``).

    The line is wrapped in an array that ends with a sentinel derived from its hash. Truncated or
    trailing content is detected because it corrupts or shifts the sentinel.
    """
    sentinel = F.xxhash64(line).cast("string")
    numbers_quoted = F.regexp_replace(
        line, _next_unquoted_number_pattern(schema), '$1"$2"'
    )
    normalised_line = F.when(line.rlike(_NUMBER_END), numbers_quoted).otherwise(line)
    envelope_json = F.concat(
        F.lit('{"items":['),
        normalised_line,
        F.lit(',{"_seal":"'),
        sentinel,
        F.lit('"}]}'),
    )
    item_schema = StructType(schema.fields + struct_of(_seal=STRING).fields)
    envelope_schema = struct_of(items=ArrayType(item_schema), error=STRING)
    parsed = F.from_json(
        envelope_json,
        envelope_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )

    def extract_valid_record(envelope: Column) -> Column:
        items = envelope["items"]
        is_valid = (
            envelope["error"].isNull()
            & (F.array_size(items) == 2)
            & (F.get(items, 1)["_seal"] == sentinel)
        )
        return F.when(is_valid, F.get(items, 0))

    return F.get(F.transform(F.array(parsed), extract_valid_record), 0)


def is_object(line: Column) -> Column:
    """Return whether the line is exactly one JSON object, regardless of its fields."""
    return parse_object(line, StructType()).isNotNull()


def field_types(line: Column) -> Column:
    """Return the top-level fields of a JSON object as an array of (``field_name``, ``json_type``) structs.

    For duplicate keys, the last value is used. String values are emptied first so that each value's
    type can be inferred from its first character.
    """
    strings_emptied = F.regexp_replace(line, _NEXT_STRING_VALUE, '$1""')
    fields = F.from_json(strings_emptied, MapType(STRING, STRING), _STRICT_JSON_OPTIONS)

    def infer_field_type(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "", "string")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(entry["key"].alias("field_name"), json_type.alias("json_type"))

    def deduplicate_keys(field_map: Column) -> Column:
        names = F.reverse(F.map_keys(field_map))
        entries = F.reverse(F.map_entries(field_map))
        return F.when(
            F.size(F.array_distinct(names)) == F.size(field_map), entries
        ).otherwise(
            F.filter(
                entries,
                lambda entry, index: F.array_position(names, entry["key"]) == index + 1,
            )
        )

    return F.transform(
        F.flatten(F.transform(F.array(fields), deduplicate_keys)), infer_field_type
    )


def _next_unquoted_number_pattern(schema: StructType) -> str:
    """Build a regex capturing the prefix and the next unquoted number, skipping nested JSON in string fields."""
    fields = list(_walk_fields(schema))
    skip_pattern = _STRING
    if string_field_names := {f.name for f in fields} - {
        f.name for f in fields if f.dataType != STRING
    }:
        nested_pattern = "(?!)"
        for _ in range(_MAX_NESTING_DEPTH):
            nested_pattern = (
                rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|{nested_pattern})*+[\]}}]'
            )
        name_pattern = "|".join(map(re.escape, sorted(string_field_names)))
        skip_pattern += rf'(?:(?=\s*+:\s*+[\[{{])(?<="(?:{name_pattern})")\s*+:\s*+{nested_pattern})?+'
    return rf'(?s)\G((?:[^"\d-]++|{skip_pattern})*+)({_NUMBER})(?=\s*+[,\]}}])'


def _walk_fields(data_type: DataType) -> Iterator[StructField]:
    if isinstance(data_type, ArrayType):
        yield from _walk_fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field
            yield from _walk_fields(field.dataType)
