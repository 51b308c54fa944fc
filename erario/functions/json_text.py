"""Strict parsing of JSON responses from servers and language models."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
_SCALAR_PREFIX = "="


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array as a single expression; ``lit`` would create one per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """Parse ``text`` as exactly one valid JSON document matching ``schema``, or return null.

    Plain ``from_json`` returns partial results for truncated documents and ignores trailing
    content. Wrapping the input in an envelope turns both into reported parse errors. The input
    could close one envelope itself, but not also a second that uses the other bracket type.
    """
    array_envelope = F.from_json(
        F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}')),
        f"values array<{schema}>, closed boolean, damage string",
        _STRICT_JSON_OPTIONS,
    )
    object_envelope = F.from_json(
        F.concat(F.lit('{"skipped":'), text, F.lit(',"closed":true}')),
        "closed boolean",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(parsed: Column) -> Column:
        is_valid = (
            parsed["closed"]
            & parsed["damage"].isNull()
            & (F.size(parsed["values"]) == 1)
        )
        return F.when(is_valid & object_envelope["closed"], parsed["values"][0])

    # Bind the envelope to a lambda argument so it is parsed once rather than once per field.
    return F.transform(F.array(array_envelope), extract_single_value)[0]


def parse_string_records(text: Column | str, fields: Sequence[str]) -> Column:
    """Parse a JSON array of objects into structs of strings; return null for any other input.

    Strings are decoded and numbers keep their original formatting, so ``1.50`` does not become
    ``1.5``. Fields that are missing or hold any other JSON type are null.
    """
    # Rewrite every string and number as a prefixed string. This distinguishes them from booleans,
    # arrays and objects, which Spark would also return as strings.
    prefixed_json = F.regexp_replace(
        text, f"{_STRING}|{_NUMBER}", f'"{_SCALAR_PREFIX}$1$2"'
    )
    fields_ddl = ", ".join(f"`{_SCALAR_PREFIX}{field}` string" for field in fields)

    def strip_prefix(value: Column) -> Column:
        return F.when(value.startswith(_SCALAR_PREFIX), F.substr(value, F.lit(2)))

    def to_record(item: Column) -> Column:
        return F.struct(
            *[
                strip_prefix(item[_SCALAR_PREFIX + field]).alias(field)
                for field in fields
            ]
        )

    def to_records(items: Column) -> Column:
        return F.when(
            F.forall(items, lambda item: item.isNotNull()),
            F.transform(items, to_record),
        )

    return F.transform(
        F.array(parse_json_strict(prefixed_json, f"array<struct<{fields_ddl}>>")),
        to_records,
    )[0]
