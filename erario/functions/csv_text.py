"""Parsing and type inference for CSV files stored in a string column.

Spark's CSV reader requires one schema for all files and tolerates malformed quoting. Here each row
holds a file with its own schema, so parsing is done on the JVM with array expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.numbers import normalize_decimal_separator, is_integer, is_number

# Inferred column types. A decimal-comma column is stored as double.
BIGINT = "bigint"
DOUBLE = "double"
DECIMAL_COMMA = "decimal_comma"
STRING = "string"

# All quantifiers are possessive, so matching takes linear time and constant stack on any input.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n][^,\r\n]*+)?+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+(?=[\r\n]|\z)"
_NEXT_RECORD_OR_REST = rf"(?s)\G(?:\A\ufeff)?+[\r\n]*+(?=.)(?:({_RECORD})|.++)"


def _unquote_field(field: Column) -> Column:
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote_field)).when(
        record != "", F.split(record, ",")
    )


def split_records(text: Column) -> Column:
    """Parse CSV text into records, including the header, each an array of unquoted fields.

    A byte order mark and empty lines are skipped. On malformed quoting, the array ends with a
    null in place of the rest of the file.
    """
    return F.transform(
        F.regexp_extract_all(text, F.lit(_NEXT_RECORD_OR_REST)), _split_fields
    )


def field_value(record: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    value = F.get(record, index)
    return F.when(value != "", value)


def transpose_records(header: Column, records: Column) -> Column:
    """Transpose data records into one array of values for each header field."""
    return F.transform(
        header,
        lambda _, index: F.transform(
            records, lambda record: field_value(record, index)
        ),
    )


def _all_values_match(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.forall(values, lambda value: value.isNull() | predicate(value))


def is_comma_number(value: Column) -> Column:
    """Check whether a string has no dot and is a finite number with an optional decimal comma."""
    return ~value.contains(".") & is_number(normalize_decimal_separator(value))


def infer_column_type(values: Column, decimal_comma: bool = True) -> Column:
    """Infer the narrowest type that fits all values. Each check stops at the first mismatch."""
    kind = (
        F.when(F.forall(values, lambda value: value.isNull()), STRING)
        .when(_all_values_match(values, is_integer), BIGINT)
        .when(_all_values_match(values, is_number), DOUBLE)
    )
    if decimal_comma:
        kind = kind.when(_all_values_match(values, is_comma_number), DECIMAL_COMMA)
    return kind.otherwise(STRING)


def fits_kind(values: Column, kind: Column) -> Column:
    """Check whether all values are compatible with the inferred column type ``kind``."""
    return (
        F.when(kind == BIGINT, _all_values_match(values, is_integer))
        .when(kind == DOUBLE, _all_values_match(values, is_number))
        .when(kind == DECIMAL_COMMA, _all_values_match(values, is_comma_number))
        .otherwise(True)
    )


def stored_type(kind: Column) -> Column:
    """Map an inferred column type to the name of the Spark type used to store it."""
    return F.when(kind == DECIMAL_COMMA, DOUBLE).otherwise(kind)


def numeric_value(value: Column) -> Column:
    """Cast a value of any inferred numeric type to double."""
    return normalize_decimal_separator(value).try_cast("double")
