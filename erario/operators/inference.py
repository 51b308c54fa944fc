"""Type inference for string columns, based on a full scan of their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.csv_text import (
    BIGINT,
    DECIMAL_COMMA,
    DOUBLE,
    STRING,
    is_comma_number,
    numeric_value,
)
from erario.functions.numbers import is_integer, is_number
from erario.functions.text import quoted

# Bit flags for the type a value requires. No numeric type allows both decimal separators.
_NOTHING, _FLOATING, _DOT, _COMMA = 0, 1, 2, 4
_TEXT = _FLOATING | _DOT | _COMMA
_TYPE_BY_FLAGS = {
    _NOTHING: BIGINT,
    _FLOATING: DOUBLE,
    _FLOATING | _DOT: DOUBLE,
    _FLOATING | _COMMA: DECIMAL_COMMA,
}


def _type_flags(text: Column) -> Column:
    return (
        F.when(text >= "A", _TEXT)
        .when(is_integer(text), _NOTHING)
        .when(
            text.contains("."),
            F.when(is_number(text), _FLOATING | _DOT).otherwise(_TEXT),
        )
        .when(~is_comma_number(text), _TEXT)
        .when(text.contains(","), _FLOATING | _COMMA)
        .when(text.isNotNull(), _FLOATING)
    )


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column, in one aggregation."""
    if not columns:
        return {}
    column_flags = df.agg(
        *[F.bit_or(_type_flags(F.col(quoted(name)))) for name in columns]
    ).first()
    return {
        name: _TYPE_BY_FLAGS.get(flags, STRING)
        for name, flags in zip(columns, column_flags)
    }


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string ``columns`` to numeric types where no values are lost; supports decimal commas.

    ``df`` is scanned once here for inference, and again when the result is computed.
    """

    def cast_to_numeric(name: str, dtype: str) -> Column:
        text = F.col(quoted(name))
        return text.cast("bigint") if dtype == BIGINT else numeric_value(text)

    inferred_types = infer_column_types(df, columns).items()
    return df.withColumns(
        {
            name: cast_to_numeric(name, dtype)
            for name, dtype in inferred_types
            if dtype != STRING
        }
    )
