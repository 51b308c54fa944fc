"""Strict number parsing for string columns, and safe budget arithmetic.

Spark's casts accept ``NaN``, ``Infinity``, ``0x1p3`` and ``1.5d``. None of these is a monetary
amount, so strings are validated with a regex before casting. Plain numerals, which the casts handle
correctly and which make up nearly all values, take a fast path that skips the regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.text import quoted

INTEGER = r"[+-]?[0-9]++"
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+"
_AMOUNT = NUMBER.replace(r"\.", "[.,]")
_WITH_THOUSANDS_DOTS = r"-?[0-9]{1,3}(?:\.[0-9]{3})++(?:,[0-9]++)?"
_PADDING = r"\p{IsWhite_Space}*+"

BILLION = 1e9
KILOBYTE = 1024
MEGABYTE = 1024 * 1024


def _padded_pattern_sql(pattern: str) -> str:
    """Build a SQL regex literal that matches a whole string, allowing surrounding whitespace."""
    return rf"r'\A{_PADDING}({pattern}){_PADDING}\z'"


def _extract_numeral_sql(column: str, pattern: str) -> str:
    """Build SQL that returns the trimmed string, or null if a cast would misinterpret it."""
    text = quoted(column)
    # ':' is the ASCII character after '9'.
    starts_with_digit = f"{text} >= '1' AND {text} < ':'"
    ends_with_digit = f"contains(binary('0123456789'), substr(binary({text}), -1))"
    regex_match = f"get(regexp_extract_all({text}, {_padded_pattern_sql(pattern)}), 0)"
    return f"IF({starts_with_digit} AND {ends_with_digit}, {text}, {regex_match})"


def _to_finite_double(numeral_sql: str) -> Column:
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return F.expr(f"nanvl(try_cast({numeral_sql} AS double) % double('inf'), NULL)")


def as_integer(column: str) -> Column:
    """Parse a 64-bit integer, ignoring padding. Anything else, including ``7.0``, is null."""
    return F.expr(f"try_cast({_extract_numeral_sql(column, INTEGER)} AS bigint)")


def as_number(column: str) -> Column:
    """Parse a finite number in decimal-point notation, ignoring padding. Anything else is null."""
    return _to_finite_double(_extract_numeral_sql(column, NUMBER))


def as_amount(column: str) -> Column:
    """Like :func:`as_number`, but also accept a decimal comma. ``1.234,56`` is null."""
    return _to_finite_double(
        f"replace({_extract_numeral_sql(column, _AMOUNT)}, ',', '.')"
    )


def has_thousands_separators(column: str) -> Column:
    """Check whether an amount is formatted like ``1.234.567,89``, ignoring padding."""
    return F.expr(f"{quoted(column)} RLIKE {_padded_pattern_sql(_WITH_THOUSANDS_DOTS)}")


def normalize_decimal_separator(text: Column | str) -> Column:
    """Replace a decimal comma with a decimal point."""
    return F.replace(text, F.lit(","), F.lit("."))


def is_integer(text: Column) -> Column:
    """Check whether a string is an unpadded integer that fits in 64 bits."""
    return text.rlike(rf"\A{INTEGER}\z") & text.try_cast("bigint").isNotNull()


def is_number(text: Column) -> Column:
    """Check whether a string is an unpadded finite number in decimal-point notation."""
    return text.rlike(rf"\A{NUMBER}\z") & (
        F.abs(text.try_cast("double")) < float("inf")
    )


def percent_of(part: Column, total: Column, default: float | None = None) -> Column:
    """Return ``part`` as a percentage of ``total``, or ``default`` if ``total`` is not positive."""
    return F.when(total > 0, part / total * 100).otherwise(default)


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero using double arithmetic.

    Spark's ``round`` formats and parses a ``BigDecimal`` for each value, which is slow enough to
    dominate a scan.
    """
    factor = 10.0**decimals
    scaled = value * factor
    nearest = F.rint(scaled)
    is_tie = F.abs(scaled - nearest) == 0.5
    # Adding 0.0 normalises -0.0 to 0.0.
    return (
        F.when(is_tie, scaled + F.signum(scaled) / 2).otherwise(nearest) / factor + 0.0
    )


def to_billions(amount_col: str) -> Column:
    """Convert an amount to billions, the unit used in charts."""
    return F.col(amount_col) / BILLION
