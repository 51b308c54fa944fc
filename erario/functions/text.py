"""Column expressions for string cleaning, surrogate keys and chart labels."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Surrogate key format. Changing either value changes every published key.
KEY_SEPARATOR = "-"
KEY_NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots and backticks."""
    return "`" + column.replace("`", "``") + "`"


def trim_whitespace(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` strips only spaces.

    Trimming with this many characters costs more than the scan itself, so a fast path returns
    strings unchanged when they clearly start and end with a visible character.
    """
    text = quoted(column)
    last_byte = f"substr(binary({text}), -1)"
    has_visible_start = (
        f"({text} >= '!' AND {text} < '~' OR {text} >= '¡' AND {text} < 'ÿ')"
    )
    is_trimmed = f"{has_visible_start} AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return F.expr(f"IF({is_trimmed}, {text}, btrim({text}, '{WHITE_SPACE}'))")


def is_blank(column: str) -> Column:
    """Check whether a string is empty or all whitespace; null for null input."""
    return trim_whitespace(column) == ""


def starts_with_any(text: Column | str, prefixes: Sequence[str]) -> Column:
    """Check whether the lowercased string starts with any of the prefixes.

    Lowercasing accented text is slow, so only the case-insensitive regex match is lowercased.
    """
    pattern = "|".join(map(re.escape, prefixes))
    return F.lower(F.regexp_extract(text, rf"(?iu)\A(?:{pattern})", 0)).isin(*prefixes)


def file_name(path: Column | str) -> Column:
    """Return the last segment of a path or URL, or the whole string if it has no slash."""
    return F.substring_index(path, "/", -1)


def concat_key_columns(*columns: str) -> Column:
    """Concatenate nullable columns into the string that is hashed for a surrogate key.

    Values are not escaped, so ``('a-b', 'c')`` and ``('a', 'b-c')`` produce the same key; the
    warehouse's uniqueness check reports such collisions.
    """
    parts = [
        f"coalesce(string({quoted(column)}), '{KEY_NULL_MARKER}')" for column in columns
    ]
    return F.expr(f"concat_ws('{KEY_SEPARATOR}', {', '.join(parts)})")


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hash of the columns joined by :func:`concat_key_columns`."""
    return F.md5(concat_key_columns(*columns))


def chart_label(
    code_col: str, name_col: str, width: int, separator: str = " - "
) -> Column:
    """Build an axis label from a code and a name truncated to ``width``; a null name is empty."""
    return F.concat_ws(
        separator, code_col, F.substring(F.coalesce(name_col, F.lit("")), 1, width)
    )
