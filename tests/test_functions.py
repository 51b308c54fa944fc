"""Test that column expressions with fast paths for common values handle all inputs consistently.

The malformed numbers and names in this module are synthetic test data.
"""

import itertools
import sys
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from erario.frames import create_local_df
from erario.functions import numbers, text
from erario.functions.json_text import parse_json_strict, parse_string_records
from erario.plans.ingest.catalog import RESPONSE_SCHEMA
from erario.plans.warehouse.staging import EQUIPMENT_PREFIXES
from tests.support import brute_force


def evaluate_expression(
    spark, values: list, expression, data_type: str = "string"
) -> list:
    df = create_local_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).repartition(4)
    results = dict(df.select("value", expression).collect())
    return [results[value] for value in values]


def test_number_parsers_match_reference_on_all_short_strings(spark):
    alphabet = ["1", "0", "9", ".", ",", "-", "e", "d", "x", " ", "\xa0", "\x00"]
    inputs = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    inputs += [
        "0x1p3",
        "1e400",
        "9223372036854775807",
        "9223372036854775808",
        "1２",
        "1２3",
    ]
    parsers = (numbers.as_integer, numbers.as_number, numbers.as_amount)
    parsed_struct = F.struct(*[parse("value") for parse in parsers])
    for raw_value, actual in zip(
        inputs, evaluate_expression(spark, inputs, parsed_struct)
    ):
        trimmed = raw_value.strip()
        with_dot = trimmed.replace(",", ".")
        expected = (
            brute_force.integer(trimmed),
            brute_force.number(trimmed),
            brute_force.number(with_dot),
        )
        assert tuple(actual) == expected, raw_value


def test_trim_removes_exactly_unicode_whitespace(spark):
    # Python also treats four separator control characters as whitespace, but Unicode does not.
    whitespace = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    whitespace = "".join(whitespace - set("\x1c\x1d\x1e\x1f"))
    characters = [chr(code) for code in [*range(0x3100), 0xFEFF, 0x1F3DB]]
    inputs = [
        template.format(c)
        for c in characters
        for template in ("{0}", "{0}a", "a{0}", "a{0}b")
    ]
    assert evaluate_expression(spark, inputs, text.trim_whitespace("value")) == [
        s.strip(whitespace) for s in inputs
    ]


def test_prefixes_are_compared_in_lowercase(spark):
    # The Kelvin sign lowercases to "k", but the long s and the dotless i are unchanged.
    names = [
        "SILLÓN",
        "Noteboo\u212a",
        "ſilla",
        "sılla",
        "SİLLA",
        "tic",
        "Tic ",
        " pc ",
        "",
    ]
    expected = [name.lower().startswith(EQUIPMENT_PREFIXES) for name in names]
    assert (
        evaluate_expression(
            spark, names, text.starts_with_any("value", EQUIPMENT_PREFIXES)
        )
        == expected
    )


def test_rounds_half_away_from_zero(spark):
    values = [eighths / 8 for eighths in range(-40, 41)] + [-0.004, 1 / 3, 1e13 + 0.125]
    expected = [
        float(Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in values
    ]
    rounded = evaluate_expression(
        spark, values, numbers.round_half_away(F.col("value"), 2), "double"
    )
    assert rounded == expected
    assert "-0.0" not in map(str, rounded)


def test_json_with_trailing_content_is_rejected(spark):
    suffixes = [
        "",
        '],"x":[1',
        '],"closed":true} prose',
        ',"closed":true}',
        ",1",
        "]",
        "}",
    ]
    parsers = {
        '[{"fiscal_year":2011}]': parse_string_records("value", ["fiscal_year"]),
        '{"result":{"results":[{"name":"p"}]}}': parse_json_strict(
            "value", RESPONSE_SCHEMA
        ),
    }
    for valid_json, parser in parsers.items():
        valid, *malformed = evaluate_expression(
            spark, [valid_json + suffix for suffix in suffixes], parser
        )
        assert valid and not any(malformed)
