"""Test CSV parsing against Python's built-in CSV parser.

The malformed and oversized files in this module are synthetic test data.
"""

import random

import pytest
from pyspark.sql import functions as F

from erario.plans.ingest import csv_files, jobs
from erario.sources.inputs import read_input
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    get_final_plan,
    read_input_rows,
    write_source_tables,
)
from tests.support.tricky_rows import at_hour


def expected_rows(source_dir: str) -> dict[str, list[dict]]:
    files = [
        brute_force.read_csv(row)
        for row in read_input_rows(source_dir, "csv_downloads")
    ]
    column_types, cells = [], []
    for file in files:
        for column_no, name, inferred_type, values in file.numbered_columns():
            column_key = {"download_id": file.download_id, "column_no": column_no}
            spark_type, has_decimal_comma = (
                brute_force.type_of(inferred_type),
                inferred_type == "decimal_comma",
            )
            column_types.append(
                dict(
                    column_key,
                    column_name=name,
                    column_type=spark_type,
                    decimal_comma=has_decimal_comma,
                )
            )
            cells += [
                dict(
                    column_key,
                    row_no=row_no,
                    long_value=value if spark_type == "bigint" else None,
                    double_value=value if spark_type == "double" else None,
                    text_value=value if spark_type == "string" else None,
                )
                for row_no, value in enumerate(
                    brute_force.cast_values(values, inferred_type), start=1
                )
            ]
    outcomes = [file.outcome() for file in files]
    return {
        "csv_download_check": outcomes,
        "csv_column_types": column_types,
        "csv_typed_cells": cells,
    }


def assert_matches_reference_parser(spark, source_dir: str) -> None:
    for job, rows in expected_rows(source_dir).items():
        assert_same_rows(getattr(jobs, job)(spark, source_dir), rows, tolerance=0)


def write_csv_source(tmp_path, contents) -> str:
    downloads = [
        (n, "url", at_hour(0), 200, content) for n, content in enumerate(contents)
    ]
    return write_source_tables(tmp_path, csv_downloads=downloads)


def test_validation_type_inference_and_parsing_match_reference(spark, source_dir):
    assert_matches_reference_parser(spark, source_dir)


@pytest.mark.parametrize(
    "start, pieces",
    [
        (
            b"",
            [b",", b",", b'"', b'""', b"\n", b"\r", b"\r\n", b"a", b"1", b" ", b"\\"],
        ),
        (
            b"a,b,c,d\n",
            [b",", b'"', b'",', b',"', b'"\n', b"\n", b"\r", b"x", "ñ".encode()],
        ),
        (
            b"a\n",
            [
                b"0",
                b"17",
                b"9" * 9,
                b"+",
                b"-",
                b".",
                b"e",
                b"E",
                b"\n",
                b'\n"1,',
                b'5"\n',
            ],
        ),
        (
            b"a\n",
            [
                b"x",
                b"\xc3",
                b"\xb1",
                b"\xc0",
                b"\xe0",
                b"\xed",
                b"\xa0",
                b"\x80",
                b"\xf4",
            ],
        ),
    ],
    ids=["structure", "quoting", "numbers", "encoding"],
)
def test_fuzzed_files_match_reference(spark, tmp_path, start, pieces):
    rng = random.Random(7)
    contents = [
        start + b"".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(4000)
    ]
    assert_matches_reference_parser(spark, write_csv_source(tmp_path, contents))


def test_large_fields_and_wide_records_are_not_truncated(spark, tmp_path):
    unclosed_field = b'"' + b'x""\n,' * 200_000
    wide_record = b",".join([b'"1"'] * 5000)
    contents = [
        b"a\n" + unclosed_field + b'"',
        b"a\n" + unclosed_field,
        wide_record + b"\n" + wide_record,
    ]
    assert_matches_reference_parser(spark, write_csv_source(tmp_path, contents))


def test_file_is_tokenized_once_without_shuffle(spark, tricky_dir):
    parsed_df = csv_files.parse(read_input(spark, tricky_dir, "csv_downloads"))
    typed_df = csv_files.typed_leniently(parsed_df).filter(F.col("row_count") > 1)
    plan = get_final_plan(csv_files.explode_typed_cells(typed_df))
    assert plan.count("regexp_extract_all(CASE") == 1
    assert "Exchange" not in plan
