"""Read CSV files of any size from storage."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from erario.functions.csv_text import split_records
from erario.operators.inference import with_inferred_types
from erario.sources import paths
from erario.sources.csv_blocks import read_records

_CORRUPT_RECORD_COLUMN = "_misfit_record"
# Quotes are escaped by doubling, and a header mismatch between files is an error.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "unescapedQuoteHandling": "RAISE_ERROR",
    "enforceSchema": False,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_FIELD_PATTERN = '(?>(?:"[^"]*+")++|(?!")[^,]*+)'
_COMPRESSED_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
# ``from_csv`` ends a record at U+FFFF, so that character is escaped during parsing.
_ESCAPE_SEQUENCES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))


def _reject_unclosed_quotes(spark: SparkSession, path: str, split_lines: bool) -> None:
    """Raise on unclosed quotes, which Spark would silently close at the end of the line or file."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    unbalanced_df = (
        spark.read.text(path).filter(quote_count % 2 == 1).select("_metadata.file_path")
    )
    if not split_lines:
        unbalanced_df = (
            unbalanced_df.groupBy("file_path").count().filter("count % 2 = 1")
        )
    if row := unbalanced_df.first():
        scope = "a line" if split_lines else "the file"
        raise ValueError(
            f"A quote is still open at the end of {scope} in {row.file_path}."
        )


def _has_single_line_records(spark: SparkSession, path: str, num_fields: int) -> bool:
    """Return whether every non-empty line is a complete record.

    An even quote count is not sufficient: an inch mark can balance an unclosed quote.
    """
    pattern = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}+\z"
    return (
        spark.read.text(path)
        .filter("value <> ''")
        .filter(~F.col("value").rlike(pattern))
        .isEmpty()
    )


def _find_large_files(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Return uncompressed files over ``maxPartitionBytes``, grouped by their first line ending."""
    max_partition_size = (
        spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    )
    size, unit = re.match(r"(\d+)(.?)", max_partition_size).groups()
    is_large = F.col("length") > int(size) * 1024 ** "bkmgtp".index(unit)
    files_df = spark.read.format("binaryFile").load(path).filter(is_large)
    files_by_line_sep = defaultdict(list)
    for location, file in files_df.select("path", "_metadata.file_path").collect():
        if not location.lower().endswith(_COMPRESSED_SUFFIXES):
            sep_match = re.search(
                rb"\r\n?|\n", paths.read_first_bytes(spark, location, 1 << 16) + b"\n"
            )
            files_by_line_sep[sep_match[0].decode()].append(file)
    return files_by_line_sep


def _parse_record(schema: StructType, record: Column) -> Column:
    options = {name: str(value) for name, value in _CSV_OPTIONS.items()}

    def escape(text: Column) -> Column:
        for char, escaped in _ESCAPE_SEQUENCES:
            text = F.replace(text, F.lit(char), F.lit(escaped))
        return text

    def unescape(text: Column) -> Column:
        for char, escaped in reversed(_ESCAPE_SEQUENCES):
            text = F.replace(text, F.lit(escaped), F.lit(char))
        return text

    escaped_fields = F.from_csv(escape(record), schema.toDDL(), options)
    unescaped_fields = F.struct(
        *(unescape(escaped_fields[name]).alias(name) for name in schema.names)
    )
    fields = F.from_csv(record, schema.toDDL(), options)
    return F.when(record.contains("\uffff"), unescaped_fields).otherwise(fields)


def _read_in_blocks(
    spark: SparkSession, path: str, header: StructType, files: list[str], line_sep: str
) -> DataFrame:
    """Read ``files`` in parallel blocks, matching the output of Spark's multiline CSV reader."""
    partition_cols = spark.read.text(path).columns[1:]
    data_cols = [name for name in header.names if name not in partition_cols]
    # Store fields under positional aliases, since their names may contain special characters.
    aliases = {name: f"_{i}" for i, name in enumerate(data_cols)} | {
        _CORRUPT_RECORD_COLUMN: _CORRUPT_RECORD_COLUMN
    }
    schema = StructType(
        [StructField(alias, StringType()) for alias in aliases.values()]
    )
    records_df = read_records(
        spark, path, files, line_sep, partial(_parse_record, schema)
    )

    fields = {name: F.col("fields")[alias] for name, alias in aliases.items()}
    case_sensitive = spark.conf.get("spark.sql.caseSensitive").lower() == "true"
    actual_header, expected_header = (
        F.array(*(col if case_sensitive else F.lower(col) for col in cols))
        for cols in (map(fields.get, data_cols), map(F.lit, data_cols))
    )
    header_error = F.raise_error(
        F.lit(f"A CSV header does not conform to {data_cols} in {path}.")
    )
    header_matches = (actual_header == expected_header) & fields[
        _CORRUPT_RECORD_COLUMN
    ].isNull()
    is_data = (
        F.when(~F.col("is_header"), True)
        .when(header_matches, False)
        .otherwise(header_error)
    )
    columns = fields | {name: F.col("folders")[name] for name in partition_cols}
    return records_df.filter(is_data).select(
        [value.alias(name) for name, value in columns.items()]
    )


def read_csv_table(
    spark: SparkSession, path: str, split_lines: bool = False
) -> DataFrame:
    """Read CSV files that share a header as a typed table; ``path`` is a file, directory or glob.

    Spark's schema inference leaves ``208384,26`` as a string and treats ``NaN`` as a number, so
    types are inferred with the same rules as for downloads instead. Short records are padded with
    nulls. An unbalanced quote or a record with more fields than the header raises an error, so no
    data is truncated.

    Large files are split across tasks unless they are compressed. If some lines are not complete
    records, as with quoted line breaks, this requires two extra passes and shared scratch space.
    ``split_lines`` treats every line as a record and rejects quoted line breaks.
    """
    _reject_unclosed_quotes(spark, path, split_lines)
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=not split_lines)
    header = reader.csv(path).schema
    # With a single column, fragments of a multiline record would look like complete records.
    is_single_line = (
        split_lines
        or len(header) > 1
        and _has_single_line_records(spark, path, len(header))
    )
    reader = reader.option("multiLine", not is_single_line)
    records_df = reader.csv(
        path, StructType([*header, StructField(_CORRUPT_RECORD_COLUMN, StringType())])
    )
    if not is_single_line and (files_by_line_sep := _find_large_files(spark, path)):
        large_files = [file for files in files_by_line_sep.values() for file in files]
        records_df = records_df.filter(~F.col("_metadata.file_path").isin(large_files))
        for line_sep, files in files_by_line_sep.items():
            records_df = records_df.unionByName(
                _read_in_blocks(spark, path, header, files, line_sep)
            )

    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    is_short = F.array_size(F.get(split_records(corrupt_record), 0)) < len(header)
    extra_fields_error = F.raise_error(
        F.concat(F.lit("A record has more fields than the header: "), corrupt_record)
    )
    valid_df = records_df.filter(
        F.when(corrupt_record.isNull() | is_short, True).otherwise(extra_fields_error)
    )
    return with_inferred_types(valid_df.drop(_CORRUPT_RECORD_COLUMN), header.names)
