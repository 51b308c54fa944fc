"""Parsing, validation and type inference for downloaded CSV files.

Each file arrives as a single value and is processed within one row, so nothing here shuffles. Files
are the unit of parallelism, and a malformed file cannot affect the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.frames import with_columns_no_inline
from erario.functions import csv_text
from erario.functions.csv_text import BIGINT, DECIMAL_COMMA, DOUBLE, STRING
from erario.functions.fetches import is_successful

# Scheduled ingests infer a file's types from this many records and validate the rest against them.
TYPE_INFERENCE_ROWS = 5000


def is_ok() -> Column:
    """Return whether a file passed validation and can be landed."""
    return F.col("status") == "ok"


def _with_shape(files: DataFrame, row_count: Column, column_count: Column) -> DataFrame:
    counts = {
        "row_count": row_count.cast("bigint"),
        "column_count": column_count.cast("bigint"),
    }
    return files.withColumns(
        {name: F.when(is_ok(), count) for name, count in counts.items()}
    )


def parse(downloads: DataFrame) -> DataFrame:
    """Parse and validate downloads from ``http_status`` and ``content``, keeping other columns.

    ``status`` is the first match among ``http_error``, ``parse_error`` (invalid UTF-8, malformed
    quoting, or a record with more fields than the header), ``empty`` and ``ok``. ``row_count``,
    ``column_count``, ``header`` and ``records`` are null unless the status is ``ok``.
    """
    content = F.coalesce("content", F.lit(b""))
    text = F.when(is_successful(), F.try_validate_utf8(content.cast("string")))
    tokenized = with_columns_no_inline(
        downloads, {"_all": csv_text.split_records(text)}
    )

    records, header = F.col("_all"), F.get("_all", 0)
    is_malformed = F.exists(
        records, lambda record: record.isNull() | (F.size(record) > F.size(header))
    )
    status = (
        F.when(~is_successful(), "http_error")
        .when(records.isNull() | is_malformed, "parse_error")
        .when(F.size(records) < 2, "empty")
        .otherwise("ok")
    )
    return (
        _with_shape(
            tokenized.withColumn("status", status), F.size(records) - 1, F.size(header)
        )
        .withColumn("header", F.when(is_ok(), header))
        .withColumn(
            "records", F.when(is_ok(), F.slice(records, 2, F.size(records) - 1))
        )
        .drop("_all", "http_status", "content")
    )


def _records_to_cells(files: DataFrame) -> DataFrame:
    cells = csv_text.transpose_records(F.col("header"), F.col("records"))
    return files.withColumn("cells", cells).drop("records")


def typed_leniently(files: DataFrame) -> DataFrame:
    """Transpose ``records`` into columnar ``cells`` and infer types (``kinds``) from all values.

    Decimal commas are recognised and mixed-type columns fall back to string, so no file is rejected
    for a type mismatch.
    """
    inferred_types = F.transform(
        "cells", lambda values: csv_text.infer_column_type(values)
    )
    return _records_to_cells(files).withColumn("kinds", inferred_types)


def typed_strictly(files: DataFrame, window: int = TYPE_INFERENCE_ROWS) -> DataFrame:
    """Like :func:`typed_leniently`, but infer types from only the first ``window`` records.

    Values with decimal commas remain strings. If a later value does not match its inferred type,
    the file's status becomes ``type_error``.
    """

    def infer_sample_type(values: Column) -> Column:
        return csv_text.infer_column_type(
            F.slice(values, 1, window), decimal_comma=False
        )

    type_matches = F.zip_with("cells", "kinds", csv_text.fits_kind)
    has_type_mismatch = (F.col("row_count") > window) & F.array_contains(
        type_matches, False
    )
    typed_files = _records_to_cells(files).withColumn(
        "kinds", F.transform("cells", infer_sample_type)
    )
    status = F.when(has_type_mismatch, "type_error").otherwise(F.col("status"))
    validated = typed_files.withColumn("status", status)
    return _with_shape(validated, F.col("row_count"), F.col("column_count"))


def _explode_columns(typed_files: DataFrame, *array_columns: str) -> DataFrame:
    """Zip ``array_columns`` and explode them to one row per file and CSV column."""
    return typed_files.select(
        "download_id", F.posexplode(F.arrays_zip(*array_columns))
    ).select(
        "download_id", (F.col("pos") + 1).cast("bigint").alias("column_no"), "col.*"
    )


def column_types(typed_files: DataFrame) -> DataFrame:
    """Return the inferred schema of every ``ok`` file, one row per column."""
    inferred_type = F.col("kinds")
    return _explode_columns(typed_files, "header", "kinds").select(
        "download_id",
        "column_no",
        F.col("header").alias("column_name"),
        csv_text.stored_type(inferred_type).alias("column_type"),
        (inferred_type == DECIMAL_COMMA).alias("decimal_comma"),
    )


def explode_typed_cells(typed_files: DataFrame) -> DataFrame:
    """Explode ``ok`` files to one row per cell, with the value in the column matching its type."""
    inferred_type = F.col("kinds")
    value = F.col("value")
    is_double = inferred_type.isin(DOUBLE, DECIMAL_COMMA)
    cells = _explode_columns(typed_files, "kinds", "cells").select(
        "download_id", "column_no", "kinds", F.posexplode("cells").alias("row", "value")
    )
    return cells.select(
        "download_id",
        (F.col("row") + 1).cast("bigint").alias("row_no"),
        "column_no",
        F.when(inferred_type == BIGINT, value.try_cast("bigint")).alias("long_value"),
        F.when(is_double, csv_text.numeric_value(value)).alias("double_value"),
        F.when(inferred_type == STRING, value).alias("text_value"),
    )
