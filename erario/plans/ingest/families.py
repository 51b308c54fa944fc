"""Read a dataset family, the multiple releases of one logical dataset, as a single table.

A family is identified by its dataset name prefixes, such as ``credito_2020``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.csv_text import field_value
from erario.plans.ingest.downloads import resolve_downloads, with_content
from erario.plans.warehouse.staging import raw_column_name
from erario.session import checkpoint_to_shared_dir

PROVENANCE_COLUMNS = ("dataset_name", "row_no")
OTHER_FIELDS = "other_fields"
HEADER = "_file_header"
RECORD = "_whole_record"
PLACES = "_column_places"
# Source columns cannot use these names in a family's table.
RESERVED_NAMES = (*PROVENANCE_COLUMNS, OTHER_FIELDS, HEADER, RECORD, PLACES)


def is_family_member(prefixes: Iterable[str]) -> Column:
    """Return whether a row's ``dataset_name`` starts with any of the prefixes."""
    return reduce(
        or_, [F.col("dataset_name").startswith(prefix) for prefix in prefixes]
    )


def fetch_family_downloads(
    requested: DataFrame, downloads: DataFrame, prefixes: Iterable[str]
) -> DataFrame:
    """Checkpoint the latest downloads of several families to avoid rescanning the log for each."""
    members = requested.filter(is_family_member(prefixes)).select("dataset_name", "url")
    resolved = resolve_downloads(members, downloads)
    return checkpoint_to_shared_dir(with_content(resolved, downloads, "dataset_name"))


def normalized_header_names() -> Column:
    """Return a parsed file's normalized header names, used to match columns across files."""
    return F.transform("header", raw_column_name)


def align_records(
    files: DataFrame,
    columns: Sequence[str],
    provenance_columns: Sequence[str] = ("dataset_name",),
) -> DataFrame:
    """Explode parsed files into rows of ``provenance_columns``, ``row_no`` and string ``columns``.

    Columns are resolved by name against each file's header; missing ones are null. ``RECORD`` holds
    all fields, ``HEADER`` their names and ``PLACES`` the source position of each requested column.
    """
    positions = [
        F.array_position("names", column).cast("int") - 1 for column in columns
    ]
    positions = F.array(*positions).cast("array<int>").alias(PLACES)
    records = (
        files.withColumn("names", normalized_header_names())
        .select(
            *provenance_columns, F.col("header").alias(HEADER), positions, "records"
        )
        .select(
            *provenance_columns,
            HEADER,
            PLACES,
            F.posexplode_outer("records").alias("row", RECORD),
        )
        .filter(F.isnotnull(RECORD))
    )
    aligned_columns = [
        field_value(F.col(RECORD), F.col(PLACES)[i]).alias(column)
        for i, column in enumerate(columns)
    ]
    row_no = (F.col("row") + 1).cast("bigint").alias("row_no")
    return records.select(
        *provenance_columns, row_no, *aligned_columns, HEADER, RECORD, PLACES
    )


def unmapped_fields(mapped_positions: Column) -> Column:
    """Return an aligned record's non-empty fields that are not at ``mapped_positions``.

    Each field is a struct of its 1-based ``column_no`` and its ``text``.
    """

    def keep_if_unmapped(text: Column, position: Column) -> Column:
        is_unmapped = (text != "") & (F.array_position(mapped_positions, position) == 0)
        return F.when(
            is_unmapped, F.struct((position + 1).alias("column_no"), text.alias("text"))
        )

    return F.array_compact(F.transform(RECORD, keep_if_unmapped))


def align_records_with_extras(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`align_records` and preserve unmapped fields in an ``other_fields`` map.

    Map keys combine the column number and header, such as ``4:ejercicio``, which keeps them unique
    even for blank or duplicate headers.
    """

    def to_map_entry(field: Column) -> Column:
        column_no = field["column_no"]
        return F.struct(
            F.concat_ws(":", column_no, F.element_at(HEADER, column_no)), field["text"]
        )

    other_fields = F.map_from_entries(
        F.transform(unmapped_fields(F.col(PLACES)), to_map_entry)
    )
    records = align_records(files, columns).withColumn(OTHER_FIELDS, other_fields)
    return records.drop(HEADER, RECORD, PLACES)
