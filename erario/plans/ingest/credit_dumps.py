"""Load the yearly credit CSV dumps into source tables for the staging layer."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from erario.frames import union_all
from erario.functions.numbers import as_integer
from erario.plans.ingest import csv_files, families
from erario.plans.warehouse.staging import (
    CREDIT_CODES,
    CREDIT_LAYOUTS,
    CreditLayout,
    stage_layout,
)
from erario.session import run_in_parallel
from erario.sources.lake import source_table_path
from erario.sources.tables import write_table


def extract_layout_rows(files: DataFrame, layout: CreditLayout) -> DataFrame:
    """Align the records of parsed files to a layout's raw columns.

    Codes are cast to integers. Amounts remain strings because any file may use a decimal comma.
    """
    rows = families.align_records_with_extras(
        files, list(dict.fromkeys(layout.columns.values()))
    )
    code_columns = [layout.columns[code] for code in CREDIT_CODES]
    return rows.withColumns({name: as_integer(name) for name in code_columns})


def land_tables(
    dumps: DataFrame, downloads: DataFrame, lake_dir: str
) -> dict[str, DataFrame]:
    """Write the valid credit dumps to one table per layout and return the tables by name."""
    prefixes = [prefix for layout in CREDIT_LAYOUTS for prefix in layout.datasets]
    credit_downloads = families.fetch_family_downloads(dumps, downloads, prefixes)

    def write_layout_table(layout: CreditLayout) -> DataFrame:
        files = csv_files.parse(
            credit_downloads.filter(families.is_family_member(layout.datasets))
        )
        return write_table(
            extract_layout_rows(files, layout),
            source_table_path(lake_dir, layout.table),
        )

    write_tasks = {
        layout.table: partial(write_layout_table, layout) for layout in CREDIT_LAYOUTS
    }
    return run_in_parallel(dumps.sparkSession, write_tasks)


def stage_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stage and union the landed tables, keeping each row's source dataset and row number."""
    return union_all(
        stage_layout(tables[layout.table], layout, carry=families.PROVENANCE_COLUMNS)
        for layout in CREDIT_LAYOUTS
    )
