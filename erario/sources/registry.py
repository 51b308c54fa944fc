"""Register Parquet files as external tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from erario.functions.text import quoted
from erario.session import run_in_parallel
from erario.sources import paths

DESCRIPTIONS = {
    "raw_budget_credits_int": "Budget lines of 2011 to 2019, with integer amounts",
    "raw_budget_credits_str": "Budget lines of 2020 and of the summary file, with amounts as text",
    "raw_budget_credits_2021": "Budget lines of 2021, in a layout of their own",
    "raw_pdf_extractions": "Records read from PDF reports, not yet validated",
    "raw_presupuesto": "Amounts planned in the five-year budgets",
    "raw_historico": "Credit and spending of past years, per executing unit",
    "raw_organismos": "The published list of agencies",
    "raw_historico_catalogo": "Credit and spending of past years per unit, from the catalogue",
    "fct_budget_execution": "Credit and execution by year, agency, agency name and category",
    "dim_incisos": "One name for each agency",
    "dim_categories": "The spending categories, numbered in name order",
}
# Legacy table names from earlier lake layouts.
RETIRED_TABLES = ("raw_ckan", "raw_transparency", "raw_budget_credits")


def _drop_external_table(spark: SparkSession, table: str) -> None:
    """Drop an external table if it exists. Raise for a managed one, whose data would be deleted."""
    if not spark.catalog.tableExists(table):
        return
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} is not an external table, so it is not dropped.")
    spark.sql("DROP TABLE IDENTIFIER(:table)", args={"table": table})


def register_tables(
    spark: SparkSession,
    locations: Mapping[str, str],
    database: str | None = None,
    retired: Iterable[str] = RETIRED_TABLES,
) -> dict[str, DataFrame]:
    """Drop and recreate an external table for each location, and drop the ``retired`` tables.

    A location is a file, a directory or a glob such as ``credito_{2020,resumen}*.parquet``; the
    schema is inferred from its files. No data is copied, modified or deleted. ``database`` must
    exist and defaults to the session's current database.
    """
    quoted_db = quoted(database or spark.catalog.currentDatabase())
    for name in retired:
        _drop_external_table(spark, f"{quoted_db}.{name}")

    def register_table(name: str) -> DataFrame:
        _drop_external_table(spark, f"{quoted_db}.{name}")
        return spark.catalog.createTable(
            f"{quoted_db}.{name}",
            path=paths.qualify_path(spark, locations[name]),
            source="parquet",
            description=DESCRIPTIONS.get(name),
        )

    return run_in_parallel(
        spark, {name: partial(register_table, name) for name in locations}
    )


def register_partitioned(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    schema: str,
    partition_by: Sequence[str],
) -> None:
    """Drop and recreate an external table with an explicit schema, then recover its partitions."""
    table = f"{quoted(database)}.{quoted(name)}"
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    _drop_external_table(spark, table)
    spark.sql(
        f"CREATE TABLE {table} ({schema}) USING parquet {partition_clause} LOCATION :path COMMENT :on",
        args={
            "path": paths.qualify_path(spark, path),
            "on": DESCRIPTIONS.get(name, ""),
        },
    )
    if partition_by:
        spark.catalog.recoverPartitions(table)
