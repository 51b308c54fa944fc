"""Full warehouse build, followed by data quality checks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.text import quoted
from erario.plans.warehouse.marts import build_category_dimension
from erario.plans.warehouse.models import (
    AGENCIES,
    CATEGORIES,
    FACTS,
    TABLE_LAYOUTS,
    TABLE_SCHEMAS,
    VIEWS,
    Models,
    read_mart,
    store_mart,
)
from erario.plans.warehouse.quality import check_models
from erario.session import run_in_parallel
from erario.sources.registry import register_partitioned
from erario.sources.tables import write_table


def store_marts(
    spark: SparkSession,
    models: Models,
    warehouse_dir: str,
    update_facts: Callable[[], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the fact table and both dimensions, and return the stored tables.

    Categories are derived from the stored facts, which have far fewer rows than the budget lines.
    If given, ``update_facts`` is called to update the fact table instead of a full rebuild.
    """

    def store_facts_and_categories() -> dict[str, DataFrame]:
        facts = (
            update_facts()
            if update_facts
            else models.publish_table(FACTS, warehouse_dir)
        )
        categories = build_category_dimension(read_mart(spark, warehouse_dir, FACTS))
        return {
            FACTS: facts,
            CATEGORIES: store_mart(categories, warehouse_dir, CATEGORIES),
        }

    store_agencies = partial(models.publish_table, AGENCIES, warehouse_dir)
    stored = run_in_parallel(
        spark, {"others": store_facts_and_categories, AGENCIES: store_agencies}
    )
    return {**stored["others"], AGENCIES: stored[AGENCIES]}


def build_and_check(
    spark: SparkSession, models: Models, warehouse_dir: str
) -> DataFrame:
    """Overwrite the tables, publish the views, then run quality checks on the stored data.

    Returns the check results. Failed checks do not roll back the tables.
    """
    tables = store_marts(spark, models, warehouse_dir)
    for name in VIEWS:
        models.publish_view(name)
    return save_check_results(check_models(models, tables), warehouse_dir)


def register_marts(spark: SparkSession, warehouse_dir: str, database: str) -> None:
    """Register the stored marts as persistent catalog tables, creating the database if needed."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for name, schema in TABLE_SCHEMAS.items():
        partition_by = TABLE_LAYOUTS[name].get("partition_by", ())
        register_partitioned(
            spark, database, name, f"{warehouse_dir}/{name}", schema, partition_by
        )


def save_check_results(check_results: DataFrame, warehouse_dir: str) -> DataFrame:
    """Write the check results to the ``check_results`` table and return them unchanged."""
    write_table(check_results.coalesce(1), f"{warehouse_dir}/check_results")
    return check_results


def format_failed_checks(check_results: DataFrame) -> list[str]:
    """Return one message for each declared check that failed."""
    message = F.format_string(
        "%s(%s.%s): %d failures", "check_name", "model_name", "column_name", "failures"
    )
    failure_messages = check_results.filter(F.col("status") == "FAIL").select(message)
    return sorted(text for (text,) in failure_messages.collect())


def build_model_report(check_results: DataFrame) -> DataFrame:
    """Return each checked model's materialization, row count, and checks run and failed."""
    materialization = F.when(F.col("model_name").isin(*VIEWS), "view").otherwise(
        "table"
    )
    return check_results.groupBy(
        "model_name", materialization.alias("materialization")
    ).agg(
        F.max("rows_checked").alias("row_count"),
        F.count("*").alias("checks_run"),
        F.count_if(F.col("status") == "FAIL").alias("checks_failed"),
    )
