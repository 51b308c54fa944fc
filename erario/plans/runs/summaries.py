"""Run summaries aggregated from the reports of individual pipeline steps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.frames import create_local_df, union_all
from erario.plans.ingest.inventory import filter_files_by_prefix
from erario.plans.warehouse.build import build_model_report


def summarize_load(
    reports: Mapping[str, DataFrame], lake_objects: DataFrame
) -> DataFrame:
    """Return the ingest status counts, rows landed and post-load file count per lake prefix."""
    is_ok = F.col("status") == "ok"

    def select_outcomes(prefix: str, report: DataFrame) -> DataFrame:
        row_count = (
            F.col("row_count")
            if "row_count" in report.columns
            else F.lit(0).cast("bigint")
        )
        object_path = F.col("output_key").alias("object_path")
        return report.select(
            F.lit(prefix).alias("prefix"),
            object_path,
            "status",
            row_count.alias("rows"),
        )

    outcomes = union_all(
        select_outcomes(prefix, report) for prefix, report in reports.items()
    )
    status_counts = outcomes.groupBy("prefix").agg(
        F.count("*").alias("attempted"),
        F.count_if(is_ok).alias("landed"),
        F.count_if(F.col("status") == "cached").alias("cached"),
        F.count_if(~F.col("status").isin("ok", "cached")).alias("skipped"),
        F.sum(F.when(is_ok, F.col("rows"))).alias("rows_landed"),
    )
    file_counts = (
        filter_files_by_prefix(lake_objects, list(reports))
        .select("prefix", "object_path")
        .unionByName(outcomes.filter(is_ok).select("prefix", "object_path"))
        .groupBy("prefix")
        .agg(F.count_distinct("object_path").alias("files_after"))
    )
    prefixes = create_local_df(
        lake_objects.sparkSession, [(p,) for p in reports], "prefix string"
    )
    return (
        prefixes.join(status_counts, "prefix", "left")
        .join(file_counts, "prefix", "left")
        .fillna(0)
    )


def summarize_refresh(
    ingest_reports: Mapping[str, DataFrame], check_results: DataFrame
) -> DataFrame:
    """Count files by status for each ingest job, rows for each built model, and checks by status."""

    def count_by_status(task: str, report: DataFrame) -> DataFrame:
        keys = [F.lit(task).alias("task"), F.col("status").alias("item")]
        return report.groupBy(*keys).agg(F.count("*").alias("item_count"))

    model_counts = build_model_report(check_results).select(
        F.lit("build").alias("task"),
        F.col("model_name").alias("item"),
        F.col("row_count").alias("item_count"),
    )
    ingest_counts = [
        count_by_status(task, report) for task, report in ingest_reports.items()
    ]
    return union_all(
        [*ingest_counts, model_counts, count_by_status("test", check_results)]
    )
