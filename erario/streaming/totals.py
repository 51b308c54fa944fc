"""Streaming aggregations for the running totals that are upserted into tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.frames import union_all
from erario.functions.fetches import (
    HTTP_FORBIDDEN,
    content_size,
    run_week_start,
    is_successful,
)
from erario.plans.reports.spending import aggregate_execution_rate


def aggregate_credit_totals(credits: DataFrame) -> DataFrame:
    """Aggregate record count, credit, execution and execution rate by fiscal year and agency."""
    totals = credits.groupBy("fiscal_year", F.col("org_id").alias("inciso")).agg(
        F.count("*").alias("record_count"),
        F.sum("monto_vigente").alias("credito"),
        F.sum(F.coalesce("monto_ejecutado", F.lit(0.0))).alias("ejecucion"),
    )
    return totals.select("*", aggregate_execution_rate())


def count_weekly_outcomes(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count download attempts by outcome for each weekly run and ``kind`` of fetch log."""
    attempts = union_all(
        log.withColumn("kind", F.lit(kind)) for kind, log in logs.items()
    )
    return attempts.groupBy(run_week_start().alias("week_start"), "kind").agg(
        F.count("*").alias("attempt_count"),
        F.count_if(is_successful()).alias("ok_count"),
        F.count_if(~is_successful()).alias("skipped_count"),
        F.count_if(F.col("http_status") == HTTP_FORBIDDEN).alias("blocked_count"),
        F.sum(F.when(is_successful(), content_size()).otherwise(0)).alias("ok_bytes"),
    )
