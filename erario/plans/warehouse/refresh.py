"""Incremental refresh of an existing warehouse from a late-arriving credit file.

A series' facts for a year depend on its lines in that year, its last line before that year, and its
agency's canonical name. A year is stale if late-arriving lines affect any of these inputs.
Only lines from stale years are shuffled, and only those year partitions are overwritten.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.frames import union_all
from erario.operators.joins import join_lookup, broadcast_if_small
from erario.operators.lag import DerivedRows
from erario.operators.ranking import top_k_per_group
from erario.plans.warehouse import marts, unified
from erario.plans.warehouse.build import store_marts
from erario.plans.warehouse.models import FACTS, TABLE_LAYOUTS, Models, read_mart
from erario.plans.warehouse.staging import CreditLayout
from erario.plans.warehouse.unified import LINE_COLUMNS, SERIES_KEY, SERIES_ORDER
from erario.session import checkpoint_to_shared_dir
from erario.sources.tables import is_complete, logged_swap, write_table


@dataclass(frozen=True)
class _StaleYears:
    """Stale years, with upper bounds on total lines (all years) and series size (stale years)."""

    years: Sequence[int]
    all_lines: int
    largest_series: int


def apply_late_credits(
    spark: SparkSession, models: Models, late: CreditLayout, warehouse_dir: str
) -> DataFrame:
    """Incrementally update the stored marts to match a full rebuild from ``models``.

    ``models`` covers all raw rows, and ``late`` is the layout whose table was added or appended to
    since the marts were written. Returns the stored fact table, with ``is_new`` flagging inserted
    rows. The update is idempotent. If an interrupted run left the fact table incomplete, it is
    rebuilt first.
    """
    update_facts = partial(_update_facts, spark, models, late, warehouse_dir)
    return store_marts(spark, models, warehouse_dir, update_facts)[FACTS]


def _update_facts(
    spark: SparkSession, models: Models, late: CreditLayout, warehouse_dir: str
) -> DataFrame:
    path = f"{warehouse_dir}/{FACTS}"
    if not is_complete(spark, path):
        models.publish_table(FACTS, warehouse_dir)
    stored_df = read_mart(spark, warehouse_dir, FACTS)

    late_lines_df = models.lines.filter(F.col("data_source") == late.data_source)
    names = broadcast_if_small(_resolve_canonical_names(models, late_lines_df))
    renamed_df = models.stg_pdf_extractions.join(
        names.filter("late"), "inciso", "left_semi"
    )
    stale = _find_stale_years(stored_df, changed=[late_lines_df, renamed_df])

    is_stale = F.col("fiscal_year").isin(stale.years)
    existing_keys_df = stored_df.filter(is_stale).select(
        *marts.FACT_GRAIN, F.lit(False).alias("is_new")
    )
    existing_keys_df = checkpoint_to_shared_dir(existing_keys_df)
    if stale.years:
        recomputed_df = _recompute_stale_facts(stale, models, names)
        with logged_swap(spark, path):
            write_table(
                recomputed_df, path, **TABLE_LAYOUTS[FACTS], keep_other_partitions=True
            )

    facts_df = read_mart(spark, warehouse_dir, FACTS)
    facts_df.createOrReplaceTempView(FACTS)
    flagged_df = join_lookup(facts_df, existing_keys_df, *marts.FACT_GRAIN)
    return flagged_df.withColumn("is_new", F.coalesce("is_new", is_stale))


def _resolve_canonical_names(models: Models, late_lines_df: DataFrame) -> DataFrame:
    """Build the name lookup for PDF records, reusing the counts behind the agency dimension.

    A name is flagged ``late`` if its credit line count is zero after subtracting the late lines.
    """
    counts_df = models.spellings.filter("NOT from_pdf").drop("from_pdf")
    decrements_df = late_lines_df.select(
        "inciso", "denominacion_inciso", F.lit(-1).alias("count")
    )
    candidates_df = (
        counts_df.unionByName(decrements_df)
        .groupBy(
            F.col("inciso").alias("org_id"),
            F.col("denominacion_inciso").alias("org_nombre"),
        )
        .agg((F.sum("count") == 0).alias("late"))
    )
    return unified.build_extraction_name_lookup(
        candidates_df, models.rules, F.col("late")
    )


def _find_stale_years(
    stored_df: DataFrame, changed: Sequence[DataFrame]
) -> _StaleYears:
    """Find the years in which a series has ``changed`` lines, plus that series' next year.

    Every line is counted in a stored fact or appears in ``changed``, so the sums are upper bounds.
    """

    def with_change_flag(
        df: DataFrame, is_changed: bool, line_count: Column
    ) -> DataFrame:
        return df.select(
            *SERIES_KEY,
            "fiscal_year",
            F.lit(is_changed).alias("changed"),
            line_count.alias("lines"),
        )

    existing_df = with_change_flag(stored_df, False, F.col("record_count"))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("fiscal_year")
    year_stats = (
        union_all(
            [existing_df, *[with_change_flag(df, True, F.lit(1)) for df in changed]]
        )
        .groupBy(*SERIES_KEY, "fiscal_year")
        .agg(F.bool_or("changed").alias("changed"), F.sum("lines").alias("lines"))
        .withColumn("follows_change", F.lag("changed").over(series_window))
        .groupBy("fiscal_year")
        .agg(
            F.bool_or(F.expr("changed OR follows_change")).alias("is_stale"),
            F.sum("lines").alias("lines"),
            F.max("lines").alias("largest_series"),
        )
        .collect()
    )
    stale_stats = [row for row in year_stats if row.is_stale]
    return _StaleYears(
        years=sorted(row.fiscal_year for row in stale_stats),
        all_lines=sum(row.lines for row in year_stats),
        largest_series=sum(row.largest_series for row in stale_stats),
    )


def _recompute_stale_facts(
    stale: _StaleYears, models: Models, names: DataFrame
) -> DataFrame:
    """Recompute stale years from their lines, plus one lookback line per series and year range."""
    years = stale.years
    is_stale = F.col("fiscal_year").isin(years)

    def build_stale_lines(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
        return Models(raw_tables, models.rules).lines.filter(is_stale)

    next_stale_year = F.coalesce(
        *[F.when(F.col("fiscal_year") < year, year) for year in sorted(years)]
    )
    unchanged_df = models.lines.filter(~is_stale & (F.col("fiscal_year") < max(years)))
    lookback_df = top_k_per_group(
        unchanged_df.withColumn("leads_to", next_stale_year),
        keys=[*SERIES_KEY, "leads_to"],
        order=[F.desc(column) for column in SERIES_ORDER],
        k=1,
    )
    lines_df = models.lines.filter(is_stale).unionByName(
        lookback_df.select(*LINE_COLUMNS)
    )
    sample_from = DerivedRows(
        models.raw, build_stale_lines, stale.all_lines, stale.largest_series
    )
    enriched_df = unified.enrich(lines_df, names, sample_from)
    return marts.build_execution_facts(enriched_df.filter(is_stale))
