"""Declarative data quality checks and their evaluation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from erario.frames import create_local_df, union_all
from erario.session import run_in_parallel

RESULT_SCHEMA = (
    "model_name string, column_name string, check_name string, failures bigint, status string, "
    "rows_checked bigint"
)


@dataclass(frozen=True)
class NotNull:
    """Counts one failure per row in which the column is null."""

    name: ClassVar[str] = "not_null"
    model: str
    column: str


@dataclass(frozen=True)
class Unique:
    """Counts one failure per distinct non-null value that has duplicates."""

    name: ClassVar[str] = "unique"
    model: str
    column: str


@dataclass(frozen=True)
class Relationship:
    """Counts one failure per row whose non-null foreign key is missing from the parent model."""

    name: ClassVar[str] = "relationships"
    model: str
    column: str
    parent_model: str
    parent_column: str


Check = NotNull | Unique | Relationship


def run_checks(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check],
    traced_df: DataFrame | None = None,
) -> DataFrame:
    """Run the checks, in parallel across models. A failed check does not stop the others.

    Returns one ``RESULT_SCHEMA`` row per check, with status ``PASS`` or ``FAIL``. Models derived
    from each other row by row can share one scan for their not-null checks: ``traced_df`` has a
    struct column named after each model, which is null for rows not in that model. Columns missing
    from the struct are checked on the model itself.
    """
    if unknown_models := {check.model for check in checks} - models.keys():
        raise KeyError(
            f"Checks name models that were not given: {sorted(unknown_models)}"
        )
    traced_cols = (
        {}
        if traced_df is None
        else {field.name: field.dataType.names for field in traced_df.schema}
    )
    traced_checks = [
        c
        for c in checks
        if isinstance(c, NotNull) and c.column in traced_cols.get(c.model, ())
    ]
    model_checks = [check for check in checks if check not in traced_checks]

    def evaluate_model(name: str) -> list[Row]:
        return _run_model_checks(
            models, [check for check in model_checks if check.model == name]
        ).collect()

    tasks = {
        check.model: partial(evaluate_model, check.model) for check in model_checks
    }
    if traced_checks:
        tasks[" and ".join(["traced", *traced_cols])] = _run_traced_checks(
            traced_df, traced_checks
        ).collect
    spark = models[checks[0].model].sparkSession
    return create_local_df(
        spark, chain(*run_in_parallel(spark, tasks).values()), RESULT_SCHEMA
    )


def _run_traced_checks(traced_df: DataFrame, checks: Sequence[NotNull]) -> DataFrame:
    row_counts = {check: F.count(check.model) for check in checks}
    null_counts = {
        check: row_counts[check] - F.count(F.col(check.model)[check.column])
        for check in checks
    }
    return _aggregate_check_results(traced_df, null_counts, row_counts)


def _run_model_checks(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Run one model's checks, with one scan per column that needs value counts.

    Columns with only not-null checks reuse the scan of a non-unique column. If there is none, they
    share a separate scan to avoid widening the shuffle on a unique key.
    """
    group_cols = dict.fromkeys(
        check.column for check in checks if not isinstance(check, NotNull)
    )
    unique_cols = {check.column for check in checks if isinstance(check, Unique)}
    non_unique_col = next(
        (name for name in group_cols if name not in unique_cols), None
    )
    null_counts = {
        c: F.count_if(F.isnull(c.column)) for c in checks if c.column not in group_cols
    }
    results = []
    for name in group_cols:
        column_checks = [check for check in checks if check.column == name]
        results.append(
            _run_column_checks(
                models, column_checks, null_counts if name == non_unique_col else {}
            )
        )
    if null_counts and non_unique_col is None:
        row_counts = dict.fromkeys(null_counts, F.count("*"))
        results.append(
            _aggregate_check_results(models[checks[0].model], null_counts, row_counts)
        )
    return union_all(results)


def _run_column_checks(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check],
    null_counts: Mapping[Check, Column],
) -> DataFrame:
    """Run one column's checks, computing ``null_counts`` for other columns in the same scan.

    Values are pre-aggregated, so each task shuffles only one row for a hot key.
    """
    value = F.col("value")
    occurrences = F.col("count")
    aliases = {check: f"nulls_{i}" for i, check in enumerate(null_counts)}
    counts_df = (
        models[checks[0].model]
        .groupBy(F.col(checks[0].column).alias("value"))
        .agg(
            F.count("*").alias("count"),
            *[null_counts[c].alias(name) for c, name in aliases.items()],
        )
    )
    failures = {check: F.sum(name) for check, name in aliases.items()}
    for i, check in enumerate(checks):
        if isinstance(check, NotNull):
            failures[check] = F.sum(F.when(value.isNull(), occurrences))
        elif isinstance(check, Unique):
            failures[check] = F.count_if(value.isNotNull() & (occurrences > 1))
        else:
            parent_key = f"parent_{i}"
            parent_df = models[check.parent_model].select(
                F.col(check.parent_column).alias(parent_key)
            )
            counts_df = counts_df.join(
                parent_df.distinct(), value == F.col(parent_key), "left"
            )
            failures[check] = F.sum(
                F.when(value.isNotNull() & F.isnull(parent_key), occurrences)
            )
    return _aggregate_check_results(
        counts_df, failures, dict.fromkeys(failures, F.sum(occurrences))
    )


def _aggregate_check_results(
    df: DataFrame, failures: Mapping[Check, Column], row_counts: Mapping[Check, Column]
) -> DataFrame:
    """Evaluate several checks in a single aggregation and return one row per check."""
    result_structs = [
        F.struct(
            F.lit(check.model).alias("model_name"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.coalesce(failure_count, F.lit(0)).alias("failures"),
            F.when(failure_count > 0, "FAIL").otherwise("PASS").alias("status"),
            F.coalesce(row_counts[check], F.lit(0)).alias("rows_checked"),
        )
        for check, failure_count in failures.items()
    ]
    return df.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )
