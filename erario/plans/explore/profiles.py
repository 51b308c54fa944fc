"""Profiles of datasets with heterogeneous schemas, all computed in one Spark job.

Each profile has two parts: a detail expression, which summarizes a file in the task that parses
it, and a report function, which formats that detail for the datasets left after deduplication.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.csv_text import DECIMAL_COMMA, STRING, numeric_value, stored_type
from erario.operators.quantiles import QUARTILES
from erario.plans.warehouse.staging import raw_column_name
from erario.session import checkpoint_to_shared_dir, run_in_parallel
from erario.sources.tables import write_table

PREVIEW_RECORDS = 5

# Column name substrings. Core keywords identify a budget file; extra keywords are only reported.
CORE_KEYWORDS = (
    "inciso",
    "presupuest",
    "credito",
    "ejecucion",
    "gasto",
    "monto",
    "anio",
    "año",
)
EXTRA_KEYWORDS = ("fiscal", "categoria", "programa")


@dataclass(frozen=True)
class Profile:
    """A per-file detail expression and the function that builds a report from its column."""

    detail: Callable[[], Column]
    report: Callable[[DataFrame, str], DataFrame]


def _column_structs() -> Column:
    """Return a typed file's columns as ``(column_no, column_name, kind, values)`` structs."""

    def to_column_struct(column: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).cast("bigint").alias("column_no"),
            column["header"].alias("column_name"),
            column["kinds"].alias("kind"),
            column["cells"].alias("values"),
        )

    return F.transform(F.arrays_zip("header", "kinds", "cells"), to_column_struct)


def _column_id_fields(column: Column) -> list[Column]:
    return [column[name].alias(name) for name in ("column_no", "column_name")]


def _null_counts() -> Column:
    def profile_column(column: Column) -> Column:
        null_count = F.size(F.filter(column["values"], lambda value: value.isNull()))
        return F.struct(
            *_column_id_fields(column),
            stored_type(column["kind"]).alias("column_type"),
            F.size(column["values"]).cast("bigint").alias("row_count"),
            null_count.cast("bigint").alias("null_count"),
        )

    return F.transform(_column_structs(), profile_column)


def _numeric_statistics() -> Column:
    """Compute exact statistics per numeric column, sorting its values without a shuffle."""

    def sum_by(numbers: Column, func: Callable[[Column], Column]) -> Column:
        return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + func(x))

    def parse_and_sort_values(column: Column) -> Column:
        non_null_values = F.filter(column["values"], lambda value: value.isNotNull())
        return F.struct(
            *_column_id_fields(column),
            F.size(column["values"]).alias("rows"),
            F.sort_array(F.transform(non_null_values, numeric_value)).alias("numbers"),
        )

    def add_mean(column: Column) -> Column:
        numbers = column["numbers"]
        return column.withField("mean", sum_by(numbers, lambda x: x) / F.size(numbers))

    def summarize_column(column: Column) -> Column:
        numbers, mean = column["numbers"], column["mean"]
        count = F.size(numbers)
        min_value = numbers[0]
        max_value = numbers[count - 1]
        sum_of_squares = sum_by(numbers, lambda x: F.pow(x - mean, 2))
        stddev = F.when(min_value == max_value, 0.0).otherwise(
            F.sqrt(sum_of_squares / (count - 1))
        )
        return F.struct(
            *_column_id_fields(column),
            count.cast("bigint").alias("value_count"),
            (column["rows"] - count).cast("bigint").alias("null_count"),
            mean.alias("mean"),
            F.when(count > 1, stddev).alias("std"),
            min_value.alias("min_value"),
            *[
                numbers[index_fn(count).cast("int")].alias(name)
                for name, index_fn in QUARTILES.items()
            ],
            max_value.alias("max_value"),
        )

    columns = F.filter(_column_structs(), lambda column: column["kind"] != STRING)
    for step in (parse_and_sort_values, add_mean, summarize_column):
        columns = F.transform(columns, step)
    return columns


def _preview_cells() -> Column:
    def preview_column(column: Column, column_index: Column) -> Column:
        def to_cell_struct(text: Column, row_index: Column) -> Column:
            return F.struct(
                (row_index + 1).cast("bigint").alias("row_no"),
                (column_index + 1).cast("bigint").alias("column_no"),
                column["header"].alias("column_name"),
                text.alias("cell_text"),
            )

        return F.transform(F.slice(column["cells"], 1, PREVIEW_RECORDS), to_cell_struct)

    return F.flatten(F.transform(F.arrays_zip("header", "cells"), preview_column))


def _explode_detail(datasets: DataFrame, detail: str) -> DataFrame:
    return datasets.select("dataset_name", F.inline(detail))


def _contains_any(keywords: Sequence[str]) -> Callable[[Column], Column]:
    return lambda field: F.lower(field).rlike("|".join(map(re.escape, keywords)))


def budget_columns(
    datasets: DataFrame,
    header: str,
    core_keywords: Sequence[str] = CORE_KEYWORDS,
    further_keywords: Sequence[str] = EXTRA_KEYWORDS,
) -> DataFrame:
    """List each dataset's ``header`` fields containing a keyword; core ones flag a budget file."""
    matched_columns = F.filter(
        header, _contains_any([*core_keywords, *further_keywords])
    )
    return datasets.select(
        "dataset_name",
        F.size(matched_columns).cast("bigint").alias("match_count"),
        F.array_join(matched_columns, ", ").alias("matched_columns"),
        F.exists(header, _contains_any(core_keywords)).alias("is_budget_file"),
    )


def summarize_file_schemas(
    footers: DataFrame, keywords: Sequence[str] = CORE_KEYWORDS
) -> DataFrame:
    """Return each lake file's shape, stored schema and columns that contain a budget keyword."""
    matched_columns = F.filter("header", _contains_any(keywords))
    return footers.select(
        "object_path",
        "row_count",
        F.array_size("header").cast("bigint").alias("column_count"),
        F.array_join("header", ", ").alias("column_names"),
        F.array_join("types", ", ").alias("column_types"),
        F.array_join(matched_columns, ", ").alias("budget_columns"),
        (F.array_size(matched_columns) > 0).alias("is_budget_file"),
        "error",
    )


PROFILES = {
    "dataset_column_profile": Profile(_null_counts, _explode_detail),
    "dataset_numeric_summary": Profile(_numeric_statistics, _explode_detail),
    "dataset_previews": Profile(_preview_cells, _explode_detail),
    "dataset_budget_columns": Profile(lambda: F.col("header"), budget_columns),
}


def details(*profile_names: str) -> dict[str, Column]:
    """Return the detail expressions for the given profiles, keyed by profile name."""
    return {name: PROFILES[name].detail() for name in profile_names}


def report(datasets: DataFrame, profile_name: str) -> DataFrame:
    """Build a profile's report from datasets that include its detail column."""
    return PROFILES[profile_name].report(datasets, profile_name)


def save_registry_and_profiles(
    profiled_datasets: DataFrame, lake_dir: str
) -> DataFrame:
    """Write the registry and all profiles, and return the registry. Needs every detail column."""
    profiled_datasets = checkpoint_to_shared_dir(profiled_datasets)
    tables = {name: report(profiled_datasets, name) for name in PROFILES}
    tables["dataset_registry"] = profiled_datasets.drop(*PROFILES)
    write_tasks = {
        name: partial(write_table, df, f"{lake_dir}/profiles/{name}")
        for name, df in tables.items()
    }
    return run_in_parallel(profiled_datasets.sparkSession, write_tasks)[
        "dataset_registry"
    ]


def compute_schema_drift(files: DataFrame) -> DataFrame:
    """Count the datasets that have each combination of column name and type.

    Each typed file needs ``datasets`` (how many datasets share it) and ``first_dataset`` (the first
    of their names). Files are pre-aggregated by schema, since most share theirs with many others.
    """
    schemas = checkpoint_to_shared_dir(
        files.groupBy(
            F.transform("header", raw_column_name).alias("names"), "kinds"
        ).agg(
            F.sum("datasets").alias("datasets"),
            F.min("first_dataset").alias("first_dataset"),
        )
    )
    total_datasets = schemas.agg(F.sum("datasets")).first()[0] or 0
    # first_dataset is unique per schema, so it serves as the schema's key.
    columns = schemas.select(
        "first_dataset",
        "datasets",
        F.inline(F.array_distinct(F.arrays_zip("names", "kinds"))).alias(
            "column_name", "kind"
        ),
    ).withColumn("column_type", stored_type(F.col("kind")))
    drift_by_column = (
        columns.groupBy("column_name", "first_dataset", "datasets")
        .agg(
            F.min("column_type").alias("least"), F.max("column_type").alias("greatest")
        )
        .groupBy("column_name")
        .agg(
            (total_datasets - F.sum("datasets")).alias("missing_count"),
            (F.min("least") != F.max("greatest")).alias("type_conflict"),
        )
    )
    is_decimal_comma = (F.col("kind") == DECIMAL_COMMA).alias("decimal_comma")
    return (
        columns.groupBy("column_name", "column_type", is_decimal_comma)
        .agg(
            F.sum("datasets").alias("dataset_count"),
            F.min("first_dataset").alias("first_dataset"),
        )
        .join(drift_by_column, "column_name")
    )
