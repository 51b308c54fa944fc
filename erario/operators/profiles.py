"""Data profiling for tables of any schema: columns, missing values, statistics and sample rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from erario.frames import create_local_df, union_all
from erario.functions.text import is_blank, quoted
from erario.operators.joins import join_lookup
from erario.operators.quantiles import QUARTILES, Distribution

# Rows to read from a table's first file before falling back to a full scan.
HEAD_ROWS = 100


def _aggregate_per_column(
    tables: Mapping[str, DataFrame],
    build_metrics: Callable[[int, StructField], list[Column]],
) -> DataFrame:
    """Return one row of metrics for each column of each table, scanning each table once."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_metrics = [
            F.struct(*build_metrics(i, field))
            for i, field in enumerate(df.schema, start=1)
        ]
        metrics_df = df.agg(F.array(*column_metrics).alias("columns"))
        return metrics_df.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return union_all(profile_table(name, df) for name, df in tables.items())


def describe_schemas(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's ordinal position, name and data type, with its table's row count."""

    def build_metrics(position: int, field: StructField) -> list[Column]:
        return [
            F.lit(position).cast("bigint").alias("column_no"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
        ]

    return _aggregate_per_column(tables, build_metrics)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls and blank (whitespace-only) strings in each column."""

    def build_metrics(_: int, field: StructField) -> list[Column]:
        blank_condition = (
            is_blank(field.name)
            if isinstance(field.dataType, StringType)
            else F.lit(False)
        )
        return [
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(quoted(field.name))).alias("null_count"),
            F.count_if(blank_condition).alias("blank_count"),
        ]

    return _aggregate_per_column(tables, build_metrics)


def catalog_profile(
    spark: SparkSession, database: str, table_names: Sequence[str]
) -> DataFrame:
    """Return the data type, partition flag, row count and null count of catalog table columns."""

    def profile_table(name: str) -> DataFrame:
        qualified_name = f"{quoted(database)}.{quoted(name)}"
        partition_flags = {
            column.name: column.isPartition
            for column in spark.catalog.listColumns(qualified_name)
        }

        def build_metrics(_: int, field: StructField) -> list[Column]:
            return [
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(partition_flags[field.name]).alias("is_partition"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(quoted(field.name))).alias("null_count"),
            ]

        return _aggregate_per_column({name: spark.table(qualified_name)}, build_metrics)

    return union_all(map(profile_table, table_names))


def numeric_profile(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max and exact quartiles for each numeric column."""
    numeric_cols = [
        F.col(quoted(field.name)).cast("double").alias(field.name)
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in keys
    ]
    group_cols = [*keys, "column_name"]
    unpivoted_df = df.select(*keys, *numeric_cols).unpivot(
        list(keys), None, "column_name", "value"
    )
    distribution = Distribution(unpivoted_df, group_cols, "value")
    return join_lookup(
        distribution.moments(), distribution.values_at(QUARTILES), *group_cols
    ).select(
        *group_cols,
        "value_count",
        "null_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _first_distinct_rows(df: DataFrame, k: int) -> list[tuple]:
    """Return the first ``k`` distinct rows of a Parquet scan as strings, in file and row order."""
    string_cols = [F.col(quoted(name)).cast("string") for name in df.columns]
    first_file = sorted(df.inputFiles())[:1]
    first_file_df = df.filter(
        F.col("_metadata.file_name").isin([*map(basename, first_file)])
    )
    distinct_rows = list(
        dict.fromkeys(first_file_df.select(string_cols).take(HEAD_ROWS))
    )
    if len(distinct_rows) >= k:
        return distinct_rows[:k]
    position = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    with_position_df = df.select(F.struct(string_cols).alias("row"), position)
    deduplicated_df = with_position_df.groupBy("row").agg(F.min("place").alias("place"))
    return [record["row"] for record in deduplicated_df.orderBy("place").take(k)]


def sample_rows(tables: Mapping[str, DataFrame], k: int) -> DataFrame:
    """Return the first ``k`` distinct rows of each Parquet table, with one output row per cell.

    Only the start of a table's first file is read, unless it has fewer than ``k`` distinct rows.
    """
    cells = [
        (name, row_no, column, text)
        for name, df in tables.items()
        for row_no, row in enumerate(_first_distinct_rows(df, k), start=1)
        for column, text in zip(df.columns, row)
    ]
    spark = next(iter(tables.values())).sparkSession
    schema = "table_name string, row_no bigint, column_name string, cell_text string"
    return create_local_df(spark, cells, schema)
