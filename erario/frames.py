"""Helpers for creating, combining, caching and evaluating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.functions.text import quoted


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few driver-side rows. Reading it needs no Python worker."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but append the columns at the end and evaluate them once per row.

    Spark inlines a column's expression into every filter that references it, but does not do so
    for generator output.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    computed_struct = F.struct(
        *[column.alias(name) for name, column in columns.items()]
    )
    return df.select(*passthrough_cols, F.inline(F.array(computed_struct)))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    if frame.is_cached:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def force_evaluation(frame: DataFrame) -> None:
    """Evaluate every row of ``frame`` for its side effects by writing to the ``noop`` sink."""
    frame.write.format("noop").mode("append").save()
