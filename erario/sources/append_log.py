"""An append-only table stored as a directory of Parquet commits, each visible once complete."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from erario.frames import to_struct_type, create_local_df
from erario.sources import paths


@dataclass(frozen=True)
class AppendLog:
    """A table whose appends are atomic, can run concurrently and never rewrite existing data."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame) -> None:
        """Append the rows atomically."""
        writer = df.select(to_struct_type(self.schema).names).write.partitionBy(
            *self.partition_by
        )
        writer.parquet(f"{self.path}/commit=c{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """Return the rows of all committed appends."""
        commit_dirs = paths.list_committed_dirs(self.spark, f"{self.path}/commit=*")
        if not commit_dirs:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*commit_dirs).select(to_struct_type(self.schema).names)
