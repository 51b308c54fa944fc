"""Read and overwrite Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from erario.frames import to_struct_type, cached
from erario.functions.text import quoted
from erario.sources import paths


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a possibly empty table, with partition columns in their declared types and positions."""
    struct_type = to_struct_type(schema)
    return (
        spark.read.schema(struct_type)
        .parquet(path)
        .selectExpr(*map(quoted, struct_type.names))
    )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back.

    Rows are range-partitioned by the partition and cluster columns together. Large partitions are
    therefore written by multiple tasks, and each file covers a narrow range of the cluster columns,
    which enables data skipping on file statistics. With ``keep_other_partitions``, only the
    partitions present in ``rows`` are overwritten (dynamic partition overwrite).
    """
    sort_cols = [*partition_by, *cluster_by]
    # Range partitioning samples the data in a separate pass, so cache it to avoid recomputation.
    with cached(rows) if sort_cols else nullcontext(rows) as df:
        if sort_cols:
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        (
            df.write.mode("overwrite")
            .option(
                "partitionOverwriteMode",
                "dynamic" if keep_other_partitions else "static",
            )
            .partitionBy(*partition_by)
            .parquet(path)
        )
    return read_table(rows.sparkSession, path, rows.schema)


@contextmanager
def logged_swap(spark: SparkSession, path: str) -> Iterator[None]:
    """Mark a table as incomplete until the enclosed partition overwrite succeeds.

    The markers are in a hidden directory inside the table, so a full overwrite removes them.
    """
    swap_dir = f"{path}/_swaps/{uuid.uuid4().hex}"
    paths.touch(spark, f"{swap_dir}/_STARTED")
    yield
    paths.touch(spark, f"{swap_dir}/_SUCCESS")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a table's full write and all later partition overwrites were committed."""
    swap_glob = f"{path}/_swaps/*"
    uncommitted = set(paths.glob_paths(spark, swap_glob)) - set(
        paths.list_committed_dirs(spark, swap_glob)
    )
    return bool(paths.list_committed_dirs(spark, path)) and not uncommitted
