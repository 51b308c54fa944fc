"""Top-k, latest-per-key and global row numbering without a single-partition sort of the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.json_text import array_literal
from erario.session import checkpoint_to_shared_dir

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
IDS_PER_PARTITION = 2**33


def top_k(rows: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading ``rank_no``. Each task emits at most ``k`` rows."""
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return rows.orderBy(*order).limit(k).select(rank.alias("rank_no"), "*")


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked in ``rank_no``.

    Spark also applies the limit before the shuffle, so large groups do not cause skew.
    """
    return (
        rows.withColumn(
            "rank_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(F.col("rank_no") <= k)
        .withColumn("rank_no", F.col("rank_no").cast("bigint"))
    )


def concat_top_k_labels(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    k: int,
    label: Column,
    name: str,
) -> DataFrame:
    """Concatenate the labels of each key's top ``k`` rows into comma-separated column ``name``."""
    ranked_labels = F.sort_array(
        F.collect_list(F.struct("rank_no", label.alias("label")))
    )
    top_k_df = top_k_per_group(rows, [key], order, k)
    return top_k_df.groupBy(key).agg(
        F.array_join(ranked_labels["label"], ", ").alias(name)
    )


def last_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return each key's last row by ``order``. Partial aggregation reduces hot keys map-side."""
    return _select_one_per_key(rows, key, order, F.max_by)


def first_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return each key's first row by ``order``; see :func:`last_per_key`."""
    return _select_one_per_key(rows, key, order, F.min_by)


def min_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Return each key's minimum row by the non-key columns, ignoring rows with a null in those.

    Spark sorts the whole input to take a minimum over strings, so rows are first deduplicated with
    a hash aggregate. The count is included in the minimum only to stop the optimizer from removing
    that step.
    """
    value_cols = [column for column in rows.columns if column != key]
    is_complete = reduce(and_, map(F.isnotnull, value_cols))
    min_row = F.min(F.when(is_complete, F.struct(*value_cols, "count"))).alias("_row")
    min_rows_df = rows.groupBy(*rows.columns).count().groupBy(key).agg(min_row)
    return min_rows_df.filter(F.isnotnull("_row")).select(key, "_row.*").drop("count")


def _select_one_per_key(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    row = F.struct(*[column for column in rows.columns if column != key])
    return (
        rows.groupBy(key)
        .agg(agg_fn(row, F.struct(*order)).alias("_row"))
        .select(key, "_row.*")
    )


def with_row_number(
    rows: DataFrame, order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by the unique sort key ``order``.

    Rows are range-partitioned, sorted and checkpointed so the partition boundaries cannot change.
    A row's number is its index within its partition plus the sizes of the preceding partitions.
    Only the partition sizes are collected to the driver.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    local_index = F.monotonically_increasing_id() % IDS_PER_PARTITION
    sorted_df = checkpoint_to_shared_dir(
        sorted_df.withColumns({"_range": F.spark_partition_id(), name: local_index})
    )
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    offset = array_literal(list(offsets), "bigint")[F.col("_range")]
    return sorted_df.withColumn(name, offset + F.col(name)).drop("_range")
