"""An exact, skew-resistant ``lag`` that splits large groups across tasks.

A window sorts each group in a single task, and salting would separate adjacent rows. Large groups
are therefore range-partitioned into slices at sampled boundary rows. Each slice ends with its
boundary row, which is thus the predecessor of the next slice's first row. Slices can be processed
independently, and the data is shuffled only once. Sampling affects only the distribution of work,
never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.frames import union_all
from erario.operators.joins import join_lookup
from erario.session import get_shuffle_partitions

# Sorting this many rows in one task is faster than distributing them.
SMALL_GROUP_ROWS = 50_000
SAMPLED_ROWS_PER_TASK = 32
# Caps the rows collected and broadcast, regardless of input size.
MAX_SAMPLED_ROWS = 100_000
COPIES_PER_CHUNK = 100_000


@dataclass(frozen=True)
class DerivedRows:
    """Rows that ``derive`` computes from ``tables``, at most one per source row.

    Spark does not push sampling down to the scans. This class does, so only sampled rows are
    derived. Passing the ``total`` row count, or an upper bound on the size of the
    ``largest_group``, can skip the counting and sampling passes.
    """

    tables: Mapping[str, DataFrame]
    derive: Callable[[Mapping[str, DataFrame]], DataFrame]
    total: int | None = None
    largest_group: int | None = None

    def count(self) -> int:
        """Return an upper bound on the row count. Reads only the footers of Parquet tables."""
        if self.total is not None:
            return self.total
        return union_all(table.select() for table in self.tables.values()).count()

    def sample(self, fraction: float, seed: int) -> DataFrame:
        """Sample approximately ``fraction`` of the rows."""
        tables = self.tables.items()
        return self.derive(
            {name: df.sample(fraction=fraction, seed=seed) for name, df in tables}
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> DerivedRows:
        """Return a copy that applies ``func`` after ``derive``."""
        return replace(self, derive=lambda tables: func(self.derive(tables)))


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lag_cols: Mapping[str, str],
    sample_source: DerivedRows | None = None,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Add values from the previous row in each group; they are null for a group's first row.

    ``lag_cols`` maps new column names to columns of ``order``. Rows are sorted ascending with
    nulls first. The result has the columns of ``keys``, ``order`` and ``lag_cols``, so tied rows
    are identical and the result does not depend on how the groups are split.

    A group is split if its estimated size exceeds both ``small_group_rows`` and half the average
    shuffle partition. ``sample_source`` is a cheaper way to sample exactly the same rows as ``df``.
    """
    df = df.select(*keys, *order)
    strategies = _LagStrategies(keys, order, lag_cols)
    population = sample_source or df
    row_count = population.count()
    num_partitions = get_shuffle_partitions(df.sparkSession)
    skew_threshold = max(small_group_rows, row_count / num_partitions / 2)
    if (sample_source and sample_source.largest_group or row_count) <= skew_threshold:
        return strategies.in_whole_groups(df)

    fraction = (
        min(SAMPLED_ROWS_PER_TASK * num_partitions, MAX_SAMPLED_ROWS // 2, row_count)
        / row_count
    )
    sampled_df = population.sample(fraction=fraction, seed=0).select(*df.columns)
    hashes = {"_group": F.xxhash64(*keys), "_row": F.xxhash64(*df.columns)}
    sample = sampled_df.limit(MAX_SAMPLED_ROWS).withColumns(hashes).toArrow()

    sample_threshold = skew_threshold * fraction
    boundaries = _filter_hot_keys(sample, "_group", sample_threshold).select(df.columns)
    hot_rows = _filter_hot_keys(sample, "_row", max(sample_threshold, 2)).select(
        df.columns
    )
    if hot_rows:
        return strategies.around_copies(df, boundaries, hot_rows)
    return (
        strategies.in_slices(df, boundaries)
        if boundaries
        else strategies.in_whole_groups(df)
    )


def _filter_hot_keys(sample: pa.Table, column: str, threshold: float) -> pa.Table:
    """Return the sampled rows whose value in ``column`` occurs more than ``threshold`` times."""
    values, counts = sample[column].value_counts().flatten()
    return sample.filter(
        pc.is_in(sample[column], values.filter(pc.greater(counts, threshold)))
    )


@dataclass(frozen=True)
class _LagStrategies:
    """Three equivalent lag implementations, for increasing levels of data skew."""

    keys: Sequence[str]
    order: Sequence[str]
    previous: Mapping[str, str]

    def in_whole_groups(self, df: DataFrame) -> DataFrame:
        """Use a plain window, whose partitioning a downstream aggregation by the keys can reuse."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        lag_exprs = {
            alias: F.lag(source).over(window) for alias, source in self.previous.items()
        }
        return df.withColumns(lag_exprs)

    def in_slices(self, df: DataFrame, boundaries: pa.Table) -> DataFrame:
        """Use a window per slice, splitting groups at ``boundaries``, which are rows of ``df``."""
        sort_key = F.struct(*self.order)
        boundaries_df = (
            df.sparkSession.createDataFrame(boundaries)
            .groupBy(*self.keys)
            .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
        )
        sliced_df = join_lookup(df, F.broadcast(boundaries_df), *self.keys).withColumn(
            "_slice", F.lit(0)
        )

        # Binary search for the number of boundaries before the row, unrolled to allow codegen.
        slice_id = F.col("_slice")
        for bit in reversed(range(len(boundaries).bit_length())):
            candidate_id = slice_id + (1 << bit)
            is_past_boundary = F.get("_cuts", candidate_id - 1) < sort_key
            sliced_df = sliced_df.withColumn(
                "_slice", F.when(is_past_boundary, candidate_id).otherwise(slice_id)
            )

        prev_boundary = F.get("_cuts", slice_id - 1)
        with_defaults_df = sliced_df.withColumns(
            {alias: prev_boundary[source] for alias, source in self.previous.items()}
        )
        window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        lag_exprs = {
            alias: F.call_function("lag", F.col(source), F.lit(1), F.col(alias)).over(
                window
            )
            for alias, source in self.previous.items()
        }
        return with_defaults_df.drop("_cuts").withColumns(lag_exprs).drop("_slice")

    def around_copies(
        self, df: DataFrame, boundaries: pa.Table, hot_rows: pa.Table
    ) -> DataFrame:
        """Use slices, but count the duplicates of ``hot_rows`` instead of sorting them.

        No boundary can split identical rows, so only one instance of each is sorted. Every other
        duplicate follows an identical row, so its lag values are its own.
        """
        distinct_hot_df = F.broadcast(
            df.sparkSession.createDataFrame(hot_rows).distinct()
        )
        non_hot_df = join_lookup(df, distinct_hot_df, *df.columns, how="left_anti")
        hot_df = join_lookup(df, distinct_hot_df, *df.columns, how="left_semi")
        duplicate_counts_df = hot_df.groupBy(*df.columns).agg(
            (F.count("*") - 1).alias("_times")
        )
        duplicates_df = _replicate_rows(duplicate_counts_df, "_times")
        return self.in_slices(
            non_hot_df.unionByName(distinct_hot_df), boundaries
        ).unionByName(
            duplicates_df.withColumns(
                {alias: F.col(source) for alias, source in self.previous.items()}
            )
        )


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, spreading the copies evenly across partitions."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    copies_in_partition = F.expr(f"({count_col} + _part) DIV {num_partitions}")
    start = F.col("_start")
    end = F.least(start + COPIES_PER_CHUNK - 1, copies_in_partition)
    return (
        df.withColumn(
            "_part", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
        )
        .filter(copies_in_partition > 0)
        .repartitionById(num_partitions, "_part")
        .withColumn(
            "_start",
            F.explode(
                F.sequence(F.lit(1), copies_in_partition, F.lit(COPIES_PER_CHUNK))
            ),
        )
        .withColumn("_copy", F.explode(F.sequence(start, end)))
        .drop(count_col, "_part", "_start", "_copy")
    )
