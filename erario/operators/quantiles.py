"""Exact quantiles and summary statistics for groups of any size, in two passes over the data.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here the first
pass builds a fine-grained logarithmic histogram to locate the bin containing each target rank. The
second pass counts only the values in those bins. Oversized bins are split until small enough.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.operators.joins import broadcast_if_small
from erario.session import checkpoint_to_shared_dir

# Maps the value count to a zero-based rank in ascending order.
RankFunction = Callable[[Column], Column]

# Bins are 0.4% wide, and there are fewer than 400,000 over the whole range of doubles.
BINS_PER_LOG_UNIT = 256
# One task ranks at most this many values. Larger bins are first split into equal-width sub-bins.
MAX_RANKED_VALUES = 200_000
BINS_PER_SPLIT = 4096


def nearest_rank(quantile: float) -> RankFunction:
    """Return the rank function for a quantile, using the nearest rank without interpolation."""
    return lambda count: F.floor(quantile * (count - 1) + 0.5)


QUARTILES = {
    "p25": nearest_rank(0.25),
    "p50": nearest_rank(0.5),
    "p75": nearest_rank(0.75),
}
MEDIAN_RANKS = {
    "lower_middle": lambda count: F.floor((count - 1) / 2),
    "upper_middle": lambda count: F.floor(count / 2),
}


class Distribution:
    """The per-group distribution of a double column. The constructor runs the first pass.

    ``rows`` must produce identical values in both passes, so checkpoint it if they are
    floating-point sums.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], value: str) -> None:
        value_col = F.col(value)
        self._keys = [F.col("group")[key].alias(key) for key in keys]
        self._values = rows.select(
            (F.struct(*keys) if keys else F.lit(0)).alias("group"),
            F.floor(
                F.signum(value_col) * F.log1p(F.abs(value_col)) * BINS_PER_LOG_UNIT
            ).alias("bin"),
            value_col.alias("value"),
        )
        self._histogram = checkpoint_to_shared_dir(
            self._values.groupBy("group", "bin").agg(
                F.count("*").alias("rows"),
                F.count("value").alias("size"),
                F.avg("value").alias("mean"),
                F.var_pop("value").alias("variance"),
                *_bounds(),
            )
        )

    def moments(self) -> DataFrame:
        """Return each group's value count, null count, mean, sample stddev, min and max."""
        size = F.col("size")
        mean = F.col("mean")
        window = Window.partitionBy("group")
        group_mean = F.try_divide(
            F.sum(size * mean).over(window), F.sum(size).over(window)
        )
        sum_of_squares = F.sum(
            size * (F.col("variance") + F.pow(mean - F.col("centre"), 2))
        )
        stddev = F.when(
            F.min("low") < F.max("high"), F.sqrt(sum_of_squares / (F.sum(size) - 1))
        )
        return (
            self._histogram.withColumn("centre", group_mean)
            .groupBy("group")
            .agg(
                *self._keys,
                F.sum(size).alias("value_count"),
                F.sum(F.col("rows") - size).alias("null_count"),
                F.max("centre").alias("mean"),
                F.when(F.sum(size) > 1, stddev.otherwise(0.0)).alias("std"),
                F.min("low").alias("min_value"),
                F.max("high").alias("max_value"),
            )
            .drop("group")
        )

    def values_at(
        self, ranks: Mapping[str, RankFunction], max_ranked: int = MAX_RANKED_VALUES
    ) -> DataFrame:
        """Return the value at each of ``ranks`` as a column, for each group with a non-null value.

        Without grouping keys, the result always has exactly one row.
        """
        targets_df, has_oversized_bin = _materialize_targets(
            self._bins_holding(ranks), max_ranked
        )
        target_values_df = self._values.join(targets_df, ["group", "bin"], "left_semi")
        candidates_df = target_values_df.groupBy("group", "bin", "value").count()
        if has_oversized_bin:
            candidates_df = checkpoint_to_shared_dir(candidates_df)

        value = F.col("value")
        low = F.col("low")
        high = F.col("high")
        sub_bin = F.floor(F.try_divide(value - low, high - low) * BINS_PER_SPLIT)
        while has_oversized_bin:
            targets_df, has_oversized_bin = _materialize_targets(
                _narrow_bounds(targets_df, candidates_df, sub_bin), max_ranked
            )

        quantile_cols = [
            F.max(F.when(F.col("name") == name, low)).alias(name) for name in ranks
        ]
        return (
            _narrow_bounds(targets_df, candidates_df, value)
            .groupBy(*self._keys)
            .agg(*quantile_cols)
        )

    def _bins_holding(self, ranks: Mapping[str, RankFunction]) -> DataFrame:
        """Return a target per group and rank: the containing bin and the rank within that bin."""
        size = F.col("size")
        window = Window.partitionBy("group")
        target_ranks = [
            F.struct(F.lit(name).alias("name"), rank_fn(F.col("total")).alias("place"))
            for name, rank_fn in ranks.items()
        ]
        bins_df = self._histogram.withColumns(
            {
                "total": F.sum(size).over(window),
                "end": F.sum(size).over(window.orderBy("bin")),
            }
        )
        return _filter_bins_containing_rank(
            bins_df.select("*", F.inline(F.array(*target_ranks)))
        )


def _bounds() -> list[Column]:
    return [F.min("value").alias("low"), F.max("value").alias("high")]


def _filter_bins_containing_rank(bins_df: DataFrame) -> DataFrame:
    """Keep bins with rank ``place`` in ``[end - size, end)``, making it relative to the bin."""
    size = F.col("size")
    rank_in_bin = F.col("place") - (F.col("end") - size)
    return bins_df.filter(rank_in_bin.between(0, size - 1)).select(
        "group", "bin", "name", rank_in_bin.alias("place"), "size", "low", "high"
    )


def _narrow_bounds(
    targets_df: DataFrame, candidates_df: DataFrame, sub_bin: Column
) -> DataFrame:
    """Split each target's value range by ``sub_bin`` and keep the sub-bin containing its rank."""
    target_keys = ["group", "bin", "name", "place"]
    sub_bins_df = (
        candidates_df.join(targets_df, ["group", "bin"])
        .filter(F.col("value").between(F.col("low"), F.col("high")))
        .groupBy(*target_keys, sub_bin.alias("part"))
        .agg(F.sum("count").alias("size"), *_bounds())
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*target_keys).orderBy("part")
    )
    return _filter_bins_containing_rank(sub_bins_df.withColumn("end", cumulative_count))


def _materialize_targets(
    targets_df: DataFrame, max_ranked: int
) -> tuple[DataFrame, bool]:
    """Checkpoint the targets, broadcast them if small, and report whether any needs splitting."""
    targets_df = broadcast_if_small(targets_df)
    is_oversized = (
        (F.col("size") > max_ranked) & (F.col("low") < F.col("high")) & ~F.isnan("high")
    )
    return targets_df, not targets_df.filter(is_oversized).isEmpty()
