"""Size-balanced sharding that co-locates identical texts, using a minimax contiguous partition.

Groups of identical texts are ordered by hash, which also randomises the corpus order. A binary
search finds the minimum capacity at which a greedy pass fits them into the requested shard count.

The search avoids collecting all groups to the driver. It starts from totals for blocks of adjacent
groups and relaxes the problem by allowing a block to be split anywhere. Blocks that contain a shard
boundary are then expanded into their groups, and the search is repeated. The relaxation can only
lower the capacity, so once all boundaries fall between groups the capacity is exactly optimal.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.json_text import array_literal
from erario.functions.text import quoted
from erario.llm.arrays import offsets_of
from erario.operators.ranking import with_row_number
from erario.session import checkpoint_to_shared_dir
from erario.sources.tables import write_table

# Per-record overhead in addition to the text: an id and a length.
RECORD_OVERHEAD_BYTES = 16
MAX_BLOCK_BITS = 20


def _greedy_shard_ends(
    offsets: np.ndarray, is_atomic: np.ndarray, capacity: int, shards: int
) -> list[int]:
    """Return the end byte offset of each shard when shards are greedily filled to capacity.

    A group that exceeds the capacity gets its own shard, so it does not inflate the others.
    """
    ends, position = [], 0
    while len(ends) < shards and position < offsets[-1]:
        end = min(position + capacity, offsets[-1])
        segment = np.searchsorted(offsets, end, "right") - 1
        if offsets[segment] < end and is_atomic[segment]:
            end = (
                offsets[segment]
                if offsets[segment] > position
                else offsets[segment + 1]
            )
        ends.append(position := end)
    return ends


def minimax_shard_ends(
    offsets: np.ndarray, is_atomic: np.ndarray, shards: int
) -> np.ndarray:
    """Return shard end offsets at the minimum feasible capacity, given ordered segment offsets."""

    def is_feasible(capacity: int) -> bool:
        return (
            _greedy_shard_ends(offsets, is_atomic, capacity, shards)[-1] == offsets[-1]
        )

    capacity = bisect_left(range(offsets[-1] + 1), True, lo=1, key=is_feasible)
    return np.array(_greedy_shard_ends(offsets, is_atomic, capacity, shards))


def _split_largest_shards(
    offsets: np.ndarray, bounds: np.ndarray, shards: int
) -> np.ndarray:
    """Bisect the largest shards at segment boundaries to fill any the greedy pass left unused."""
    while len(bounds) <= min(shards, len(offsets) - 1):
        largest = np.argmax(np.diff(offsets[bounds]) * (np.diff(bounds) > 1))
        start, end = bounds[largest], bounds[largest + 1]
        imbalance = np.abs(2 * offsets[start + 1 : end] - offsets[start] - offsets[end])
        bounds = np.insert(bounds, largest + 1, start + 1 + np.argmin(imbalance))
    return bounds


def _shard_row_offsets(
    groups_df: DataFrame, group_count: int, shards: int
) -> list[int]:
    """Return each shard's row offset, collecting about ``sqrt(groups * shards)`` sizes per step."""
    block_bits = min(math.isqrt(group_count * shards).bit_length() - 2, MAX_BLOCK_BITS)
    groups_df = groups_df.withColumn(
        "block", F.shiftright("key", 63 - max(block_bits, 0))
    )
    blocks_df = groups_df.groupBy("block").agg(
        F.min("key").alias("key"),
        F.sum("size").alias("size"),
        F.sum("rows").alias("rows"),
        (F.count("*") == 1).alias("atomic"),
    )
    segments = blocks_df.toArrow().to_pandas()
    while True:
        segments = segments.sort_values("key", ignore_index=True)
        offsets = offsets_of(segments["size"].to_numpy())
        ends = minimax_shard_ends(offsets, segments["atomic"].to_numpy(), shards)
        bounds = np.searchsorted(offsets, ends, "right") - 1
        split_blocks = (
            segments["block"].iloc[bounds[offsets[bounds] < ends]].unique().tolist()
        )
        if not split_blocks:
            bounds = _split_largest_shards(offsets, np.insert(bounds, 0, 0), shards)
            return offsets_of(segments["rows"].to_numpy())[bounds[:-1]].tolist()
        expanded_df = groups_df.where(F.col("block").isin(split_blocks)).withColumn(
            "atomic", F.lit(True)
        )
        unsplit_segments = segments[~segments["block"].isin(split_blocks)]
        segments = pd.concat([unsplit_segments, expanded_df.toArrow().to_pandas()])


def _binary_search_floor(sorted_array: Column, length: int, value: Column) -> Column:
    """Binary search for the index of the last element less than or equal to ``value``."""
    strides = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(length.bit_length())))
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + stride) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def assign_shards(
    docs_df: DataFrame, shards: int, keep: list[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus the record overhead. Identical texts share a
    shard, with null treated as empty, and the largest shard is minimal over all contiguous
    partitions. ``slot`` is the zero-based position within a shard, ordered by text hash and
    ``doc_id``; duplicate rows and null ids each get their own. If there are fewer groups than
    shards, the trailing shards stay empty. The new columns replace existing ones of the same name.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    requested_cols = docs_df.columns if keep is None else keep
    payload_cols = [
        quoted(name)
        for name in requested_cols
        if name.lower() not in ("size", "shard", "slot")
    ]
    text = F.coalesce("text", F.lit(""))
    key = F.col("key")
    keyed_df = checkpoint_to_shared_dir(
        docs_df.select(
            "doc_id",
            F.monotonically_increasing_id().alias("serial"),
            F.struct(*payload_cols).alias("row"),
            F.shiftrightunsigned(F.xxhash64(text), 1).alias("key"),
            (F.octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        )
    )
    agg_exprs = [F.sum("size").alias("size"), F.count("*").alias("rows")]
    groups_df = checkpoint_to_shared_dir(keyed_df.groupBy("key").agg(*agg_exprs))
    total_size, group_count = groups_df.agg(*agg_exprs).first()

    # Fewer than ``shards`` groups can exceed the mean shard size, so collecting them is cheap.
    # Sort them first so they do not leave a preceding shard underfilled.
    oversized_groups = (
        groups_df.where(F.col("size") > (total_size or 0) // shards)
        .select("key")
        .collect()
    )
    sort_key = F.when(
        key.isin([group.key for group in oversized_groups]), -1 - key
    ).otherwise(key)
    keyed_df = keyed_df.withColumn("key", sort_key)
    groups_df = groups_df.withColumn("key", sort_key)

    row_offsets = (
        _shard_row_offsets(groups_df, group_count, shards) if group_count else [0]
    )
    offsets_col = array_literal(row_offsets, "bigint")
    row_number = F.col("place")
    return (
        with_row_number(keyed_df, ["key", "doc_id", "serial"], "place", start=0)
        .withColumn(
            "shard", _binary_search_floor(offsets_col, len(row_offsets), row_number)
        )
        .select(
            "row.*",
            "size",
            "shard",
            (row_number - offsets_col[F.col("shard")]).alias("slot"),
        )
    )


def write_shards(docs_df: DataFrame, path: str, shards: int) -> DataFrame:
    """Write the output of :func:`assign_shards`, partitioned by shard and sorted by slot."""
    return write_table(assign_shards(docs_df, shards), path, ["shard"], ["slot"])
