"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence capacity. The chunks are hash-partitioned into
groups of bounded size and each group is packed independently, so a task never holds more than one
group. A tournament tree over remaining capacity finds the first fit in logarithmic time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm import arrays
from erario.llm.batches import (
    Columns,
    repartition_round_robin,
    map_groups,
    map_text_partitions,
    get_text_array,
)
from erario.llm.tokenizing import ID_TYPE, Encoder, default_tokenizer_file

SLICE_BYTES = 2 << 20
# Duplicate rows in different partitions hash to the same group, unless some id has more rows
# than this.
MAX_COLOCATED_DUPLICATES = 16
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, input_ids array<int>, "
    "doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>"
)


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length, in order, to the first bin it fits; return ``(bin, offset)`` pairs."""
    num_leaves = 1 << (len(lengths) - 1).bit_length()
    # Node n stores the maximum free space of any bin in its subtree; its children are 2n and 2n + 1.
    free = [capacity] * (2 * num_leaves)
    placements = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free[2 * node] < length)
        placements.append((node - num_leaves, capacity - free[node]))
        free[node] -= length
        while node > 1 and free[node // 2] != (
            max_free := max(free[node], free[node ^ 1])
        ):
            node //= 2
            free[node] = max_free
    return placements


@dataclass(frozen=True)
class SequencePacker:
    """Tokenise documents and pack them into sequences, appending ``end_id`` to each document.

    A null text is treated as empty and yields only the end id. Every row is packed, including
    duplicates and rows with a null id. Each duplicate is assigned a group independently, so copies
    created by dataset mixing rarely share a sequence. Columns other than ``doc_id`` and ``text``
    are ignored. Empty input produces empty output.
    """

    end_id: int
    capacity: int = 2048
    pad_id: int = 0
    tokenizer_file: str | None = None
    pieces_per_group: int = 4096
    seed: int = 0

    def _pieces(self, docs: DataFrame) -> DataFrame:
        encoder = Encoder(self.tokenizer_file or default_tokenizer_file())

        def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            duplicate_counter = arrays.DuplicateCounter()
            for batch in batches:
                ids, offsets = encoder.encode(get_text_array(batch))
                ids = np.insert(ids, offsets[1:], self.end_id)
                doc_tokens = np.diff(offsets) + 1
                chunk_counts = -(-doc_tokens // self.capacity)
                row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
                starts = arrays.concat_ranges(0, chunk_counts) * self.capacity
                lengths = np.minimum(doc_tokens[row_indices] - starts, self.capacity)
                chunks = arrays.to_binary_array(ids, arrays.offsets_of(lengths))
                doc_ids = batch["doc_id"].take(row_indices)
                hashes = batch["draw"].to_numpy()
                hash_keys = (
                    hashes[row_indices],
                    duplicate_counter.earlier(hashes)[row_indices],
                )
                yield doc_ids, starts, lengths, doc_tokens[
                    row_indices
                ], chunks, *hash_keys

        texts_df = docs.select(F.col("doc_id").cast("bigint"), "text")
        # A token is at least one byte, so byte length bounds the chunk count without tokenising.
        max_chunks = (
            F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / self.capacity) + 1
        )
        aggregations = F.sum(max_chunks).alias("pieces"), F.count("*").alias("rows")
        stats_df = texts_df.groupBy("doc_id").agg(*aggregations)
        chunk_count, max_rows_per_id = (
            n or 1 for n in stats_df.agg(F.sum("pieces"), F.max("rows")).first()
        )
        num_groups = math.ceil(chunk_count / self.pieces_per_group)
        hashed_df = texts_df.withColumn(
            "draw", F.xxhash64(F.lit(self.seed), "doc_id", "text")
        )
        chunks_df = map_text_partitions(
            hashed_df,
            split_into_chunks,
            f"{_PIECE_SCHEMA}, draw bigint, repeat bigint",
            SLICE_BYTES,
        )
        # Duplicates are interchangeable, so a retried task assigns the same groups in any row order.
        needs_salt = (F.col("repeat") > 0) | F.lit(
            max_rows_per_id > MAX_COLOCATED_DUPLICATES
        )
        salt = F.when(needs_salt, F.spark_partition_id())
        group = F.pmod(F.xxhash64("draw", "start", "repeat", salt), F.lit(num_groups))
        grouped_df = chunks_df.withColumn("group", group).drop("draw", "repeat")
        return repartition_round_robin(grouped_df, "group", num_groups)

    def _placed(self, group: pa.Table) -> pa.Table:
        """Assign each chunk a ``sequence_id`` and ``offset``, independent of input row order."""
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
        ]
        chunks = group.sort_by([("length", "descending"), *tie_breakers])
        bins, offsets = np.transpose(
            first_fit(chunks["length"].to_pylist(), self.capacity)
        )
        sequence_ids = (group["group"][0].as_py() << 32) + bins
        chunks = chunks.drop_columns("group").append_column(
            "sequence_id", [sequence_ids]
        )
        return chunks.append_column("offset", [offsets])

    def _assembled(self, group: pa.Table) -> Columns:
        sort_keys = [("sequence_id", "ascending"), ("offset", "ascending")]
        chunks = self._placed(group).sort_by(sort_keys)
        sequence_ids = chunks["sequence_id"].to_numpy()
        run_starts = arrays.find_run_starts(sequence_ids)
        n_tokens = np.add.reduceat(chunks["length"].to_numpy(), run_starts)
        padded_lengths = np.where(
            np.bitwise_count(n_tokens) == 1, n_tokens, self.capacity
        )
        ids = arrays.flatten_bytes(chunks["ids"].combine_chunks())[0].view(ID_TYPE)
        pad_positions = np.repeat(np.cumsum(n_tokens), padded_lengths - n_tokens)
        input_ids = arrays.to_list_array(
            np.insert(ids, pad_positions, self.pad_id).view("<i4"), padded_lengths
        )
        chunk_counts = np.diff(run_starts, append=len(chunks))
        metadata = (
            chunks[name].combine_chunks() for name in ("doc_id", "start", "length")
        )
        metadata_lists = (
            arrays.to_list_array(values, chunk_counts) for values in metadata
        )
        return sequence_ids[run_starts], n_tokens, input_ids, *metadata_lists

    def place(self, docs: DataFrame) -> DataFrame:
        """Return one row per document chunk, with its ``sequence_id`` and ``offset`` within it.

        A chunk covers ``length`` of the ``doc_tokens`` tokens in ``doc_id``, beginning at
        ``start``. ``ids`` stores its token ids as little-endian unsigned 32-bit integers.
        """
        schema = f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
        return map_groups(
            self._pieces(docs), "group", lambda g: self._placed(g).columns, schema
        )

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return one row per sequence assigned by :meth:`place`.

        ``input_ids`` holds ``n_tokens`` tokens followed by padding up to the capacity. A sequence
        whose length is a power of two is not padded, since it fits a shorter batch. ``doc_ids``,
        ``starts`` and ``lengths`` describe its chunks, for building attention masks.
        """
        return map_groups(
            self._pieces(docs), "group", self._assembled, _SEQUENCE_SCHEMA
        )
