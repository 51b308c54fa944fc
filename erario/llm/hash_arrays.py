"""Count tables keyed by 64-bit hash, aggregated by Spark and stored as memory-mapped sorted arrays.

A table is range-partitioned by hash into one Arrow file per shard. Few rows of counts are distinct,
so they are dictionary-encoded: each entry is a 64-bit word holding the key's hash, with the lowest
dozen or so bits replaced by its row index. Workers memory-map the files read-only, so they share
one copy in the page cache and load only the pages they access. If the files are not mounted, the
hashes are shuffled to tasks that each fetch one file at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erario.llm.arrays import (
    factorize_hashes,
    find_run_starts,
    interpolation_search,
    hash_rows,
)
from erario.llm.batches import (
    Columns,
    repartition_round_robin,
    map_groups,
    map_text_partitions,
    get_text_array,
)
from erario.session import checkpoint_to_shared_dir
from erario.sources.task_files import OutputFolder, resolve_filesystem

Reader = Callable[[np.ndarray], np.ndarray]

BLOCK_SCHEMA = "shard bigint, entries bigint, keys binary, counts binary"
_MOUNTED = "file:"
# A lookup request (keys) or response (their counts) for one slice of texts and one table shard.
_LOOKUP_SCHEMA = (
    "slice bigint, source bigint, shard bigint, entries bigint, content binary"
)


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the ``counts`` rows for each."""
    unique_keys, codes = factorize_hashes(keys)
    sums = np.empty((len(unique_keys), counts.shape[1]), dtype, order="F")
    for sum_column, count_column in zip(sums.T, counts.T):
        sum_column[:] = np.bincount(codes, count_column)
    return unique_keys, sums


def _compress_array(values: np.ndarray) -> bytes:
    return pa.compress(values.ravel().view(np.uint8), "zstd", asbytes=True)


def _decompress_array(
    block: pa.BinaryScalar, dtype: type, shape: tuple[int, int]
) -> np.ndarray:
    num_bytes = shape[0] * shape[1] * np.dtype(dtype).itemsize
    return np.frombuffer(
        pa.decompress(block.as_buffer(), num_bytes, "zstd"), dtype
    ).reshape(shape)


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:05d}.arrow"


def _serialize_shard(keys: np.ndarray, counts: np.ndarray) -> pa.Buffer:
    codes, unique_hashes = pd.factorize(hash_rows(counts.T))
    row_indices = np.empty(len(unique_hashes), np.int64)
    row_indices[codes] = np.arange(len(codes))
    code_bits = len(unique_hashes).bit_length()
    entries = keys >> code_bits << code_bits | codes.astype(np.uint64)
    arrays = {"entries": np.sort(entries), "rows": counts[row_indices].ravel()}
    list_arrays = {
        name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in arrays.items()
    }
    batch = pa.record_batch(list_arrays)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue()


@dataclass(frozen=True)
class CountTable:
    """A table in a uniquely named ``folder``, with ``shards`` files and ``width`` counts per key."""

    folder: str
    shards: int
    width: int

    def _within_shard(self, keys: np.ndarray) -> np.ndarray:
        """Strip the shard prefix from keys so the collision rate does not grow with table size."""
        return keys * np.uint64(self.shards)

    def _shard_runs(self, sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        shard_ids = (sorted_keys >> 32) * self.shards >> 32
        for start, end in pairwise([*find_run_starts(shard_ids), len(shard_ids)]):
            yield int(shard_ids[start]), slice(start, end)

    def blocks(self, keys: np.ndarray, counts: np.ndarray) -> Columns:
        """Sum counts by key and return one compressed ``BLOCK_SCHEMA`` row per shard.

        Counts may be fractional, provided each key's total across all blocks is an integer.
        """
        keys, counts = _sum_by_key(keys, counts, np.float32)
        # Transposed into byte planes, the high-order bytes of sorted keys compress very well.
        key_bytes = keys.view(np.uint8).reshape(-1, 8)
        blocks = [
            (
                shard,
                run.stop - run.start,
                _compress_array(key_bytes[run].T),
                _compress_array(counts[run]),
            )
            for shard, run in self._shard_runs(keys)
        ]
        return list(map(list, zip(*blocks)))

    def _merged(self, blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sizes = blocks["entries"].to_pylist()
        keys = np.empty(sum(sizes), np.uint64)
        counts = np.empty((sum(sizes), self.width), "f4")
        key_bytes = keys.view(np.uint8).reshape(-1, 8)
        start = 0
        for size, key_block, count_block in zip(
            sizes, blocks["keys"], blocks["counts"]
        ):
            key_bytes[start : start + size] = _decompress_array(
                key_block, np.uint8, (8, size)
            ).T
            counts[start : start + size] = _decompress_array(
                count_block, np.float32, (size, self.width)
            )
            start += size
        keys, counts = _sum_by_key(keys, counts, np.float64)
        return keys, np.rint(counts, out=counts).astype(np.int64)

    def write(
        self, blocks: DataFrame, summarise: Callable[[np.ndarray], Columns], schema: str
    ) -> DataFrame:
        """Apply ``summarise`` to each shard's counts. Evaluating the result writes the files."""

        def write_shard(group: pa.Table) -> Columns:
            keys, counts = self._merged(group.drop_null())
            file_name = _shard_file_name(group["shard"][0].as_py())
            content = _serialize_shard(self._within_shard(keys), counts)
            OutputFolder(self.folder, f"{self.folder}/_drafts").put(file_name, content)
            return summarise(counts)

        all_shards = blocks.sparkSession.range(self.shards, numPartitions=1).toDF(
            "shard"
        )
        groups = blocks.unionByName(all_shards, allowMissingColumns=True)
        return map_groups(
            repartition_round_robin(groups, "shard", self.shards),
            "shard",
            write_shard,
            schema,
        )

    @property
    def is_mounted(self) -> bool:
        """Whether tasks can memory-map the files directly."""
        return self.folder.startswith(_MOUNTED)

    def _shard_reader(self, shard: int) -> Reader:
        filesystem, path = resolve_filesystem(
            f"{self.folder}/{_shard_file_name(shard)}"
        )
        with (
            pa.memory_map(path) if self.is_mounted else filesystem.open_input_file(path)
        ) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        entries, rows = (column.values.to_numpy() for column in batch.columns)
        rows = rows.reshape(-1, self.width)
        code_bits = len(rows).bit_length()

        def lookup_counts(sorted_keys: np.ndarray) -> np.ndarray:
            if not len(entries):
                return np.zeros((len(sorted_keys), self.width), np.int64)
            search_keys = self._within_shard(sorted_keys) >> code_bits << code_bits
            codes = (
                entries.take(interpolation_search(entries, search_keys), mode="clip")
                ^ search_keys
            )
            counts = rows.take(codes.view(np.int64), axis=0, mode="clip")
            counts[np.flatnonzero(codes >= len(rows))] = 0
            return counts

        return lookup_counts

    def reader(self) -> Reader:
        """Return a function, for use in a task, mapping sorted keys to counts (zero if missing)."""
        shard_reader = cache(self._shard_reader)

        def lookup_counts(sorted_keys: np.ndarray) -> np.ndarray:
            counts = np.empty((len(sorted_keys), self.width), np.int64)
            for shard, run in self._shard_runs(sorted_keys):
                counts[run] = shard_reader(shard)(sorted_keys[run])
            return counts

        return lookup_counts


def _to_lookup_batch(**values: int | bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


@dataclass(frozen=True)
class CountLookup:
    """Look up counts in ``tables``, using ``keys_of`` to extract each table's keys from texts."""

    tables: Sequence[CountTable]
    keys_of: Callable[[pa.Array], Sequence[np.ndarray]]

    def _ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            texts = get_text_array(pa.ipc.open_stream(row["content"]).read_next_batch())
            for source, keys in enumerate(map(np.sort, self.keys_of(texts))):
                keys = keys[find_run_starts(keys)]
                for shard, run in self.tables[source]._shard_runs(keys):
                    request_key = {
                        "slice": row["slice"],
                        "source": source,
                        "shard": shard,
                    }
                    yield _to_lookup_batch(
                        **request_key,
                        entries=len(keys[run]),
                        content=keys[run].tobytes(),
                    )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_reader = lru_cache(1)(
            lambda source, shard: self.tables[source]._shard_reader(shard)
        )
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys = np.frombuffer(row.pop("content"), np.uint64)
            yield _to_lookup_batch(
                **row,
                content=_compress_array(get_reader(row["source"], row["shard"])(keys)),
            )

    def _answered(self, group: pa.Table, source: int) -> Reader:
        responses = group.filter(pc.field("source") == source).sort_by("shard")
        shapes = [
            (size, self.tables[source].width)
            for size in responses["entries"].to_pylist()
        ]
        return lambda _: np.concatenate(
            [
                _decompress_array(block, np.int64, shape)
                for block, shape in zip(responses["content"], shapes)
            ]
        )

    def map_slices(
        self,
        docs: DataFrame,
        func: Callable[[pa.RecordBatch, list[Reader]], Columns],
        schema: StructType | str,
        max_bytes: int,
    ) -> DataFrame:
        """Apply ``func`` to each slice of ``docs``, passing it one reader per table.

        Each reader must be called with all of the slice's distinct keys, sorted. Unless all tables
        are mounted, the slices are checkpointed and then joined to their counts through a shuffle.
        """

        def process_mounted(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            readers = [table.reader() for table in self.tables]
            return (func(batch, readers) for batch in slices)

        def serialize_slices(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slices:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as writer:
                    writer.write(batch)
                yield [[sink.getvalue().to_pybytes()]]

        def process_group(group: pa.Table) -> Columns:
            content = group.filter(pc.field("source").is_null())["content"][0]
            batch = pa.ipc.open_stream(content.as_py()).read_next_batch()
            return func(
                batch, [self._answered(group, i) for i in range(len(self.tables))]
            )

        if all(table.is_mounted for table in self.tables):
            return map_text_partitions(docs, process_mounted, schema, max_bytes)
        slices = map_text_partitions(
            docs, serialize_slices, "content binary", max_bytes
        )
        slices = checkpoint_to_shared_dir(
            slices.withColumn("slice", F.monotonically_increasing_id())
        )
        requests = slices.mapInArrow(self._ask, _LOOKUP_SCHEMA).repartition(
            "source", "shard"
        )
        sorted_requests = requests.sortWithinPartitions("source", "shard")
        responses = sorted_requests.mapInArrow(self._answer, _LOOKUP_SCHEMA)
        groups = responses.unionByName(slices, allowMissingColumns=True)
        return map_groups(groups, "slice", process_group, schema)
