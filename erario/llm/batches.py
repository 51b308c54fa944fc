"""Helpers for applying vectorised functions to DataFrame rows and groups in bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from erario.frames import to_struct_type
from erario.functions.text import quoted
from erario.llm.arrays import find_run_starts
from erario.session import get_shuffle_partitions

# Arrays built from this much text mostly fit in the CPU cache.
SLICE_BYTES = 1 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[np.ndarray | pa.Array | list]


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table(dict(zip(schema.names, columns, strict=True)), schema)


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_indexed_chunks() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            row_sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
                + 1
            )
            batch_ids = (total_bytes + np.cumsum(row_sizes)) // max_bytes
            for start, end in pairwise([*find_run_starts(batch_ids), len(batch)]):
                yield batch_ids[start], batch.slice(start, end - start)
            total_bytes += row_sizes.sum()

    for _, chunks in groupby(iter_indexed_chunks(), key=itemgetter(0)):
        yield pa.concat_batches([chunk for _, chunk in chunks])


def get_text_array(batch: pa.RecordBatch | pa.Table) -> pa.Array:
    """Return the ``text`` column as a single array, replacing nulls with empty strings."""
    texts = batch["text"].fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def map_text_partitions(
    docs: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's batches and return its output as a DataFrame.

    Texts are never split: a batch holds at most ``max_bytes`` in addition to its first text.
    Invalid UTF-8 bytes become replacement characters. If the session has no Arrow batch size
    configured, a small one is set, since an executor holds several off-heap copies of each batch.
    """
    if docs.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)
    struct_type = to_struct_type(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(_rebatch_by_size(batches, max_bytes)):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    valid_text = F.make_valid_utf8(F.col("text").cast("string"))
    return docs.withColumn("text", valid_text).mapInArrow(
        process_partition, struct_type
    )


def _map_text_batches(
    docs: DataFrame, work: Callable, schema: StructType, max_bytes: int
) -> DataFrame:
    return map_text_partitions(
        docs, lambda batches: map(work, batches), schema, max_bytes
    )


def annotate(
    docs: DataFrame,
    annotate_fn: Callable[..., Columns],
    schema: str,
    keep_cols: Sequence[str] | None = None,
    max_bytes: int = SLICE_BYTES,
    map_batches: Callable[..., DataFrame] = _map_text_batches,
) -> DataFrame:
    """Return ``keep_cols`` (default: all) plus the columns ``annotate_fn`` computes from ``text``.

    A new column replaces an existing column of the same name. Any extra arguments that
    ``map_batches`` supplies with a batch are passed to ``annotate_fn`` after the texts.
    """
    added_schema = to_struct_type(schema)
    requested_cols = docs.columns if keep_cols is None else keep_cols
    passthrough_cols = [
        name for name in requested_cols if name.lower() not in added_schema.names
    ]
    # Use positional aliases for pass-through columns, whose names may contain special characters.
    aliases = {
        name: name if name == "text" else f"_{i}"
        for i, name in enumerate(passthrough_cols)
    }
    passthrough_fields = [
        StructField(alias, docs.schema[name].dataType)
        for name, alias in aliases.items()
    ]
    input_cols = [
        F.col(quoted(name)).alias(alias)
        for name, alias in {**aliases, "text": "text"}.items()
    ]

    def annotate_batch(batch: pa.RecordBatch, *extra_args: object) -> Columns:
        return [
            *(batch[alias] for alias in aliases.values()),
            *annotate_fn(get_text_array(batch), *extra_args),
        ]

    annotated_df = map_batches(
        docs.select(input_cols),
        annotate_batch,
        StructType([*passthrough_fields, *added_schema]),
        max_bytes,
    )
    return annotated_df.toDF(*passthrough_cols, *added_schema.names)


def nest_metadata_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in the ``others`` struct to avoid name collisions."""
    metadata_cols = [quoted(name) for name in docs.columns if name != "text"]
    return docs.select("text", F.struct(*metadata_cols).alias("others"))


def unnest_metadata_columns(
    df: DataFrame, columns: Sequence[str], **overrides: Column
) -> DataFrame:
    """Restore ``columns`` after :func:`nest_metadata_columns`, replacing those in ``overrides``."""
    column_exprs = {"text": F.col("text"), **overrides}
    return df.select(
        [column_exprs.get(name, F.col("others")[name]).alias(name) for name in columns]
    )


def repartition_round_robin(df: DataFrame, key: str, num_groups: int) -> DataFrame:
    """Assign zero-based group IDs to partitions round-robin, avoiding hash partitioning skew."""
    num_partitions = min(num_groups, get_shuffle_partitions(df.sparkSession))
    return df.withColumn(key, F.col(key).cast("int")).repartitionById(
        num_partitions, key
    )


def map_groups(
    df: DataFrame,
    key: str,
    work: Callable[[pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``work`` to each group as an Arrow table. The caller must bound the group size."""
    struct_type = to_struct_type(schema)
    arrow_schema = to_arrow_schema(struct_type)
    return df.groupBy(key).applyInArrow(
        lambda group: _to_arrow_table(work(group), arrow_schema), struct_type
    )
