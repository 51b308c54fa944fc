"""Split CSV files across tasks even when they contain multiline records.

A task cannot tell whether its file block starts inside a quoted field. The first pass computes each
block's end state for both cases, which determines every block's start state. The second pass joins
lines into records locally. Only records that cross a block or batch boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.text import quoted
from erario.session import configured, new_scratch_dir
from erario.sources.tables import write_table

Batches = Iterator[pa.RecordBatch]
# The hash of the file path and the byte offset at which a task starts reading.
Block = tuple[int, int]

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def _lines(
    spark: SparkSession, path: str, files: list[str], line_sep: str
) -> DataFrame:
    """Read each line as bytes, without its separator, along with the block it belongs to."""
    raw_df = spark.read.text(path, lineSep=line_sep[-1])
    partition_cols = [quoted(name) for name in raw_df.columns[1:]]
    text = {
        "\n": F.col("value"),
        "\r\n": F.regexp_replace("value", r"\r\z", ""),
        "\r": F.explode(F.split("value", "\n")),
    }[line_sep]
    lines_df = raw_df.filter(F.col("_metadata.file_path").isin(files)).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        *([F.struct(*partition_cols).alias("folders")] if partition_cols else []),
        text.alias("text"),
    )
    return lines_df.withColumn("text", F.col("text").cast("binary"))


def _group_by_block(batches: Batches) -> Iterator[tuple[Block, Batches]]:
    def split_batches() -> Batches:
        for batch in filter(len, batches):
            boundaries = (
                np.flatnonzero(np.diff(batch["file"]) | np.diff(batch["block"])) + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield batch.slice(start, end - start)

    return groupby(
        split_batches(), key=lambda b: (b["file"][0].as_py(), b["block"][0].as_py())
    )


def _concat_lines(lines: pa.RecordBatch, offsets: Sequence[int]) -> pa.Array:
    line_groups = pa.LargeListArray.from_arrays(offsets, lines["text"])
    return pc.binary_join(line_groups, pa.scalar(b"\n", lines["text"].type))


def _compute_quote_states(lines: pa.RecordBatch, starts_open: bool) -> np.ndarray:
    """Return whether a quoted field is open before each line and after the last one.

    An even-length run of quotes leaves the state unchanged. An odd-length run closes an open field.
    Otherwise it opens one, but only at the start of a field: elsewhere it is literal text, such as
    an inch mark.
    """
    data = np.frombuffer(
        b"\n" + _concat_lines(lines, [0, len(lines)])[0].as_py(), np.uint8
    )
    quote_offsets = np.flatnonzero(data == ord('"'))
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-1) > 1)
    odd_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    can_open = np.append(
        [False, starts_open], np.isin(data[odd_offsets - 1], list(b",\n"))
    )
    indices = np.arange(len(can_open))
    is_open = (indices - np.maximum.accumulate(indices * ~can_open)) % 2 == 1
    line_starts = np.append(
        0, np.cumsum(pc.binary_length(lines["text"]).to_numpy() + 1)
    )
    return is_open[1 + np.searchsorted(odd_offsets, line_starts)]


def _compute_block_end_states(batches: Batches) -> Batches:
    for (file, block), block_batches in _group_by_block(batches):
        ends_open = [False, True]
        for lines in block_batches:
            ends_open = [
                bool(_compute_quote_states(lines, is_open)[-1]) for is_open in ends_open
            ]
        yield pa.RecordBatch.from_pylist(
            [{"file": file, "block": block, "ends_open": ends_open}]
        )


def _resolve_block_start_states(lines_df: DataFrame, path: str) -> dict[Block, bool]:
    """Return whether each block starts inside a quoted field. Collects one small row per block."""
    schema = "file bigint, block bigint, ends_open array<boolean>"
    end_states_df = lines_df.drop("folders").mapInArrow(
        _compute_block_end_states, schema
    )
    starts_open, is_open = {}, {}
    for file, block, ends_open in sorted(end_states_df.collect()):
        starts_open[file, block] = is_open.get(file, False)
        is_open[file] = ends_open[starts_open[file, block]]
    if any(is_open.values()):
        raise ValueError(f"A quote is still open at the end of a file in {path}.")
    return starts_open


def _pieces(starts_open: dict[Block, bool], batches: Batches) -> Batches:
    """Yield each batch's record fragments, flagging those that begin or end a record."""
    for (file, block), block_batches in _group_by_block(batches):
        is_open = [starts_open[file, block]]
        header_pending = block == 0
        line_offset = 0
        for lines in block_batches:
            is_open = _compute_quote_states(lines, is_open[-1])
            offsets = np.flatnonzero(np.concatenate([[True], ~is_open[1:-1], [True]]))
            starts = offsets[:-1]
            texts = _concat_lines(lines, offsets)
            is_header = np.zeros(len(texts), bool)
            if header_pending:
                is_header[np.flatnonzero(pc.binary_length(texts))[:1]] = True
                header_pending = not is_header.any()
            metadata = lines.drop_columns("text").take(starts)
            cols = [
                texts,
                line_offset + starts,
                ~is_open[starts],
                ~is_open[offsets[1:]],
                is_header,
            ]
            names = [
                *metadata.schema.names,
                "text",
                "line",
                "begins",
                "ends",
                "is_header",
            ]
            yield pa.record_batch([*metadata.columns, *cols], names)
            line_offset += len(lines)


def read_records(
    spark: SparkSession,
    path: str,
    files: list[str],
    line_sep: str,
    parse: Callable[[Column], Column],
) -> DataFrame:
    """Read the records of the given ``files`` under ``path``, whose lines end in ``line_sep``.

    ``fields`` holds the result of ``parse``, and ``is_header`` flags the first record of each file.
    Partition columns, if any, are in the ``folders`` struct. Empty lines are skipped. Records are
    parsed once and materialized in shared scratch space.
    """
    lines_df = _lines(spark, path, files, line_sep)
    schema = f"{lines_df.schema.toDDL()}, line bigint, begins boolean, ends boolean, is_header boolean"
    text = F.col("text").cast("string")
    is_complete = F.col("begins") & F.col("ends")
    # Both passes must use the same file splits, even if executors are added or removed in between.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_CONF, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with configured(spark, _MIN_PARTITIONS_CONF, min_partitions):
        fragments_df = lines_df.mapInArrow(
            partial(_pieces, _resolve_block_start_states(lines_df, path)), schema
        )
        fragments_df = fragments_df.filter(~is_complete | (text != "")).withColumns(
            {
                "fields": F.when(is_complete, parse(text)),
                "text": F.when(~is_complete, text),
            }
        )
        fragments_df = write_table(fragments_df, new_scratch_dir(spark, "csv-records"))

    metadata_cols = [
        name for name in ("is_header", "folders") if name in fragments_df.columns
    ]
    record_id = F.count_if("begins").over(
        Window.partitionBy("file").orderBy("block", "line")
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    reassembled_df = (
        fragments_df.filter(~is_complete)
        .withColumn("record", record_id)
        .groupBy("file", "record")
        .agg(
            F.array_join(sorted_fragments["text"], "\n").alias("text"),
            *(F.max(c).alias(c) for c in metadata_cols),
        )
    )
    complete_df = fragments_df.filter(is_complete).select("fields", *metadata_cols)
    return complete_df.union(reassembled_df.select(parse(text), *metadata_cols))
