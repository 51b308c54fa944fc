"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from erario.frames import force_evaluation
from erario.sources.upserts import UpsertTable


def run_available_now(writer: DataStreamWriter, state_dir: str) -> None:
    """Process all new input since the last checkpoint in ``state_dir``, then stop."""
    query = (
        writer.option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream: DataFrame,
    table: UpsertTable,
    state_dir: str,
    transform_batch: Callable[[DataFrame, int], DataFrame] = lambda batch, _: batch,
) -> DataFrame:
    """Upsert the changes from each available micro-batch exactly once and return the table.

    The batch ID is used as the commit number, which makes writes idempotent: if the query stops
    between the table commit and the streaming checkpoint, the replayed batch changes nothing.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id >= table.next_commit():
            table.upsert(transform_batch(batch, batch_id), batch_id)
        else:
            # A replayed batch must still be evaluated for the streaming state to advance.
            force_evaluation(batch)

    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(commit_batch), state_dir
    )
    return table.read()
