"""Atomic, idempotent upserts on plain Parquet directories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erario.frames import to_struct_type, create_local_df, union_all
from erario.operators.joins import join_lookup
from erario.session import checkpoint_to_shared_dir
from erario.sources import paths
from erario.sources.tables import read_table, write_table


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which each numbered commit replaces all rows for its keys.

    A commit is one directory that becomes visible once Spark writes its ``_SUCCESS`` marker, so it
    is atomic for readers. A delta commit holds only the changed keys, so its cost is independent of
    table size. After ``max_changes`` deltas, the next commit compacts the table into a full
    snapshot, which makes all earlier commits obsolete. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    max_changes: int = 10

    def next_commit(self) -> int:
        """Return the number following the latest commit, or 0 if there is none."""
        live_dirs = self._live_folders()
        return (
            int(live_dirs[-1].rpartition("/")[2].partition("-")[0]) + 1
            if live_dirs
            else 0
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._overlay(self._layers())

    def upsert(self, changes_df: DataFrame, number: int) -> None:
        """Commit ``changes_df`` as ``number``; a no-op unless it exceeds all earlier numbers."""
        if number < self.next_commit():
            return
        changes_df = changes_df.select(*to_struct_type(self.schema).names)
        live_dirs = self._live_folders()
        if 0 < len(live_dirs) <= self.max_changes:
            write_table(changes_df, f"{self.path}/{number:012d}-changes")
        else:
            snapshot_df = (
                self._overlay([*self._layers(), checkpoint_to_shared_dir(changes_df)])
                if live_dirs
                else changes_df
            )
            write_table(snapshot_df, f"{self.path}/{number:012d}-full")

    def obsolete_folders(self) -> list[str]:
        """Return the commit directories that new reads do not need, for retention cleanup."""
        commit_dirs = self._finished_folders()
        live_dirs = self._live_folders()
        return [path for path in commit_dirs if live_dirs and path < live_dirs[0]]

    def _finished_folders(self) -> list[str]:
        return paths.list_committed_dirs(self.spark, f"{self.path}/*-{{full,changes}}")

    def _live_folders(self) -> list[str]:
        commit_dirs = self._finished_folders()
        snapshot_indices = [
            i for i, path in enumerate(commit_dirs) if path.endswith("-full")
        ]
        return commit_dirs[snapshot_indices[-1] :] if snapshot_indices else []

    def _layers(self) -> list[DataFrame]:
        return [
            read_table(self.spark, path, self.schema) for path in self._live_folders()
        ]

    def _overlay(self, commit_dfs: list[DataFrame]) -> DataFrame:
        """Merge commits, keeping each key's rows from the latest commit that contains it."""
        if len(commit_dfs) < 2:
            return (
                commit_dfs[0]
                if commit_dfs
                else create_local_df(self.spark, [], self.schema)
            )
        indexed_dfs = [
            df.withColumn("_layer", F.lit(i)) for i, df in enumerate(commit_dfs)
        ]
        latest_df = (
            union_all(indexed_dfs[1:])
            .groupBy(*self.keys)
            .agg(F.max("_layer").alias("_newest"))
        )
        return (
            join_lookup(union_all(indexed_dfs), latest_df, *self.keys)
            .filter(F.col("_layer") == F.coalesce("_newest", F.lit(0)))
            .drop("_layer", "_newest")
        )
