"""Distributed listing of a data lake's files and reading of their Parquet footers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from erario.frames import create_local_df, union_all
from erario.session import checkpoint_to_shared_dir, get_shuffle_partitions
from erario.sources import paths
from erario.sources.lake import resolve_lake_key
from erario.sources.task_files import resolve_filesystem

ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema(
    {
        "object_path": pa.string(),
        "size_bytes": pa.int64(),
        "updated_at": pa.timestamp("us"),
        "stored_path": pa.string(),
    }
)
_FOOTER_SCHEMA = pa.schema(
    {
        "object_path": pa.string(),
        "row_count": pa.int64(),
        "header": pa.list_(pa.string()),
        "types": pa.list_(pa.string()),
        "error": pa.string(),
    }
)


def list_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List every raw file with the ``lake_objects`` schema plus its ``stored_path``.

    Directories are listed breadth-first on the executors. Unlike Spark's own listing, this includes
    empty files and names that start with ``.`` or ``_``.
    """
    lake_uri = paths.qualify_path(spark, lake_dir)

    def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(lake_uri)

        def to_entry(info: fs.FileInfo) -> dict:
            path = info.path.removeprefix(f"{root}/")
            return dict(
                zip(
                    _ENTRY_SCHEMA.names,
                    (resolve_lake_key(lake_uri, path), info.size, info.mtime, path),
                )
            )

        for batch in batches:
            for directory in batch["stored_path"].to_pylist():
                selector = fs.FileSelector(f"{root}/{directory}", allow_not_found=True)
                file_infos = filesystem.get_file_info(selector)
                for start in range(0, len(file_infos), ENTRIES_PER_BATCH):
                    entries = map(
                        to_entry, file_infos[start : start + ENTRIES_PER_BATCH]
                    )
                    yield pa.RecordBatch.from_pylist(list(entries), _ENTRY_SCHEMA)

    level_dfs = []
    dirs_df = create_local_df(spark, [["raw"]], "stored_path string")
    while num_dirs := dirs_df.count():
        repartitioned_df = dirs_df.repartition(
            min(num_dirs, get_shuffle_partitions(spark))
        )
        entries_df = repartitioned_df.mapInArrow(
            list_dirs, from_arrow_schema(_ENTRY_SCHEMA)
        )
        level_dfs.append(checkpoint_to_shared_dir(entries_df))
        dirs_df = level_dfs[-1].where("size_bytes IS NULL").select("stored_path")
    return union_all(level_dfs).where("size_bytes IS NOT NULL")


def read_footers(files_df: DataFrame, lake_dir: str) -> DataFrame:
    """Read the footer metadata of each Parquet file from :func:`list_lake`, without reading rows.

    An empty, missing or non-Parquet file does not fail the job: it gets an ``error`` instead of a
    row count and schema.
    """
    lake_uri = paths.qualify_path(files_df.sparkSession, lake_dir)

    def read_footer(filesystem: fs.FileSystem, path: str) -> dict:
        try:
            with filesystem.open_input_file(path) as file:
                footer = pq.read_metadata(file)
            schema = footer.schema.to_arrow_schema()
        except (pa.ArrowException, OSError) as error:
            return {"error": str(error)}
        types = [str(column_type) for column_type in schema.types]
        return {"row_count": footer.num_rows, "header": schema.names, "types": types}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(lake_uri)
        for batch in batches:
            files = batch.to_pylist()
            footers = [
                file | read_footer(filesystem, f"{root}/{file['stored_path']}")
                for file in files
            ]
            yield pa.RecordBatch.from_pylist(footers, _FOOTER_SCHEMA)

    num_partitions = get_shuffle_partitions(files_df.sparkSession)
    repartitioned_df = files_df.select("object_path", "stored_path").repartition(
        num_partitions, "stored_path"
    )
    return repartitioned_df.mapInArrow(
        read_partition, from_arrow_schema(_FOOTER_SCHEMA)
    )
