"""Path utilities backed by the same Hadoop filesystems that Spark reads from and writes to."""

from __future__ import annotations

from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession


def _get_hadoop_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so it resolves the same way on every node."""
    filesystem, path = _get_hadoop_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def is_same_filesystem(spark: SparkSession, left: str, right: str) -> bool:
    """Return whether two locations, which need not exist, share a filesystem (device, if local)."""

    def get_filesystem_id(location: str) -> str | int:
        uri = qualify_path(spark, location)
        if not uri.startswith("file:"):
            return _get_hadoop_fs_and_path(spark, location)[0].getUri().toString()
        path = Path(uri.removeprefix("file:"))
        return next(p for p in (path, *path.parents) if p.exists()).stat().st_dev

    return get_filesystem_id(left) == get_filesystem_id(right)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, path = _get_hadoop_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    filesystem, path = _get_hadoop_fs_and_path(spark, pattern)
    return bool(filesystem.globStatus(path))


def read_first_bytes(spark: SparkSession, location: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the start of a file."""
    filesystem, path = _get_hadoop_fs_and_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Return the directories that match a glob pattern and contain a ``_SUCCESS`` marker."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not exist."""
    filesystem, path = _get_hadoop_fs_and_path(spark, location)
    filesystem.createNewFile(path)
