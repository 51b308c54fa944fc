"""Write files directly from tasks using Arrow filesystems (local, HDFS, S3, GCS, Azure).

Spark's writers use one format for all files and generate their own file names. Writes here are
atomic: a file appears under its final name only once complete, so task retries and speculative
execution are safe.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_STORES_WITH_ATOMIC_UPLOAD = ("s3", "gcs")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe="/:@"))


class OutputFolder:
    """An output directory for use in tasks. ``temp_uri`` must be on the same filesystem."""

    def __init__(self, uri: str, temp_uri: str) -> None:
        self.store, self.path = resolve_filesystem(uri.rstrip("/"))
        has_atomic_upload = self.store.type_name in _STORES_WITH_ATOMIC_UPLOAD
        self.drafts = None if has_atomic_upload else resolve_filesystem(temp_uri)[1]
        if self.drafts:
            self.store.create_dir(self.path)
            self.store.create_dir(self.drafts)

    def has(self, name: str) -> bool:
        """Return whether a file with this name exists."""
        return self.store.get_file_info(f"{self.path}/{name}").is_file

    def put(self, name: str, content: pa.Buffer | bytes) -> None:
        """Atomically create or overwrite a file."""
        target_path = f"{self.path}/{name}"
        write_path = f"{self.drafts}/{uuid.uuid4().hex}" if self.drafts else target_path
        with self.store.open_output_stream(write_path, compression=None) as stream:
            stream.write(content)
        if write_path != target_path:
            self.store.move(write_path, target_path)
