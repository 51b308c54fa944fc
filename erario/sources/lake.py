"""Data lake storage: one typed Parquet file per dataset and one file per document.

Each file has its own schema and name, so tasks write them directly. Writes are deterministic:
rewriting a file produces the same bytes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from erario.functions.csv_text import BIGINT, STRING
from erario.session import get_shared_dir
from erario.sources import paths
from erario.sources.task_files import OutputFolder, resolve_filesystem

# Lake prefixes for catalog resources, manifest datasets and PDF reports.
CATALOG_PREFIX = "raw/ckan/"
MANIFEST_PREFIX = "raw/transparency/"
PDF_PREFIX = "raw/pdfs/"
RAW_PREFIXES = (CATALOG_PREFIX, MANIFEST_PREFIX, PDF_PREFIX)

MAX_NAME_BYTES = 255
_UNSAFE_CHARACTER = re.compile(r"[/\\:\x00-\x1f]")
_HASHED_NAME_PATTERN = re.compile(r"[0-9a-f]{64}-")
# Prefix for sidecar files, each of which mirrors a hashed path and contains its original key.
_KEYS_PREFIX = "keys/"


def dataset_key(prefix: str, name: Column | str) -> Column:
    """Return the lake key of a dataset."""
    return F.concat(F.lit(prefix), name, F.lit(".parquet"))


def pdf_key(name: Column | str) -> Column:
    """Return the lake key of a PDF report."""
    return F.concat(F.lit(PDF_PREFIX), name)


def source_table_path(lake_dir: str, table: str) -> str:
    """Return the lake path of a table consolidated from multiple files."""
    return f"{lake_dir}/processed/tables/{storable_name(table)}"


def report_path(lake_dir: str, job: str) -> str:
    """Return the lake path of the per-file report from an ingestion job's latest run."""
    return f"{lake_dir}/reports/{job}"


def storable_name(name: str) -> str:
    """Return the name unchanged if it is a safe file name, otherwise a deterministic hashed name.

    Names come from the web and are untrusted. A slash must not allow path traversal, and an
    overlong name must not fail a task that also writes other files.
    """
    is_valid = name not in ("", ".", "..") and len(name.encode()) <= MAX_NAME_BYTES
    if is_valid and not _UNSAFE_CHARACTER.search(name):
        return name
    digest = hashlib.sha256(name.encode()).hexdigest()
    return f"{digest}-{_UNSAFE_CHARACTER.sub('_', name[-40:])}"


def resolve_lake_key(lake_uri: str, stored_path: str) -> str:
    """Return the original key of the file at a lake-relative path. Intended for use in tasks."""
    if not _HASHED_NAME_PATTERN.match(stored_path.rpartition("/")[2]):
        return stored_path
    filesystem, root = resolve_filesystem(lake_uri)
    try:
        with filesystem.open_input_file(
            f"{root}/{_KEYS_PREFIX}{stored_path}"
        ) as key_file:
            return key_file.read().decode()
    except FileNotFoundError:
        return stored_path


def column_names(header: Sequence[str]) -> list[str]:
    """Convert header fields to non-blank, case-insensitively unique column names for Spark."""
    names: dict[str, str] = {}
    for position, field in enumerate(header, start=1):
        name = field if field.strip() else f"column_{position}"
        while name.lower() in names:
            name = f"{name}_{position}"
        names[name.lower()] = name
    return list(names.values())


def _cast_values(values: pa.Array, dtype: str) -> pa.Array:
    if dtype == STRING:
        return values
    normalized = pc.replace_substring(pc.ascii_ltrim(values, "+"), ",", ".")
    return normalized.cast(pa.int64() if dtype == BIGINT else pa.float64())


def _serialize_to_parquet(dataset: pa.StructScalar) -> pa.Buffer:
    dtypes = dataset["kinds"].as_py()
    columns = [
        _cast_values(cells.values, dtype)
        for cells, dtype in zip(dataset["cells"], dtypes)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(columns, names=column_names(dataset["header"].as_py())), sink
    )
    return sink.getvalue()


def _get_temp_dir(spark: SparkSession, lake_uri: str) -> str:
    """Return the directory for temporary files.

    Scratch space is preferred when it is on the lake's filesystem, so that failed tasks leave no
    orphaned files in the lake.
    """
    scratch_dir = get_shared_dir(spark)
    return f"{scratch_dir if paths.is_same_filesystem(spark, scratch_dir, lake_uri) else lake_uri}/_drafts"


def _store(
    df: DataFrame,
    lake_dir: str,
    prefix: str,
    serialize: Callable[[pa.Scalar], pa.Buffer | bytes],
    replace: bool,
) -> DataFrame:
    """Write each non-null ``payload`` under its ``output_key`` and add its ``stored_path``."""
    lake_uri = paths.qualify_path(df.sparkSession, lake_dir)
    temp_dir = _get_temp_dir(df.sparkSession, lake_uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_dir = OutputFolder(f"{lake_uri}/{prefix}", temp_dir)

        def write_file(key: str, payload: pa.Scalar) -> str | None:
            if not payload.is_valid:
                return None
            name = storable_name(key.removeprefix(prefix))
            if prefix + name != key:
                OutputFolder(f"{lake_uri}/{_KEYS_PREFIX}{prefix}", temp_dir).put(
                    name, key.encode()
                )
            if replace or not output_dir.has(name):
                output_dir.put(name, serialize(payload))
            return prefix + name

        for batch in batches:
            stored_paths = pa.array(
                map(write_file, batch["output_key"].to_pylist(), batch["payload"]),
                "string",
            )
            yield batch.drop_columns("payload").append_column(
                "stored_path", stored_paths
            )

    return df.mapInArrow(
        write_partition, df.drop("payload").schema.add("stored_path", StringType())
    )


def store_datasets(files_df: DataFrame, lake_dir: str, prefix: str) -> DataFrame:
    """Write each ``ok`` typed CSV file as Parquet under its ``output_key``, overwriting old output.

    Files are written lazily, when the result is evaluated. The result has the input rows without
    ``header`` and ``cells``, plus ``stored_path``, which equals the key unless the name was hashed.
    """
    payload = F.when(F.col("status") == "ok", F.struct("header", "kinds", "cells"))
    payload_df = files_df.withColumn("payload", payload).drop("header", "cells")
    return _store(payload_df, lake_dir, prefix, _serialize_to_parquet, replace=True)


def store_documents(
    files_df: DataFrame, lake_dir: str, prefix: str, replace: bool
) -> DataFrame:
    """Write each row's ``content`` unchanged under its ``output_key``; null produces an empty file.

    Files are written lazily, when the result is evaluated. The result has the input rows with
    ``stored_path`` in place of ``content``.
    """
    payload_df = files_df.withColumn("payload", F.coalesce("content", F.lit(b""))).drop(
        "content"
    )
    return _store(
        payload_df, lake_dir, prefix, lambda content: content.as_py(), replace
    )
