"""The input tables and their schemas.

A source directory stores each table as ``NAME.parquet``, either one file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

_CREDIT_LINE_SCHEMA = "ue_nombre string, ap_nombre string, programa_nombre string, tipo_gasto_nombre string"
_FETCH_LOG_SCHEMA = "download_id bigint, url string, fetched_at timestamp_ntz, http_status int, content binary"

SCHEMAS = {
    "raw_budget_credits_int": (
        f"a_o bigint, org_id bigint, org_nombre string, ue_id bigint, {_CREDIT_LINE_SCHEMA}, "
        "monto_aprobado bigint, monto_vigente bigint, monto_ejecutado bigint"
    ),
    "raw_budget_credits_str": (
        f"a_o bigint, org_id bigint, org_nombre string, ue_id bigint, {_CREDIT_LINE_SCHEMA}, "
        "monto_aprobado string, monto_vigente string, monto_ejecutado string"
    ),
    "raw_budget_credits_2021": (
        "a_o bigint, organismo_codigo bigint, organismo_nombre string, ue_codigo bigint, "
        f"{_CREDIT_LINE_SCHEMA}, credito string, ejecutado string"
    ),
    "raw_pdf_extractions": (
        "inciso string, denominacion_inciso string, categoria string, monto string, "
        "fiscal_year string, pdf_source_file string"
    ),
    "extraction_checkpoints": (
        "checkpoint_id bigint, pdf_source_file string, saved_at timestamp_ntz, reply string"
    ),
    "catalog_replies": "reply_id bigint, fetched_at timestamp_ntz, body string",
    "dataset_manifest": (
        "dataset_name string, channel string, resource_id string, url string, description string"
    ),
    "csv_downloads": _FETCH_LOG_SCHEMA,
    "pdf_downloads": _FETCH_LOG_SCHEMA,
    "site_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "lake_objects": "object_path string, size_bytes bigint, updated_at timestamp_ntz",
}

# The tables that the warehouse is built from.
RAW_TABLES = tuple(table for table in SCHEMAS if table.startswith("raw_"))

# Each fetch log row holds an entire file, so Spark's default 4,096-row batch could be gigabytes.
FETCHES_PER_BATCH = 128
_BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"


def _limit_reader_batch_size(spark: SparkSession, table: str) -> None:
    """Lower the reader batch size for a fetch log unless already set. Affects the whole session."""
    if (
        SCHEMAS[table] == _FETCH_LOG_SCHEMA
        and spark.conf.get(_BATCH_SIZE_CONF, None) is None
    ):
        spark.conf.set(_BATCH_SIZE_CONF, FETCHES_PER_BATCH)


def input_path(source_dir: str, table: str) -> str:
    """Return the path of a table in a source directory."""
    return f"{source_dir}/{table}.parquet"


def read_input(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    _limit_reader_batch_size(spark, table)
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(source_dir, table))


class InputTables(Mapping[str, DataFrame]):
    """A lazy mapping of input tables by name. A table's files are listed only on first access."""

    def __init__(
        self, spark: SparkSession, source_dir: str, names: Iterable[str] = RAW_TABLES
    ):
        cached_read = cache(partial(read_input, spark, source_dir))
        self._readers = {name: partial(cached_read, name) for name in names}

    def __getitem__(self, name: str) -> DataFrame:
        return self._readers[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._readers)

    def __len__(self) -> int:
        return len(self._readers)


def stream_input(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a streaming file source."""
    _limit_reader_batch_size(spark, table)
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a single-file path but accepts a glob that matches one file.
    return reader.parquet(input_path(source_dir, f"{{{table}}}"))
