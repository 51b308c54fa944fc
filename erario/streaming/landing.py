"""Incremental landing of downloaded files in the data lake.

A ledger table maps each lake file to its source download; file contents are never stored in state.
Each micro-batch writes its files before committing to the ledger, so an interrupted batch is
replayed against the same ledger and writes the same files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.frames import force_evaluation
from erario.functions.fetches import content_size, is_successful
from erario.functions.text import file_name
from erario.operators.joins import join_payloads, repartition_if_underutilized
from erario.operators.ranking import first_per_key
from erario.plans.ingest import csv_files
from erario.plans.ingest.downloads import FETCH_ORDER
from erario.session import checkpoint_to_shared_dir
from erario.sources.lake import (
    PDF_PREFIX,
    dataset_key,
    pdf_key,
    store_datasets,
    store_documents,
)
from erario.sources.tables import write_table

PDF_LEDGER_SCHEMA = "file_name string, download_id bigint, url string, size_bytes bigint, fetched_at timestamp_ntz"
_ATTEMPT_SCHEMA = (
    "struct<fetched_at: timestamp_ntz, download_id: bigint, status: string, row_count: bigint, "
    "column_count: bigint>"
)
CSV_LEDGER_SCHEMA = f"url string, attempt_count bigint, skipped_count bigint, last {_ATTEMPT_SCHEMA}, landed {_ATTEMPT_SCHEMA}"

# Lake prefix for the latest valid download of each CSV URL.
SOURCES_PREFIX = "raw/sources/"


def land_pdfs(
    downloads: DataFrame, ledger: DataFrame, lake_objects: DataFrame, lake_dir: str
) -> DataFrame:
    """Store the earliest successful download of each file name not listed in ``lake_objects``.

    A late-arriving download with an earlier fetch time replaces the stored copy. Files are written
    lazily, when the returned ledger changes are evaluated.
    """
    successful = downloads.filter(is_successful()).select(
        file_name("url").alias("file_name"), *FETCH_ORDER
    )
    existing = ledger.select("file_name", F.struct(*FETCH_ORDER).alias("held"))
    earliest = checkpoint_to_shared_dir(
        first_per_key(successful, "file_name", FETCH_ORDER)
        .join(existing, "file_name", "left")
        .filter(F.col("held").isNull() | (F.struct(*FETCH_ORDER) < F.col("held")))
        .select("file_name", *FETCH_ORDER, pdf_key("file_name").alias("output_key"))
        .join(lake_objects, F.col("output_key") == F.col("object_path"), "left_anti")
    )
    files = join_payloads(
        downloads.select("download_id", "url", "content"), earliest, "download_id"
    )
    files_with_size = files.withColumn("size_bytes", content_size())
    return store_documents(files_with_size, lake_dir, PDF_PREFIX, replace=True)


def source_key(url: Column | str) -> Column:
    """Return the lake key for the latest valid download of a CSV URL."""
    return dataset_key(SOURCES_PREFIX, F.sha2(url, 256))


def land_csv_files(
    downloads: DataFrame, ledger: DataFrame, lake_dir: str, skip_log_path: str
) -> DataFrame:
    """Store the latest valid download of each URL and return the ledger changes.

    Invalid downloads are logged to ``skip_log_path`` and leave the stored copy unchanged.
    """
    parsed = csv_files.parse(
        repartition_if_underutilized(downloads, "download_id")
    ).drop("header", "records")
    parsed = checkpoint_to_shared_dir(parsed)
    skipped = parsed.filter(~csv_files.is_ok()).select("url", *FETCH_ORDER, "status")
    write_table(skipped, skip_log_path)

    attempt = F.struct(*FETCH_ORDER, "status", "row_count", "column_count")
    new_entries = parsed.select(
        "url",
        F.lit(1).cast("bigint").alias("attempt_count"),
        (~csv_files.is_ok()).cast("bigint").alias("skipped_count"),
        attempt.alias("last"),
        F.when(csv_files.is_ok(), attempt).alias("landed"),
    )
    existing_entries = ledger.join(parsed.select("url").distinct(), "url", "left_semi")
    changes = checkpoint_to_shared_dir(
        new_entries.unionByName(existing_entries)
        .groupBy("url")
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("attempt_count", "skipped_count")
            ],
            *[F.max(column).alias(column) for column in ("last", "landed")],
        )
    )

    # Downloads landed by earlier batches have no payload in this batch, so they are not rewritten.
    to_land = changes.select(
        "landed.download_id", source_key("url").alias("output_key")
    )
    files = join_payloads(downloads.drop("url", "fetched_at"), to_land, "download_id")
    typed_files = csv_files.typed_leniently(csv_files.parse(files))
    force_evaluation(store_datasets(typed_files, lake_dir, SOURCES_PREFIX))
    return changes
