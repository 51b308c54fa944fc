"""Entry points for extracting records from PDF reports and maintaining the records table.

Checkpoints and records are stored under ``processed/`` in ``lake_dir``, which defaults to a new
shared scratch directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from erario.functions.pdf import pdf_text
from erario.plans.extraction import checkpoints, extract
from erario.plans.extraction.readers import Reader, table_line_reader
from erario.plans.warehouse.staging import PDF_TABLE
from erario.session import new_scratch_dir
from erario.sources.inputs import SCHEMAS, read_input
from erario.sources.lake import report_path, source_table_path
from erario.sources.tables import write_table
from erario.sources.upserts import UpsertTable


def _get_extraction_path(spark: SparkSession, lake_dir: str | None, name: str) -> str:
    return (
        f"{lake_dir or new_scratch_dir(spark, 'lake')}/processed/pdf_extractions/{name}"
    )


def extract_pdf_records(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    reader: Reader = table_line_reader,
    to_text: Callable[[Column], Column] = pdf_text,
) -> DataFrame:
    """Process the valid PDFs that are still pending, then write and return all PDFs' records.

    ``to_text`` converts a column of PDF bytes to text, and ``reader`` converts that to replies. The
    job's report in the lake lists each PDF's outcome; a PDF stays pending until it is fully read.
    """
    lake_dir = lake_dir or new_scratch_dir(spark, "lake")
    pipeline = extract.ExtractionPipeline(
        spark, _get_extraction_path(spark, lake_dir, "progress"), reader, to_text
    )
    replies = pipeline.read_pending(
        read_input(spark, source_dir, "pdf_downloads"),
        read_input(spark, source_dir, "extraction_checkpoints"),
    )
    write_table(pipeline.outcomes(), report_path(lake_dir, "extract_pdf_records"))
    return checkpoints.consolidate_checkpoints(
        replies, source_table_path(lake_dir, PDF_TABLE)
    )


def consolidate_extraction_checkpoints(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Consolidate the plausible records from the checkpointed replies into one all-string table."""
    replies = read_input(spark, source_dir, "extraction_checkpoints")
    return checkpoints.consolidate_checkpoints(
        replies, _get_extraction_path(spark, lake_dir, "consolidated")
    )


def merge_extraction_checkpoints(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert checkpointed records into the records table, replacing those of reprocessed PDFs."""
    path = _get_extraction_path(spark, lake_dir, "records")
    table = UpsertTable(spark, path, SCHEMAS[PDF_TABLE], keys=["pdf_source_file"])
    checkpoints.seed_records(table, read_input(spark, source_dir, PDF_TABLE))
    replies = read_input(spark, source_dir, "extraction_checkpoints")
    merged = checkpoints.merge_records(
        table, checkpoints.parse_plausible_records(replies)
    )
    return checkpoints.cast_numeric_fields(merged)


def pdf_extraction_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which PDFs in the lake have been processed and which are still pending."""
    return checkpoints.build_extraction_backlog(
        read_input(spark, source_dir, "lake_objects"),
        read_input(spark, source_dir, "extraction_checkpoints"),
        read_input(spark, source_dir, PDF_TABLE),
    )
