"""Parsing and merging of per-PDF checkpoints, which store the extraction model's replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.json_text import parse_string_records
from erario.functions.numbers import as_integer, as_number
from erario.functions.text import file_name, trim_whitespace
from erario.operators.joins import join_lookup, join_payloads
from erario.operators.ranking import last_per_key
from erario.session import checkpoint_to_shared_dir
from erario.sources.lake import PDF_PREFIX
from erario.sources.tables import write_table
from erario.sources.upserts import UpsertTable

RECORD_FIELDS = ("inciso", "denominacion_inciso", "categoria", "monto", "fiscal_year")
RAW_COLUMNS = (*RECORD_FIELDS, "pdf_source_file")

# Values outside these limits are treated as model hallucinations.
MAX_PLAUSIBLE_AMOUNT = 1e15
PLAUSIBLE_YEARS = (1985, 2030)


def parse_plausible_records(checkpoints: DataFrame) -> DataFrame:
    """Parse each PDF's latest reply into string records, dropping implausible amounts and years.

    A reply that is not a valid JSON array of objects yields no records. ``record_no`` is a record's
    1-based position in its reply. Only metadata columns are ranked, to avoid sorting the replies.
    """
    metadata = checkpoints.select("pdf_source_file", "saved_at", "checkpoint_id")
    latest_keys = last_per_key(
        metadata, "pdf_source_file", ("saved_at", "checkpoint_id")
    )
    # Checkpoint IDs can collide across sources but are unique per PDF, so match on both.
    latest_keys = checkpoint_to_shared_dir(
        latest_keys.selectExpr("checkpoint_id", "pdf_source_file AS chosen_for")
    )
    latest = join_payloads(checkpoints, latest_keys, "checkpoint_id").filter(
        "chosen_for <=> pdf_source_file"
    )
    records = latest.select(
        "pdf_source_file",
        "checkpoint_id",
        F.posexplode(parse_string_records("reply", RECORD_FIELDS)),
    )
    record_no = (F.col("pos") + 1).cast("bigint").alias("record_no")
    return records.select(
        "pdf_source_file", record_no, "checkpoint_id", "col.*"
    ).filter(
        as_integer("fiscal_year").between(*PLAUSIBLE_YEARS)
        & (F.coalesce(as_number("monto"), F.lit(0.0)) <= MAX_PLAUSIBLE_AMOUNT)
    )


def cast_numeric_fields(records: DataFrame) -> DataFrame:
    """Cast the amount and year columns from strings to numeric types."""
    return records.withColumns(
        {"monto": as_number("monto"), "fiscal_year": as_integer("fiscal_year")}
    )


def consolidate_checkpoints(checkpoints: DataFrame, path: str) -> DataFrame:
    """Write plausible records to an all-string raw table; return them with numeric fields cast."""
    records = checkpoint_to_shared_dir(parse_plausible_records(checkpoints))
    write_table(records.select(*RAW_COLUMNS), path)
    return cast_numeric_fields(records)


def seed_records(table: UpsertTable, raw_records: DataFrame) -> None:
    """Initialize the table with records from previous runs, unless it already exists."""
    table.upsert(
        raw_records.withColumn("pdf_source_file", trim_whitespace("pdf_source_file")),
        number=0,
    )


def merge_records(table: UpsertTable, new_records: DataFrame) -> DataFrame:
    """Upsert records in a single commit, replacing all stored records of each PDF with new ones.

    Returns the merged table contents, with an ``origin`` column set to ``kept``, ``replaced`` or
    ``inserted``.
    """
    key = "pdf_source_file"
    existing_records = table.read()
    new_records = checkpoint_to_shared_dir(new_records.select(*RAW_COLUMNS))
    table.upsert(new_records, table.next_commit())

    unchanged = join_lookup(
        existing_records, new_records.select(key).distinct(), key, how="left_anti"
    )
    existing_keys = (
        existing_records.select(key).distinct().withColumn("origin", F.lit("replaced"))
    )
    upserted = join_lookup(new_records, existing_keys, key).fillna("inserted", "origin")
    merged = unchanged.withColumn("origin", F.lit("kept")).unionByName(upserted)
    return merged.select(key, *RECORD_FIELDS, "origin")


def build_extraction_backlog(
    lake_objects: DataFrame, checkpoints: DataFrame, records: DataFrame
) -> DataFrame:
    """List every PDF in the lake with its state: ``checkpointed``, ``extracted`` or ``pending``."""
    path = F.col("object_path")
    pdfs = lake_objects.filter(
        path.startswith(PDF_PREFIX) & path.endswith(".pdf")
    ).select(path, file_name(path).alias("file_name"), "size_bytes")
    checkpointed_files = checkpoints.select(
        F.col("pdf_source_file").alias("file_name"), "checkpoint_id"
    )
    extracted_files = records.select(
        trim_whitespace("pdf_source_file").alias("file_name")
    )
    counts_by_file = (
        checkpointed_files.unionByName(extracted_files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("checkpoint_id").alias("checkpoint_count"),
            F.count_if(F.isnull("checkpoint_id")).alias("record_count"),
        )
    )
    state = (
        F.when(F.col("checkpoint_count") > 0, "checkpointed")
        .when(F.col("record_count") > 0, "extracted")
        .otherwise("pending")
    )
    pdfs_with_counts = join_lookup(pdfs, counts_by_file, "file_name").fillna(
        0, ["checkpoint_count", "record_count"]
    )
    return pdfs_with_counts.withColumn("state", state)
