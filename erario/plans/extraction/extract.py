"""Resumable PDF extraction that retries each valid PDF across runs until it is fully read."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.fetches import is_successful
from erario.functions.pdf import pdf_text, validate_pdf
from erario.functions.text import file_name, is_blank
from erario.operators.joins import MAX_BROADCAST_ROWS, join_lookup, join_payloads
from erario.operators.ranking import last_per_key, with_row_number
from erario.plans.extraction.readers import NO_TEXT, READ, Reader, table_line_reader
from erario.plans.ingest.downloads import FETCH_ORDER
from erario.session import checkpoint_to_shared_dir, run_in_parallel
from erario.sources.append_log import AppendLog
from erario.sources.inputs import SCHEMAS

MAX_BATCHES = 32
_FILE_NAME_COLUMN = "pdf_source_file"


def _get_pending_pdfs(downloads: DataFrame, completed: DataFrame) -> DataFrame:
    """Return the latest valid download per file name, validating only files not ``completed``."""
    successful_downloads = downloads.filter(is_successful()).select(
        file_name("url").alias(_FILE_NAME_COLUMN), *FETCH_ORDER
    )
    candidates = checkpoint_to_shared_dir(
        join_lookup(
            successful_downloads,
            completed.select(_FILE_NAME_COLUMN).distinct(),
            _FILE_NAME_COLUMN,
            how="left_anti",
        )
    )
    files = join_payloads(
        downloads.select("download_id", "content"), candidates, "download_id"
    )
    # Avoid a filter here: predicate pushdown would move it to the scan and validate every download.
    valid_fetch_order = F.when(
        validate_pdf(F.col("content")) == "ok", F.struct(*FETCH_ORDER)
    )
    return (
        files.groupBy(_FILE_NAME_COLUMN)
        .agg(F.max(valid_fetch_order)["download_id"].alias("download_id"))
        .dropna()
    )


@dataclass(frozen=True)
class ExtractionPipeline:
    """Extracts text from PDFs and runs a reader on it, persisting both outputs under ``folder``."""

    spark: SparkSession
    folder: str
    reader: Reader = table_line_reader
    to_text: Callable[[Column], Column] = pdf_text
    pdfs_per_lot: int = 10_000

    @property
    def readings(self) -> AppendLog:
        """Log of PDF read attempts, each stored as a checkpoint with its ``outcome``."""
        schema = f"{SCHEMAS['extraction_checkpoints']}, outcome string"
        return AppendLog(self.spark, f"{self.folder}/readings", schema)

    @property
    def texts(self) -> AppendLog:
        """Log of extracted text per download. Each ``to_text`` function name gets its own log."""
        extractor_name = getattr(
            self.to_text, "__name__", type(self.to_text).__name__
        ).strip("<_>")
        schema = "download_id bigint, text string, lot int"
        return AppendLog(
            self.spark, f"{self.folder}/texts/{extractor_name}", schema, ["lot"]
        )

    def _lift_missing_texts(self, pending: DataFrame, downloads: DataFrame) -> None:
        extracted_ids = self.texts.read().select("download_id")
        missing_ids = checkpoint_to_shared_dir(
            pending.select("download_id").join(extracted_ids, "download_id", "anti")
        )
        if num_batches := min(
            math.ceil(missing_ids.count() / self.pdfs_per_lot), MAX_BATCHES
        ):
            files = join_payloads(
                downloads.select("download_id", "content"), missing_ids, "download_id"
            )
            batch_id = F.pmod(F.xxhash64("download_id"), F.lit(num_batches))
            text = self.to_text(F.col("content"))
            self.texts.append(files.withColumns({"text": text, "lot": batch_id}))

    def _read_lot(self, texts: DataFrame) -> None:
        results = texts.withColumn(
            "reading", self.reader(F.coalesce("text", F.lit("")))
        )
        has_no_text = F.isnull("text") | is_blank("text")
        columns = {
            "saved_at": F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()),
            "reply": F.col("reading.reply"),
            "outcome": F.when(has_no_text, NO_TEXT).otherwise(F.col("reading.outcome")),
        }
        self.readings.append(results.withColumns(columns))

    def read_pending(
        self, downloads: DataFrame, existing_checkpoints: DataFrame
    ) -> DataFrame:
        """Process the PDFs that are not in ``existing_checkpoints`` and have not been fully read.

        Text is persisted first, then read in parallel batches that are saved independently. A
        restart therefore reuses the extracted text and loses only unfinished batches. Returns all
        checkpoints, including the partial results of PDFs that were not fully read.
        """
        previous_attempts = self.readings.read()
        completed = existing_checkpoints.select(_FILE_NAME_COLUMN).union(
            previous_attempts.filter(F.col("outcome") == READ).select(_FILE_NAME_COLUMN)
        )
        checkpoint_ids = existing_checkpoints.select("checkpoint_id").union(
            previous_attempts.select("checkpoint_id")
        )
        next_id = (checkpoint_ids.agg(F.max("checkpoint_id")).first()[0] or 0) + 1
        unprocessed = checkpoint_to_shared_dir(_get_pending_pdfs(downloads, completed))
        pending = with_row_number(
            unprocessed, ["download_id"], "checkpoint_id", start=next_id
        )
        self._lift_missing_texts(pending, downloads)

        can_broadcast = pending.count() <= MAX_BROADCAST_ROWS
        texts = self.texts.read().join(
            pending.hint("broadcast" if can_broadcast else "shuffle_hash"),
            "download_id",
        )
        batch_tasks = {
            f"lot {batch_id}": partial(
                self._read_lot, texts.filter(F.col("lot") == batch_id)
            )
            for (batch_id,) in texts.select("lot").distinct().collect()
        }
        run_in_parallel(self.spark, batch_tasks)
        return existing_checkpoints.unionByName(self.readings.read().drop("outcome"))

    def outcomes(self) -> DataFrame:
        """Return the outcome and timestamp of the latest attempt for each PDF."""
        attempts = self.readings.read().drop("reply")
        return last_per_key(attempts, _FILE_NAME_COLUMN, ("saved_at", "checkpoint_id"))
