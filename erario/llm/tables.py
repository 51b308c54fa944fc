"""Readers for the corpus tables in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.operators.joins import repartition_if_underutilized
from erario.sources.inputs import input_path


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``embeddings`` or ``conversations`` using the schema of its files."""
    return spark.read.parquet(input_path(source_dir, table))


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it has too few files to use all cores."""
    return repartition_if_underutilized(
        read_table(spark, source_dir, "documents"), "doc_id"
    )
