"""Summarize the lake's contents and reconcile them against the expected datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.frames import create_local_df
from erario.functions.numbers import KILOBYTE, MEGABYTE
from erario.functions.text import file_name
from erario.operators.ranking import concat_top_k_labels
from erario.sources.lake import (
    CATALOG_PREFIX,
    MANIFEST_PREFIX,
    RAW_PREFIXES,
    dataset_key,
)

MAX_SAMPLE_FILES = 5


def filter_files_by_prefix(objects: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Keep files at any depth under ``prefixes`` and add ``prefix``; drop directory markers."""
    path = F.col("object_path")
    matched_prefix = F.coalesce(
        *[F.when(path.startswith(prefix), prefix) for prefix in prefixes]
    )
    return objects.withColumn("prefix", matched_prefix).filter(
        matched_prefix.isNotNull() & ~path.endswith("/")
    )


def build_inventory(
    objects: DataFrame, prefixes: Sequence[str] = RAW_PREFIXES
) -> DataFrame:
    """Return the file count, total size and first few files by path for each prefix.

    Empty prefixes are included.
    """
    files = filter_files_by_prefix(objects, prefixes)
    totals = files.groupBy("prefix").agg(
        F.count("*").alias("file_count"),
        (F.sum("size_bytes") / MEGABYTE).alias("total_mb"),
    )
    size_kb = F.rint(F.col("size_bytes") / KILOBYTE).cast("bigint")
    label = F.format_string("%s (%d KB)", file_name("object_path"), size_kb)
    sample_files = concat_top_k_labels(
        files, "prefix", ["object_path"], MAX_SAMPLE_FILES, label, "first_files"
    )
    return (
        create_local_df(
            objects.sparkSession, [(prefix,) for prefix in prefixes], "prefix string"
        )
        .join(totals.join(sample_files, "prefix"), "prefix", "left")
        .fillna({"file_count": 0, "total_mb": 0.0, "first_files": ""})
        .withColumn(
            "more_files", F.greatest(F.col("file_count") - MAX_SAMPLE_FILES, F.lit(0))
        )
    )


def find_landing_gaps(
    resources: DataFrame, manifest: DataFrame, objects: DataFrame
) -> DataFrame:
    """Classify each expected or actual dataset path as ``landed``, ``missing`` or ``unlisted``."""
    manifest_keys = manifest.select(dataset_key(MANIFEST_PREFIX, "dataset_name"))
    expected_keys = (
        resources.select("output_key").union(manifest_keys).toDF("object_path")
    )
    expected = expected_keys.withColumn("is_expected", F.lit(True))
    actual = filter_files_by_prefix(objects, (CATALOG_PREFIX, MANIFEST_PREFIX)).select(
        "object_path", F.lit(False).alias("is_expected"), "size_bytes"
    )
    state = (
        F.when(F.bool_and("is_expected"), "missing")
        .when(F.bool_or("is_expected"), "landed")
        .otherwise("unlisted")
    )
    return (
        expected.unionByName(actual, allowMissingColumns=True)
        .groupBy("object_path")
        .agg(state.alias("state"), F.max("size_bytes").alias("size_bytes"))
    )
