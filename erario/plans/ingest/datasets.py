"""Land CSV datasets in the lake as typed Parquet files.

Each ingest combines a DataFrame of requested datasets with a type inference strategy. The DataFrame
holds any metadata columns, followed by the destination ``output_key`` and the source ``url``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.frames import force_evaluation
from erario.functions.csv_text import stored_type
from erario.plans.ingest import csv_files
from erario.plans.ingest.catalog import build_dump_url
from erario.plans.ingest.downloads import resolve_downloads, with_content
from erario.session import checkpoint_to_shared_dir
from erario.sources.lake import (
    MANIFEST_PREFIX,
    dataset_key,
    report_path,
    store_datasets,
)
from erario.sources.tables import write_table


def select_catalog_files(resources: DataFrame) -> DataFrame:
    """Select the catalogue's CSV resources with their direct URLs."""
    return resources.select("package_name", "resource_id", "output_key", "url")


def select_catalog_dumps(resources: DataFrame) -> DataFrame:
    """Select the catalogue's CSV resources, using the dump URL where the datastore is active."""
    metadata_columns = ("package_name", "resource_id", "resource_name", "via_datastore")
    return resources.select(
        *metadata_columns, "output_key", F.col("download_url").alias("url")
    )


def select_portal_files(manifest: DataFrame) -> DataFrame:
    """Select the manifest entries hosted on the transparency portal."""
    return manifest.filter(F.col("channel") == "portal").select(
        "dataset_name",
        dataset_key(MANIFEST_PREFIX, "dataset_name").alias("output_key"),
        "url",
    )


def select_budget_dumps(manifest: DataFrame, datastore_url: str) -> DataFrame:
    """Select the manifest's named budget datasets with their datastore dump URLs."""
    return manifest.filter(F.col("channel") == "dump").select(
        "dataset_name",
        dataset_key(MANIFEST_PREFIX, "dataset_name").alias("output_key"),
        build_dump_url("resource_id", datastore_url).alias("url"),
    )


@dataclass(frozen=True)
class DatasetIngest:
    """A CSV ingest, defined by its report name, lake prefix and type inference strategy.

    ``details`` are extra report columns derived from a file's ``header``, ``kinds`` and ``cells``.
    """

    name: str
    prefix: str
    typing: Callable[[DataFrame], DataFrame]
    details: Mapping[str, Column] = field(default_factory=dict)

    def land(
        self, requested: DataFrame, downloads: DataFrame, lake_dir: str
    ) -> DataFrame:
        """Write the latest download of each requested dataset, if valid, and return the report.

        Downloads are resolved from the log's metadata columns, so only the selected ones are
        parsed. The report written to the lake also includes each file's ``stored_path``.
        """
        resolved = resolve_downloads(requested, downloads)
        missing = resolved.filter(F.isnull("download_id")).withColumn(
            "status", F.lit("not_fetched")
        )
        stored = self._store(resolved, downloads, lake_dir)
        column_types = F.when(
            csv_files.is_ok(), F.array_join(F.transform("kinds", stored_type), ",")
        )
        result_columns = (
            "status",
            "row_count",
            "column_count",
            column_types.alias("column_types"),
        )
        files = stored.unionByName(missing, allowMissingColumns=True)
        report = files.select(
            *resolved.columns, *result_columns, *self.details, "stored_path"
        )
        report = write_table(report, report_path(lake_dir, self.name))

        to_rewrite = _resolve_key_collisions(report)
        if not to_rewrite.isEmpty():
            force_evaluation(
                self._store(checkpoint_to_shared_dir(to_rewrite), downloads, lake_dir)
            )
        return report.drop("stored_path")

    def _store(
        self, resolved: DataFrame, downloads: DataFrame, lake_dir: str
    ) -> DataFrame:
        files = self.typing(
            csv_files.parse(with_content(resolved, downloads, "output_key"))
        )
        return store_datasets(
            files.withColumns(dict(self.details)), lake_dir, self.prefix
        )


def _resolve_key_collisions(report: DataFrame) -> DataFrame:
    """Return the highest ``download_id`` for each ``output_key`` written by multiple downloads.

    For example, package ``a_b`` with resource ``c`` collides with package ``a`` with resource
    ``b_c``. Rewriting the selected download makes the output independent of task completion order.
    """
    return (
        report.filter(csv_files.is_ok())
        .groupBy("output_key")
        .agg(
            F.min("download_id").alias("least"),
            F.max("download_id").alias("download_id"),
        )
        .filter(F.col("least") < F.col("download_id"))
        .drop("least")
    )
