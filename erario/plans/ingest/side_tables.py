"""Auxiliary source tables that analysts query alongside the warehouse. No model depends on them.

Schemas are inferred rather than declared. Each table uses the most common header in its dataset
family, with types that fit all of its values. Other fields go into the ``other_fields`` map.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.frames import cached, union_all
from erario.operators.inference import with_inferred_types
from erario.plans.ingest import csv_files, datasets, families
from erario.session import run_in_parallel
from erario.sources.lake import source_table_path
from erario.sources.tables import write_table

# Dataset name prefixes for five-year budget plans, historical execution by unit and the agency list.
SIDE_TABLES = {
    "raw_presupuesto": ("presupuesto_",),
    "raw_historico": ("historial", "historico"),
    "raw_organismos": ("organismos",),
}


def get_most_common_columns(files: DataFrame) -> list[str]:
    """Return the distinct, non-blank, non-reserved columns of the most common parsed header."""
    header_counts = (
        files.filter(csv_files.is_ok())
        .groupBy(families.normalized_header_names().alias("names"))
        .count()
    )
    most_common = header_counts.orderBy(F.desc("count"), "names").first()
    names = dict.fromkeys(most_common["names"] if most_common else [])
    return [
        name for name in names if name.strip() and name not in families.RESERVED_NAMES
    ]


def list_dataset_urls(
    manifest: DataFrame, resources: DataFrame, datastore_url: str
) -> DataFrame:
    """Return ``dataset_name`` and ``url`` for the manifest entries and catalog resources.

    Resource names are not unique, so each is suffixed with its package name and resource ID.
    """
    qualified_name = F.format_string(
        "%s (%s/%s)", "resource_name", "package_name", "resource_id"
    )
    sources = (
        datasets.select_budget_dumps(manifest, datastore_url),
        datasets.select_portal_files(manifest),
        datasets.select_catalog_dumps(resources).withColumn(
            "dataset_name", qualified_name
        ),
    )
    return union_all(df.select("dataset_name", "url") for df in sources)


def land_tables(
    dataset_urls: DataFrame, downloads: DataFrame, lake_dir: str
) -> dict[str, str]:
    """Write one table per family from the valid :func:`list_dataset_urls` files; return the paths."""
    prefixes = [prefix for family in SIDE_TABLES.values() for prefix in family]
    fetched = families.fetch_family_downloads(dataset_urls, downloads, prefixes)

    def land_table(table_name: str) -> str:
        path = source_table_path(lake_dir, table_name)
        family_downloads = fetched.filter(
            families.is_family_member(SIDE_TABLES[table_name])
        )
        with cached(csv_files.parse(family_downloads)) as files:
            columns = get_most_common_columns(files)
            write_table(
                with_inferred_types(
                    families.align_records_with_extras(files, columns), columns
                ),
                path,
            )
        return path

    return run_in_parallel(
        dataset_urls.sparkSession,
        {name: partial(land_table, name) for name in SIDE_TABLES},
    )
