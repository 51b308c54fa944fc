"""Extract current packages and their CSV resources from open-data catalogue responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.frames import with_columns_no_inline
from erario.functions.json_text import parse_json_strict
from erario.operators.ranking import last_per_key
from erario.sources.lake import CATALOG_PREFIX, dataset_key

# Dump URLs have the form <DATASTORE_URL>/<resource id><DUMP_PARAMETERS>.
DATASTORE_URL = "https://catalogo.example/datastore/dump"
DUMP_PARAMETERS = "?bom=True&format=csv"

RESOURCE_SCHEMA = "struct<id: string, format: string, url: string, name: string, datastore_active: string>"
PACKAGE_SCHEMA = (
    f"struct<name: string, title: string, resources: array<{RESOURCE_SCHEMA}>>"
)
# Read packages as raw JSON strings first, so a malformed field in one cannot null out the others.
RESPONSE_SCHEMA = "struct<result: struct<results: array<string>>>"

# A response may list a package twice; the later array position breaks the tie.
VERSION_ORDER = ("fetched_at", "reply_id", "place")
SHORT_TITLE_WIDTH = 60


def build_dump_url(resource_id: Column | str, datastore_url: str) -> Column:
    """Build the datastore URL of a resource's CSV dump, or null if the id is null."""
    return F.concat(
        F.lit(datastore_url.rstrip("/") + "/"), resource_id, F.lit(DUMP_PARAMETERS)
    )


def _select_latest_versions(responses: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` from each package's latest version, projecting them before the shuffle."""
    packages = parse_json_strict("body", RESPONSE_SCHEMA)["result"]["results"]
    raw_packages = responses.select(
        "fetched_at", "reply_id", F.posexplode(packages).alias("place", "text")
    )
    versions = (
        with_columns_no_inline(
            raw_packages, {"package": F.from_json("text", PACKAGE_SCHEMA)}
        )
        .select(
            F.col("package.name").alias("package_name"), *VERSION_ORDER, "package.*"
        )
        .filter(F.col("package_name").isNotNull())
        .select("package_name", *VERSION_ORDER, *columns)
    )
    return last_per_key(versions, "package_name", VERSION_ORDER).drop(
        "fetched_at", "place"
    )


def get_latest_packages(responses: DataFrame) -> DataFrame:
    """Return each package's latest version with its short title, resource count and formats."""
    resources = F.coalesce("resources", F.array())
    formats = F.transform(resources, lambda resource: resource["format"])
    return _select_latest_versions(
        responses,
        F.substring("title", 1, SHORT_TITLE_WIDTH).alias("short_title"),
        F.size(resources).cast("bigint").alias("resource_count"),
        F.array_join(formats, ", ", null_replacement="?").alias("formats"),
    )


def get_latest_csv_lists(responses: DataFrame) -> DataFrame:
    """Return each package's latest version with its fetchable CSV ``resources``.

    Supports both batch and streaming input.
    """

    def is_fetchable_csv(resource: Column) -> Column:
        is_csv = resource["format"].rlike(r"(?i)\Acsv\z")
        return is_csv & (resource["url"] != "") & resource["id"].isNotNull()

    return _select_latest_versions(
        responses, F.filter("resources", is_fetchable_csv).alias("resources")
    )


def flatten_resources(
    csv_lists: DataFrame, datastore_url: str = DATASTORE_URL
) -> DataFrame:
    """Explode to one row per package and resource id; empty packages get one row with a null id."""
    exploded = csv_lists.select(
        "package_name",
        "reply_id",
        F.posexplode_outer("resources").alias("place", "resource"),
    )
    resources = exploded.groupBy(
        "package_name", "reply_id", F.col("resource.id").alias("resource_id")
    ).agg(F.max_by("resource", "place").alias("resource"))
    via_datastore = F.col("resource.datastore_active").eqNullSafe("true")
    url = F.col("resource.url")
    dump_url = build_dump_url("resource_id", datastore_url)
    dataset_name = F.concat("package_name", F.lit("_"), "resource_id")
    return resources.select(
        "package_name",
        "resource_id",
        F.coalesce("resource.name", F.lit("unknown")).alias("resource_name"),
        url,
        via_datastore.alias("via_datastore"),
        F.when(via_datastore, dump_url).otherwise(url).alias("download_url"),
        dataset_key(CATALOG_PREFIX, dataset_name).alias("output_key"),
        "reply_id",
    )


def get_csv_resources(
    responses: DataFrame, datastore_url: str = DATASTORE_URL
) -> DataFrame:
    """Return the current CSV resources with their download URLs and lake output keys."""
    resources = flatten_resources(get_latest_csv_lists(responses), datastore_url)
    return resources.filter(F.col("resource_id").isNotNull()).drop("reply_id")


def count_resources(responses: DataFrame) -> DataFrame:
    """Return one row of package and CSV resource counts, split into dumps and direct downloads."""
    resource_count = F.count("resource_id")
    dump_count = F.count_if("via_datastore")
    return flatten_resources(get_latest_csv_lists(responses)).agg(
        F.count_distinct("package_name").alias("package_count"),
        resource_count.alias("csv_resource_count"),
        dump_count.alias("datastore_count"),
        (resource_count - dump_count).alias("direct_count"),
    )
