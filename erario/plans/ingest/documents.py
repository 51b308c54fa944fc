"""Link extraction, deduplicated landing and validation for PDF reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.fetches import content_size, is_successful
from erario.functions.links import extract_matching_links
from erario.functions.numbers import MEGABYTE
from erario.functions.pdf import validate_pdf
from erario.functions.text import file_name
from erario.operators.joins import join_lookup, join_payloads
from erario.plans.ingest.downloads import with_latest_download
from erario.session import checkpoint_to_shared_dir
from erario.sources.lake import PDF_PREFIX, pdf_key, store_documents

# URL suffix and path segment that identify a link to a published report.
REPORT_SUFFIX = ".pdf"
REPORT_FOLDER = "/sites/default/files/"


def extract_report_links(
    pages: DataFrame, suffix: str = REPORT_SUFFIX, substring: str = REPORT_FOLDER
) -> DataFrame:
    """Extract each page's distinct report links as absolute URLs, without a shuffle.

    Links are numbered in order of first appearance.
    """
    links = extract_matching_links(F.col("url"), F.col("html"), suffix, substring)
    return pages.select("page_id", F.posexplode(links).alias("place", "link")).select(
        "page_id",
        "link",
        (F.col("place") + 1).cast("bigint").alias("link_no"),
        file_name("link").alias("file_name"),
    )


def plan_landing(
    links: DataFrame, downloads: DataFrame, lake_objects: DataFrame
) -> DataFrame:
    """Assign each distinct link a status: ``cached``, ``not_fetched``, ``http_error`` or ``ok``.

    The lake stores one file per file name. For a name not yet in the lake, the first link with a
    successful download is ``ok`` and any later links are ``cached``.
    """
    first_seen = F.min(F.struct("page_id", "link_no")).alias("first_seen")
    distinct_links = links.groupBy(F.col("link").alias("url")).agg(first_seen)
    keyed_links = distinct_links.withColumn("output_key", pdf_key(file_name("url")))
    candidates = checkpoint_to_shared_dir(with_latest_download(keyed_links, downloads))
    landed_at = F.min("first_seen").alias("landed_at")
    first_successful = (
        candidates.filter(is_successful()).groupBy("output_key").agg(landed_at)
    )
    existing_files = lake_objects.filter(
        F.col("object_path").startswith(PDF_PREFIX)
    ).select(F.col("object_path").alias("output_key"), F.lit(True).alias("in_lake"))
    status = (
        F.when(F.col("in_lake") | (F.col("first_seen") > F.col("landed_at")), "cached")
        .when(F.col("download_id").isNull(), "not_fetched")
        .when(~is_successful(), "http_error")
        .otherwise("ok")
    )
    file_lookup = first_successful.join(existing_files, "output_key", "full")
    return join_lookup(candidates, file_lookup, "output_key").select(
        F.col("url").alias("link"),
        file_name("url").alias("file_name"),
        "output_key",
        status.alias("status"),
        F.when(status == "ok", F.col("download_id")).alias("download_id"),
    )


def land(plan: DataFrame, downloads: DataFrame, lake_dir: str) -> DataFrame:
    """Write the ``ok`` files from :func:`plan_landing` and add their ``size_bytes`` to the plan.

    Existing files are not overwritten, so a restart writes only the missing ones. Writes are lazy:
    they run when the returned report is evaluated.
    """
    plan = checkpoint_to_shared_dir(plan)
    is_ok = F.col("status") == "ok"
    files = join_payloads(
        downloads.select("download_id", "content"), plan.filter(is_ok), "download_id"
    )
    files_with_size = files.withColumn("size_bytes", content_size())
    stored = store_documents(files_with_size, lake_dir, PDF_PREFIX, replace=False)
    return plan.filter(~is_ok).unionByName(stored, allowMissingColumns=True)


def validate_pdfs(downloads: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the size and validation result of each successfully downloaded PDF.

    Any ``carry`` columns are passed through as the leading output columns.
    """
    return downloads.filter(is_successful()).select(
        *carry,
        "download_id",
        file_name("url").alias("file_name"),
        content_size().alias("size_bytes"),
        (content_size() / MEGABYTE).alias("size_mb"),
        validate_pdf(F.col("content")).alias("verdict"),
    )
