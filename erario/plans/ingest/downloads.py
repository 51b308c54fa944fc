"""Join requested URLs to the download attempts in a fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.joins import join_lookup, salted_join
from erario.operators.ranking import last_per_key
from erario.session import checkpoint_to_shared_dir

# Attempts are logged late and out of order, so sort by timestamp and use the id only to break ties.
FETCH_ORDER = ("fetched_at", "download_id")


def with_latest_download(requested: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add the ``download_id`` and ``http_status`` of the latest attempt for each row's ``url``.

    There is no fallback to an older attempt if the latest failed. ``content`` is not read.
    """
    attempts = downloads.select("url", *FETCH_ORDER, "http_status").filter(
        F.col("url").isNotNull()
    )
    return join_lookup(
        requested, last_per_key(attempts, "url", FETCH_ORDER).drop("fetched_at"), "url"
    )


def resolve_downloads(requested: DataFrame, downloads: DataFrame) -> DataFrame:
    """Replace each ``url`` with its latest ``download_id``, if any, and checkpoint the result."""
    return checkpoint_to_shared_dir(
        with_latest_download(requested, downloads).drop("url", "http_status")
    )


def with_content(
    resolved: DataFrame, downloads: DataFrame, salt_column: str
) -> DataFrame:
    """Join ``http_status`` and ``content`` onto the fetched rows from :func:`resolve_downloads`.

    The join is salted by ``salt_column`` to spread rows that share a download across tasks.
    """
    contents = downloads.select("download_id", "http_status", "content")
    return salted_join(
        resolved.dropna(subset="download_id"), contents, "download_id", [salt_column]
    )
