"""Column expressions over the fetch log (``http_status``, ``content``, ``fetched_at``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HTTP_FORBIDDEN = 403
WEEKLY_RUN_HOUR = 6


def is_successful() -> Column:
    """Check whether the response has a 2xx status; false if there was no response."""
    return F.coalesce(F.col("http_status").between(200, 299), F.lit(False))


def content_size() -> Column:
    """Return the size of the response body in bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")


def run_week_start() -> Column:
    """Return the start date of the fetch's weekly run. Runs start on Monday at 06:00 UTC."""
    shifted_date = (
        F.col("fetched_at") - F.expr(f"INTERVAL {WEEKLY_RUN_HOUR} HOURS")
    ).cast("date")
    return F.date_sub(shifted_date, F.weekday(shifted_date))
