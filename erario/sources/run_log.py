"""An audit table of job runs and their outcomes, for schedulers and operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.frames import create_local_df
from erario.sources import paths
from erario.sources.tables import read_table, write_table

RUN_SCHEMA = "job string, started_at timestamp, ended_at timestamp, status string, problems string"


@contextmanager
def recorded_run(
    spark: SparkSession, warehouse_dir: str, job: str
) -> Iterator[list[str]]:
    """Log the enclosed block as a run, marked failed if it raises or adds to the yielded list."""
    errors: list[str] = []
    started_at = datetime.now(UTC)
    try:
        yield errors
    except BaseException as error:
        errors.append(f"{type(error).__name__}: {error}")
        raise
    finally:
        status = "failed" if errors else "succeeded"
        row = (job, started_at, datetime.now(UTC), status, "; ".join(errors))
        path = f"{warehouse_dir}/run_log/run_id={uuid.uuid4().hex}"
        write_table(create_local_df(spark, [row], RUN_SCHEMA), path)


def read_run_log(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return all logged runs."""
    path = f"{warehouse_dir}/run_log"
    schema = f"run_id string, {RUN_SCHEMA}"
    if not paths.exists(spark, path):
        return create_local_df(spark, [], schema)
    return read_table(spark, path, schema)


def last_run_failed(spark: SparkSession, warehouse_dir: str, job: str) -> bool:
    """Return whether the latest logged run of a job failed."""
    runs_df = read_run_log(spark, warehouse_dir).filter(F.col("job") == job)
    return runs_df.agg(F.max_by("status", "ended_at")).first()[0] == "failed"
