"""Test the Spark session helpers and which session settings the jobs depend on."""

import subprocess
import sys
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from erario.cli import discover_jobs
from erario.session import new_scratch_dir, run_in_parallel, get_shared_dir
from erario.sources.lake import storable_name
from tests.support import brute_force
from tests.support.tables import assert_same_rows, run_sql_spec


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    scratch_dirs = {new_scratch_dir(spark, "job") for _ in range(2)}
    assert len(scratch_dirs) == 2
    assert all(path.startswith(get_shared_dir(spark)) for path in scratch_dirs)
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_dir(spark)


def test_run_in_parallel_waits_for_all_tasks_before_raising(spark):
    results = []
    tasks = {
        "fails": lambda: 1 / 0,
        "works": lambda: results.append(spark.range(9).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, tasks)
    assert results == [9]


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))

    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_pickled_task_runs_on_worker_without_package_installed():
    worker_script = "import pickle, sys; sys.modules['erario'] = None; pickle.load(sys.stdin.buffer)('..')"
    pickled_task = cloudpickle.dumps(storable_name)
    subprocess.run(
        [sys.executable, "-c", worker_script], input=pickled_task, check=True
    )


def test_results_are_independent_of_session_config(spark, configure, tricky_dir):
    configure(
        {
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.caseSensitive": "true",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    for job_name in (
        "fct_budget_execution",
        "dim_categories",
        "credit_numeric_summary",
        "catalog_packages",
        "stream_weekly_download_outcomes",
    ):
        assert_same_rows(
            discover_jobs()[job_name](spark, tricky_dir),
            run_sql_spec(tricky_dir, job_name),
        )
    expected_report = [
        row for row, _ in brute_force.ingested(tricky_dir, "ingest_budget_dumps")
    ]
    assert_same_rows(
        discover_jobs()["ingest_budget_dumps"](spark, tricky_dir), expected_report
    )
