"""Test that every job with a SQL specification returns exactly the specified rows."""

import pytest

from erario.cli import discover_jobs
from erario.plans import specifications
from tests.support.tables import assert_same_rows, run_sql_spec


@pytest.mark.parametrize("name", sorted(specifications.names() & set(discover_jobs())))
def test_job_matches_sql_spec(spark, source_dir, name):
    assert_same_rows(
        discover_jobs()[name](spark, source_dir), run_sql_spec(source_dir, name)
    )
