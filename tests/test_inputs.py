"""Test that tables holding whole file contents are read with a small Parquet batch size."""

from functools import partial

import pytest

from erario.sources.inputs import read_input, stream_input

BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


@pytest.mark.parametrize("table", ["csv_downloads", "pdf_downloads"])
@pytest.mark.parametrize("read", [read_input, partial(stream_input, files_per_batch=1)])
def test_batch_size_is_reduced_only_for_fetch_logs(spark, sample_dir, read, table):
    session = spark.newSession()
    read(session, sample_dir, "raw_budget_credits_int")
    assert session.conf.get(BATCH_SIZE_KEY) == "4096"
    read(session, sample_dir, table)
    assert session.conf.get(BATCH_SIZE_KEY) == "128"


def test_user_configured_batch_size_is_preserved(spark, sample_dir):
    session = spark.newSession()
    session.conf.set(BATCH_SIZE_KEY, "1000")
    read_input(session, sample_dir, "pdf_downloads")
    assert session.conf.get(BATCH_SIZE_KEY) == "1000"
