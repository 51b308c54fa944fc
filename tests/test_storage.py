"""Tests for upsert tables, append logs, and data lake file naming and listing."""

import pytest

from erario.frames import create_local_df
from erario.plans.ingest import jobs
from erario.sources.append_log import AppendLog
from erario.sources.lake import column_names, storable_name
from erario.sources.lake_listing import read_footers
from erario.sources.upserts import UpsertTable
from tests.support.tables import read_lake_files

SCHEMA = "key string, value int"


def read_sorted_rows(table: UpsertTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()), key=str)


def test_upsert_replaces_all_rows_for_matching_keys_before_and_after_compaction(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=2)
    commits = [
        [("a", 1), ("a", 1), ("b", 1), (None, 1)],
        [("a", 2), ("c", 2), ("c", 3)],
        [("c", 4)],
        [("b", 5), ("b", 6)],
        [],
        [("a", 7)],
    ]
    expected = []
    assert read_sorted_rows(table) == expected
    for commit_id, rows in enumerate(commits):
        table.upsert(create_local_df(spark, rows, SCHEMA), commit_id)
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert read_sorted_rows(table) == sorted(expected, key=str)
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 3
    assert [int(folder.split("/")[-1][:12]) for folder in table.obsolete_folders()] == [
        0,
        1,
        2,
    ]


def test_incomplete_and_replayed_commits_are_ignored(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_local_df(spark, [("a", 1)], SCHEMA), 0)
    uncommitted_writer = create_local_df(spark, [("a", 2), ("b", 2)], SCHEMA).write
    uncommitted_writer = uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{tmp_path}/{1:012d}-changes")
    assert read_sorted_rows(table) == [("a", 1)]

    for value in (3, 4):
        table.upsert(create_local_df(spark, [("a", value)], SCHEMA), 1)
        assert read_sorted_rows(table) == [("a", 3)]


@pytest.mark.parametrize(
    "name", ["Tomo IV.pdf", "obras&equipos%20ñ.pdf", "a..b", "x" * 255]
)
def test_valid_file_names_are_unchanged(name):
    assert storable_name(name) == name


def test_invalid_file_names_are_sanitized_without_collisions():
    names = [
        "",
        ".",
        "..",
        "../a",
        "a/b",
        "a_b/",
        "a:b",
        "a\x00b",
        "ñ" * 200,
        "ñ" * 201,
    ]
    sanitized_names = set(map(storable_name, names))
    assert len(sanitized_names) == len(names)
    assert all(
        storable_name(name) == name and name not in names for name in sanitized_names
    )


def test_column_names_are_made_unique():
    assert column_names(["a", "A", "", "a_2", "column_3"]) == [
        "a",
        "A_2",
        "column_3",
        "a_2_4",
        "column_3_5",
    ]


def test_lake_listing_returns_written_object_keys(spark, tricky_dir, tmp_path):
    lake_dir = tmp_path / "lago de datos"
    assert jobs.lake_listing(spark, str(lake_dir)).isEmpty()
    jobs.ingest_pdf_documents(spark, tricky_dir, str(lake_dir))
    (lake_dir / "raw/pdfs/_viejos").mkdir()
    (lake_dir / "raw/pdfs/_viejos/.vacío.pdf").touch()
    listing = (
        jobs.lake_listing(spark, str(lake_dir))
        .select("object_path", "size_bytes")
        .collect()
    )
    assert dict(listing) == {
        key: len(data) for key, data in read_lake_files(lake_dir).items()
    }
    assert "raw/pdfs/ñ & b.pdf" in dict(listing)


def test_file_deleted_after_listing_returns_error_row(spark, tmp_path):
    listing_df = create_local_df(
        spark, [("raw/a", "raw/a")], "object_path string, stored_path string"
    )
    assert "No such file" in read_footers(listing_df, str(tmp_path)).first().error


def test_append_log_reads_only_committed_appends(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), SCHEMA, partition_by=["value"])
    assert log.read().isEmpty()
    for rows in ([("a", 1)], [], [("a", 1), ("b", 2)]):
        log.append(create_local_df(spark, rows, SCHEMA))
    uncommitted_writer = create_local_df(spark, [("c", 3)], SCHEMA).write.partitionBy(
        "value"
    )
    uncommitted_writer = uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{tmp_path}/commit=stopped")
    assert sorted(map(tuple, log.read().collect())) == [("a", 1), ("a", 1), ("b", 2)]
