"""Test that the CSV ingest jobs report every requested dataset and land exactly the valid ones."""

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from erario.plans.ingest import jobs
from erario.sources.lake import column_names, storable_name
from erario.sources.task_files import OutputFolder
from tests.support import brute_force
from tests.support.tables import assert_same_rows, read_lake_files, write_source_tables
from tests.support.tricky_rows import at_hour, reply, make_resource

INGEST_JOBS = [
    "ingest_catalog_csv",
    "ingest_portal_csv",
    "ingest_catalog_datastore",
    "ingest_budget_dumps",
]
ARROW_TYPES = {
    "bigint": "int64",
    "double": "double",
    "decimal_comma": "double",
    "string": "string",
}


def to_storage_key(output_key: str) -> str:
    *prefix_parts, name = output_key.split("/", 2)
    return "/".join([*prefix_parts, storable_name(name)])


@pytest.mark.parametrize("job", INGEST_JOBS)
def test_report_and_landed_files_match_reference(spark, source_dir, tmp_path, job):
    report_df = getattr(jobs, job)(spark, source_dir, str(tmp_path))
    assert_same_rows(
        report_df, [row for row, _ in brute_force.ingested(source_dir, job)]
    )

    expected_files = {
        to_storage_key(row["output_key"]): f
        for row, f in brute_force.get_landed_files(source_dir, job)
    }
    assert read_lake_files(tmp_path).keys() == expected_files.keys()
    for key, file in expected_files.items():
        table = pq.read_table(tmp_path / key)
        assert table.column_names == column_names(file.header)
        assert [str(dtype) for dtype in table.schema.types] == [
            ARROW_TYPES[t] for t in file.kinds
        ]
        assert [column.to_pylist() for column in table.columns] == file.typed_columns()


def test_spark_reads_landed_file_with_blank_and_duplicate_headers(
    spark, tricky_dir, tmp_path
):
    jobs.ingest_budget_dumps(spark, tricky_dir, str(tmp_path))
    landed_df = spark.read.parquet(f"{tmp_path}/raw/transparency/organismos.parquet")
    assert landed_df.columns[7:10] == ["column_8", "AÑO", "año_10"]
    assert [row["entero"] for row in landed_df.collect()] == [
        7,
        -7,
        -(2**63),
        9007199254740993,
    ]


def test_rerun_overwrites_files_unless_download_is_invalid(spark, tmp_path):
    manifest = [("serie", "portal", None, "url", None)]
    attempts = [(200, b"a\n1\n2\n"), (200, b"b\nx\n"), (200, b'c\n"')]
    for count, expected in enumerate(
        [{"a": [1, 2]}, {"b": ["x"]}, {"b": ["x"]}], start=1
    ):
        downloads = [
            (n, "url", at_hour(n), *attempt)
            for n, attempt in enumerate(attempts[:count])
        ]
        source = write_source_tables(
            tmp_path / str(count), dataset_manifest=manifest, csv_downloads=downloads
        )
        assert jobs.ingest_portal_csv(spark, source, f"{tmp_path}/lake").count() == 1
        assert (
            pq.read_table(tmp_path / "lake/raw/transparency/serie.parquet").to_pydict()
            == expected
        )


def test_writes_one_file_per_dataset_for_shared_url(spark, tmp_path):
    manifest = [(f"serie{n}", "portal", None, "url", None) for n in range(500)]
    downloads = [(1, "url", at_hour(0), 200, b"a\n1\n")]
    source = write_source_tables(
        tmp_path / "source", dataset_manifest=manifest, csv_downloads=downloads
    )
    report_df = jobs.ingest_portal_csv(spark, source, str(tmp_path))
    assert (
        report_df.filter("status = 'ok'").count()
        == len(read_lake_files(tmp_path))
        == 500
    )


def test_keeps_latest_download_on_output_key_collision(spark, tmp_path):
    packages = [
        {
            "name": f"p{n}{suffix}",
            "resources": [make_resource(resource_id, f"url{n}{suffix}")],
        }
        for n in range(20)
        for suffix, resource_id in [("", "b_c"), ("_b", "c")]
    ]
    urls = [package["resources"][0]["url"] for package in packages]
    downloads = [
        (n, url, at_hour(0), 200, f"n\n{n}\n".encode()) for n, url in enumerate(urls)
    ]
    responses = [(1, at_hour(0), reply(*packages))]
    source = write_source_tables(
        tmp_path / "source", catalog_replies=responses, csv_downloads=downloads
    )
    report_df = jobs.ingest_catalog_csv(spark, source, str(tmp_path))
    assert report_df.filter("status = 'ok'").count() == 40
    for n in range(20):
        table = pq.read_table(tmp_path / f"raw/ckan/p{n}_b_c.parquet")
        assert table.to_pydict() == {"n": [2 * n + 1]}


def test_task_retries_after_partial_writes_are_idempotent(
    spark, sample_dir, tmp_path, monkeypatch
):
    report_df = jobs.ingest_budget_dumps(spark, sample_dir, f"{tmp_path}/calm")
    original_put = OutputFolder.put

    def put_failing_first_attempt(folder, name, content):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        original_put(folder, name, b"half a file" if is_first_attempt else content)
        if is_first_attempt:
            (tmp_path / "lost").touch()
            folder.store.open_output_stream(f"{folder.drafts}/abandoned").close()
            raise InterruptedError

    monkeypatch.setattr(OutputFolder, "put", put_failing_first_attempt)
    assert_same_rows(
        jobs.ingest_budget_dumps(spark, sample_dir, f"{tmp_path}/rough"), report_df
    )
    assert read_lake_files(tmp_path / "rough") == read_lake_files(tmp_path / "calm")
    assert (tmp_path / "lost").exists()
    assert {folder.name for folder in (tmp_path / "rough").iterdir()} == {
        "raw",
        "reports",
    }


def test_ingests_dump_from_custom_base_url(spark, tmp_path):
    manifest = [("serie", "dump", "r7", None, None)]
    downloads = [
        (
            1,
            "https://otro.example/dump/r7?bom=True&format=csv",
            at_hour(0),
            200,
            b"a\n1\n",
        )
    ]
    source = write_source_tables(
        tmp_path / "source", dataset_manifest=manifest, csv_downloads=downloads
    )
    assert jobs.ingest_budget_dumps(spark, source).first().status == "not_fetched"
    jobs.ingest_budget_dumps(spark, source, str(tmp_path), "https://otro.example/dump")
    assert list(read_lake_files(tmp_path)) == ["raw/transparency/serie.parquet"]


def test_report_and_listing_map_unsafe_keys_to_stored_paths(spark, tmp_path):
    names = ["x:y", "a/b", "ñ" * 200, "llano"]
    manifest = [(name, "portal", None, "url", None) for name in names]
    downloads = [(1, "url", at_hour(0), 200, b"a\n1\n")]
    source = write_source_tables(
        tmp_path / "source", dataset_manifest=manifest, csv_downloads=downloads
    )
    jobs.ingest_portal_csv(spark, source, str(tmp_path))
    report_df = spark.read.parquet(f"{tmp_path}/reports/ingest_portal_csv")
    path_by_key = dict(report_df.select("output_key", "stored_path").collect())
    assert set(path_by_key) == {f"raw/transparency/{name}.parquet" for name in names}
    assert set(path_by_key.values()) == set(read_lake_files(tmp_path))
    listing_df = jobs.lake_listing(spark, str(tmp_path))
    assert (
        dict(listing_df.select("object_path", "stored_path").collect()) == path_by_key
    )


def test_credit_dumps_are_staged_from_raw_tables(spark, source_dir, tmp_path):
    expected = brute_force.stage_credit_dumps(source_dir)
    staged_df = jobs.credit_dumps_to_staging(spark, source_dir, str(tmp_path))
    assert_same_rows(staged_df, expected, tolerance=0)
    assert {path.split("/")[-2] for path in staged_df.inputFiles()} == {
        "raw_budget_credits_int",
        "raw_budget_credits_str",
        "raw_budget_credits_2021",
    }
