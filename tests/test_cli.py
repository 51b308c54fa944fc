"""Test the command-line interface."""

from pathlib import Path

import pytest

from erario import cli
from tests.support.tables import write_source_tables


def test_output_option_writes_result(spark, tricky_dir, tmp_path):
    options = [
        "--source-dir",
        tricky_dir,
        "--year",
        "1999",
        "--output",
        f"{tmp_path}/top",
    ]
    assert cli.main(["top_funded_agencies", *options]) == 0
    assert [
        row["inciso"] for row in spark.read.parquet(f"{tmp_path}/top").collect()
    ] == [101]


def test_exit_code_reflects_check_results(spark, tricky_dir, tmp_path):
    for source_dir, exit_code in [
        (tricky_dir, 1),
        (write_source_tables(tmp_path / "empty"), 0),
    ]:
        options = [
            "--source-dir",
            source_dir,
            "--warehouse-dir",
            f"{tmp_path}/warehouse",
        ]
        assert cli.main(["build_and_test_warehouse", *options]) == exit_code
        assert cli.main(["check_warehouse", *options]) == exit_code


def test_passes_flags_and_spark_conf_to_job(spark, tmp_path, capsys):
    (tmp_path / "notas.csv").write_text(
        'nota,monto\n"dos\nlíneas","1,5"\n', encoding="utf-8"
    )
    options = ["--csv-path", f"{tmp_path}/notas.csv", "--table", "notas"]
    assert (
        cli.main(["import_csv_table", *options, "--conf", "erario.test.note=a=b"]) == 0
    )
    assert "|dos\\nlíneas|  1.5|" in capsys.readouterr().out
    assert spark.conf.get("erario.test.note") == "a=b"
    with pytest.raises(ValueError, match="open at the end of a line"):
        cli.main(["import_csv_table", *options, "--split-lines"])


@pytest.mark.parametrize(
    "command",
    ["fact_summary", "no_such_job", "fact_summary --source-dir x --conf no_value"],
)
def test_invalid_command_exits_with_usage_error(command):
    with pytest.raises(SystemExit, match="2"):
        cli.main(command.split())


def test_every_job_is_documented():
    job_docs = (Path(cli.__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in job_docs] == []
