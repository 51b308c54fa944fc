"""Test PDF extraction, checkpoint consolidation and upserts into the stored records.

All reports and model responses in this module are synthetic test data.
"""

import json
import random
import re
import zlib
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from erario.frames import create_local_df
from erario.functions.json_text import parse_string_records
from erario.functions.pdf import pdf_text, extract_pdf_text
from erario.plans.extraction import extract, jobs
from erario.plans.extraction.checkpoints import RAW_COLUMNS
from erario.plans.extraction.readers import (
    make_language_model_reader,
    build_reader_result,
)
from erario.sources.inputs import SCHEMAS, read_input
from erario.sources.upserts import UpsertTable
from tests.support import brute_force
from tests.support.tables import (
    append_parquet_file,
    assert_same_rows,
    get_final_plan,
    read_input_rows,
    run_sql_spec,
    write_source_tables,
)
from tests.support.tricky_rows import REPORT_PDF, at_hour, make_pdf


def test_consolidation_returns_numeric_fields_and_stores_strings(
    spark, source_dir, tmp_path
):
    records = brute_force.consolidate_checkpoints(source_dir)
    for _ in range(2):
        actual_df = jobs.consolidate_extraction_checkpoints(
            spark, source_dir, str(tmp_path)
        )
    assert_same_rows(
        actual_df, list(map(brute_force.with_numbers, records)), tolerance=0
    )

    stored_df = spark.read.parquet(f"{tmp_path}/processed/pdf_extractions/consolidated")
    assert ", ".join(map(" ".join, stored_df.dtypes)) == SCHEMAS["raw_pdf_extractions"]
    assert_same_rows(
        stored_df, [{name: row[name] for name in RAW_COLUMNS} for row in records]
    )


def test_fuzzed_responses_match_python_json_parser(spark):
    valid_json = '[{"a": -1.50e3, "b": "x\\"1"}, {"a": null, "c": [1, {"a": 2}], "b": true}, {"a": "7"}]'
    rng = random.Random(11)

    def mutate_json() -> str:
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice([*'"\\,:[]{}0-e ', ""])
            text = text[:position] + inserted + text[position + rng.randint(0, 2) :]
        return text

    responses_df = create_local_df(
        spark, [(mutate_json(),) for _ in range(5000)], "reply string"
    )
    for response, records in responses_df.select(
        "reply", parse_string_records("reply", ["a", "b"])
    ).collect():
        actual = records and [record.asDict() for record in records]
        assert actual == brute_force.parse_reply_records(response, ("a", "b")), response


def test_merge_upserts_by_pdf_and_is_idempotent(spark, source_dir, tmp_path):
    existing = read_input_rows(source_dir, "raw_pdf_extractions")
    existing = [
        dict(r, pdf_source_file=brute_force.strip(r["pdf_source_file"]))
        for r in existing
    ]
    updates = [
        {name: r[name] for name in RAW_COLUMNS}
        for r in brute_force.consolidate_checkpoints(source_dir)
    ]
    existing_pdfs, updated_pdfs = (
        {row["pdf_source_file"] for row in rows} for rows in (existing, updates)
    )
    expected = [
        dict(r, origin="kept")
        for r in existing
        if r["pdf_source_file"] not in updated_pdfs
    ]
    expected += [
        dict(
            row,
            origin=(
                "replaced" if row["pdf_source_file"] in existing_pdfs else "inserted"
            ),
        )
        for row in updates
    ]

    first_run_df = jobs.merge_extraction_checkpoints(spark, source_dir, str(tmp_path))
    assert_same_rows(
        first_run_df, list(map(brute_force.with_numbers, expected)), tolerance=0
    )
    rerun_df = jobs.merge_extraction_checkpoints(spark, source_dir, str(tmp_path))
    assert_same_rows(rerun_df.drop("origin"), first_run_df.drop("origin"), tolerance=0)

    path = f"{tmp_path}/processed/pdf_extractions/records"
    table = UpsertTable(
        spark, path, SCHEMAS["raw_pdf_extractions"], ["pdf_source_file"]
    )
    assert_same_rows(
        table.read(), [{name: row[name] for name in RAW_COLUMNS} for row in expected]
    )


def test_merge_uses_skew_join_for_hot_key(spark, split_small_skew, tmp_path):
    existing = [
        ("1", "Faros", None, str(n), "2011", f"{n % 3 // 2 * n}.pdf")
        for n in range(60_000)
    ]
    checkpoints = [(1, "5.pdf", at_hour(0), '[{"fiscal_year": 2011}]')]
    source = write_source_tables(
        tmp_path, raw_pdf_extractions=[], extraction_checkpoints=checkpoints
    )
    for part in range(8):
        append_parquet_file(source, "raw_pdf_extractions", existing[part::8])
    assert "skew=true" in get_final_plan(
        jobs.merge_extraction_checkpoints(spark, source)
    )


def test_extracts_text_from_plain_and_deflated_streams():
    deflated = zlib.compress(b"BT (A\\361o (2011)) Tj ET")
    content = (
        REPORT_PDF
        + b"stream\r\n"
        + deflated
        + b"\r\nendstream stream\n(image) Tj\nendstream"
    )
    assert extract_pdf_text(content).splitlines() == [
        "Ejercicio 2011",
        "Inciso 1  Faros (norte)  Viáticos  1500",
        "Año (2011)",
    ]


def test_extracts_records_and_skips_corrupt_and_checkpointed_pdfs(spark, tmp_path):
    two_year_pdf = make_pdf(
        *(
            b"Ejercicio 2011",
            b"Inciso 1  Faros y Mareas  Obras  10.5",
            b"Inciso 9",
            b"Total  10.5",
        ),
        *(b"Ejercicio 2012", b"Inciso 2  Balsas  7", b"Inciso 3  Coros  Becas  9e99"),
    )
    downloads = [
        (1, "https://a.example/nuevo.pdf", at_hour(1), 200, REPORT_PDF),
        (2, "https://b.example/nuevo.pdf", at_hour(2), 200, two_year_pdf),
        (3, "https://a.example/nuevo.pdf", at_hour(3), 200, REPORT_PDF[:-9]),
        (4, "https://a.example/negado.pdf", at_hour(1), 403, REPORT_PDF),
        (5, "https://a.example/hecho.pdf", at_hour(1), 200, REPORT_PDF),
        (6, "https://a.example/en-blanco.pdf", at_hour(1), 200, make_pdf()),
    ]
    checkpoints = [(7, "hecho.pdf", at_hour(0), '[{"inciso": 5, "fiscal_year": 2000}]')]
    source = write_source_tables(
        tmp_path, pdf_downloads=downloads, extraction_checkpoints=checkpoints
    )
    records_df = jobs.extract_pdf_records(spark, source).drop("checkpoint_id")
    assert sorted(map(tuple, records_df.collect())) == [
        ("hecho.pdf", 1, "5", None, None, None, 2000),
        ("nuevo.pdf", 1, "1", "Faros y Mareas", "Obras", 10.5, 2011),
        ("nuevo.pdf", 2, "2", "Balsas", None, 7.0, 2012),
    ]


def test_extracts_every_line_item_from_generated_reports(spark, sample_dir):
    check_results = run_sql_spec(sample_dir, "pdf_corruption_check")
    valid_ids = {row["download_id"] for row in check_results if row["verdict"] == "ok"}
    checkpointed_pdfs = {
        row["pdf_source_file"]
        for row in read_input_rows(sample_dir, "extraction_checkpoints")
    }
    amounts_by_pdf = {
        brute_force.get_basename(row["url"]): re.findall(
            rb"  ([0-9]+)\) '", row["content"]
        )
        for row in brute_force.read_in_fetch_order(sample_dir, "pdf_downloads")
        if row["download_id"] in valid_ids
    }
    expected = [
        {"pdf_source_file": name, "record_no": record_no, "monto": float(amount)}
        for name in amounts_by_pdf.keys() - checkpointed_pdfs
        for record_no, amount in enumerate(amounts_by_pdf[name], start=1)
    ]
    is_new = ~F.col("pdf_source_file").isin(checkpointed_pdfs)
    records_df = jobs.extract_pdf_records(spark, sample_dir).filter(is_new)
    assert expected
    assert_same_rows(
        records_df.select("pdf_source_file", "record_no", "monto"), expected
    )


def test_language_model_receives_full_text(spark, tmp_path):
    long_report = make_pdf(*[b"relleno"] * 20_000, b"la ultima linea")
    source = write_source_tables(
        tmp_path, pdf_downloads=[(1, "largo.pdf", at_hour(0), 200, long_report)]
    )

    def echo_prompts(prompts):
        return [
            json.dumps([{"categoria": prompt, "fiscal_year": 2011}])
            for prompt in prompts
        ]

    reader = make_language_model_reader(lambda: echo_prompts, instruction="")
    records = (
        jobs.extract_pdf_records(spark, source, reader=reader)
        .orderBy("record_no")
        .collect()
    )
    assert (
        "".join(r["categoria"] for r in records)
        == "relleno\n" * 20_000 + "la ultima linea"
    )


def test_chunk_responses_are_merged_per_report(spark):
    def fake_model(prompts):
        arrays = [json.dumps([{"categoria": prompt}]) for prompt in prompts]
        return [
            '[{"roto": }]' if "roto" in array else f"Claro: ```{array}```"
            for array in arrays
        ]

    expected_chunks = {
        "uno\ndos\ntres\n": ["uno\ndos\n", "tres\n"],
        "": [],
        "x" * 20: ["x" * 8, "x" * 8, "x" * 4],
        "antes\nroto\nluego": ["antes\n", "luego"],
    }
    reader = make_language_model_reader(
        lambda: fake_model, batch_size=2, passage_length=8, instruction=""
    )
    texts_df = create_local_df(
        spark, [(text,) for text in expected_chunks], "text string"
    ).coalesce(1)
    rows = texts_df.select("text", reader(F.col("text"))).collect()
    actual_chunks = {
        text: [record["categoria"] for record in json.loads(result.reply)]
        for text, result in rows
    }
    assert actual_chunks == expected_chunks
    assert [result.outcome for _, result in rows] == [
        "read",
        "read",
        "read",
        "passage_failed",
    ]


def test_extraction_resumes_after_failure_without_reprocessing(spark, tmp_path):
    downloads = [(n, f"{n}.pdf", at_hour(0), 200, REPORT_PDF) for n in range(40)]
    source = write_source_tables(tmp_path / "source", pdf_downloads=downloads)
    inputs = [
        read_input(spark, source, t)
        for t in ("pdf_downloads", "extraction_checkpoints")
    ]
    pipeline = extract.ExtractionPipeline(
        spark, f"{tmp_path}/progress", pdfs_per_lot=10
    )
    batch_results = iter([build_reader_result(F.lit("first run"), F.lit("read"))])

    def snapshot_files(subdir: str) -> dict:
        return {
            file: file.read_bytes()
            for file in tmp_path.glob(f"progress/{subdir}/**/*.parquet")
        }

    with pytest.raises(StopIteration):
        replace(pipeline, reader=lambda _: next(batch_results)).read_pending(*inputs)
    first_run_count = pipeline.readings.read().count()
    text_files = snapshot_files("texts")
    result_files = snapshot_files("readings")
    assert 0 < first_run_count < 40

    responses = pipeline.read_pending(*inputs).collect()
    assert sum(row["reply"] == "first run" for row in responses) == first_run_count
    assert len(responses) == len({row["checkpoint_id"] for row in responses}) == 40
    assert (
        snapshot_files("texts") == text_files
        and snapshot_files("readings").items() > result_files.items()
    )


def test_incomplete_extractions_are_reported_and_retried(spark, tmp_path):
    year_header = b"Ejercicio 2011"
    contents = {
        "comas": make_pdf(
            year_header, b"Inciso 1  Faros  10,5", b"Inciso 2  Balsas  1.234.567,8"
        ),
        "corta": make_pdf(year_header, b"Inciso 3  Coros  7", b"Inciso 9"),
        "prosa": make_pdf(b"El credito fue de diez pesos."),
        "espaciado": make_pdf(year_header, b"Inciso 4  Lanas  8").replace(
            b"ET", b"[(Inci) 9 (so 5)] TJ ET"
        ),
    }
    downloads = [
        (n, name, at_hour(0), 200, content)
        for n, (name, content) in enumerate(contents.items())
    ]
    source = write_source_tables(tmp_path / "source", pdf_downloads=downloads)
    call_log = tmp_path / "calls"

    def run_extraction(**overrides) -> tuple[dict, list]:
        records = jobs.extract_pdf_records(
            spark, source, str(tmp_path), **overrides
        ).collect()
        report_df = spark.read.parquet(f"{tmp_path}/reports/extract_pdf_records")
        failures_df = report_df.filter("outcome <> 'read'").select(
            "pdf_source_file", "outcome"
        )
        return dict(failures_df.collect()), sorted(record.monto for record in records)

    def fake_model(prompts):
        with call_log.open("a") as log_file:
            log_file.write("x" * len(prompts))
        default_response = '[{"monto": 1, "fiscal_year": 2011}]'
        responses = {"pesos": "Sin partidas: []", "Coros": "[{", "": default_response}
        return [
            next(responses[keyword] for keyword in responses if keyword in prompt)
            for prompt in prompts
        ]

    expected_failures = {
        "corta": "unrecognised",
        "prosa": "unrecognised",
        "espaciado": "no_text",
    }
    assert run_extraction() == (expected_failures, [7, 10.5, 1234567.8])
    reader = make_language_model_reader(lambda: fake_model)
    assert run_extraction(
        reader=reader, to_text=lambda content: F.concat(pdf_text(content), F.lit("+"))
    ) == (
        {"corta": "passage_failed"},
        [1, 10.5, 1234567.8],
    )
    assert call_log.read_text() == "xxx"
