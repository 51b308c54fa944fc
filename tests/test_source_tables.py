"""Tests for tables built from multiple files: CSV imports, side tables and catalog history.

The malformed files in this module are synthetic test data.
"""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from erario.frames import create_local_df
from erario.operators.inference import infer_column_types
from erario.plans.ingest import jobs
from erario.plans.ingest.side_tables import SIDE_TABLES
from erario.sources.csv_tables import read_csv_table
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    read_input_rows,
    run_sql_spec,
    write_source_tables,
)
from tests.support.tricky_rows import (
    BOM,
    TEXT_AMOUNTS,
    at_hour,
    dump_url,
    reply,
    make_resource,
)


def test_inferred_types_match_brute_force_on_random_columns(spark):
    rng = random.Random(13)
    numbers = ["7", "-007", "9" * 19, "1e3", "2.5", "2,5", None]
    columns = [rng.choices(numbers * 8 + TEXT_AMOUNTS, k=3) for _ in range(60)]
    data = {f"c.{i}": values for i, values in enumerate([*columns, [None] * 3])}
    df = create_local_df(
        spark, zip(*data.values()), ", ".join(f"`{name}` string" for name in data)
    )
    expected = {
        name: brute_force.infer_column_type(values) for name, values in data.items()
    }
    assert infer_column_types(df, df.columns) == expected
    assert set(expected.values()) == set(brute_force.PARSERS_BY_TYPE)


def test_large_csv_is_partitioned_and_type_inference_includes_last_record(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    records = [f'{n},{n},{n},"dijo ""sí"", \\ ",' for n in range(5000)]
    text = "\r\n".join(
        [f"{BOM}AÑO,Gasto.total,mezcla,nota,nada", *records, '-1,"0,5",NaN,,']
    )
    (tmp_path / "grande.csv").write_text(text, encoding="utf-8", newline="")

    path = f"{tmp_path}/grande.csv"
    assert read_csv_table(spark, path, split_lines=True).rdd.getNumPartitions() > 4
    for _ in range(2):
        df = jobs.import_csv_table(
            spark, path, "grande", str(tmp_path), split_lines=True
        )
    expected = [(n, float(n), str(n), 'dijo "sí", \\ ', None) for n in range(5000)]
    columns = ["AÑO", "Gasto.total", "mezcla", "nota", "nada"]
    rows = [
        dict(zip(columns, row)) for row in [*expected, (-1, 0.5, "NaN", None, None)]
    ]
    assert_same_rows(df, rows, tolerance=0)


@pytest.mark.parametrize(
    "record, row, is_split",
    [
        ('tubo,"a, ""b""",', ("tubo", 'a, "b"', None), True),
        ('tubo 5","dos\nlíneas",codo 3"', ('tubo 5"', "dos\nlíneas", 'codo 3"'), True),
    ],
)
def test_csv_is_split_automatically_when_safe(
    spark, configure, tmp_path, record, row, is_split
):
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    (tmp_path / "a.csv").write_text(
        f"{BOM}pieza,nota,otra\n" + f"{record}\n" * 5000, "utf-8"
    )
    df = read_csv_table(spark, str(tmp_path))
    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert df.collect() == [row] * 5000


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_records_spanning_blocks_match_whole_file_read(
    spark, configure, tmp_path, line_end
):
    rng = random.Random(14)
    csv_dir = tmp_path / "año 100%" / "fuente=portal"
    quoted_tokens = [
        "a",
        "ñ",
        ",",
        '""',
        " ",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\\",
        "\n1,2,3\n",
        "\uffff",
    ]
    unquoted_values = ["", " ", "#x", 'de 5" a 3"', "a\uffffb", "\ufffe1", "\x00"]

    def make_random_field() -> str:
        text = "".join(rng.choices(quoted_tokens, k=rng.randrange(6)))
        return rng.choice([f'"{text}"', rng.choice(unquoted_values)])

    records = [
        ",".join([str(n), *(make_random_field() for _ in range(n % 3))])
        for n in range(1500)
    ]
    records[700:700] = [
        "",
        '-1,"' + "muy,largo,esto\n" * 600 + '",fin',
        '-2,5","\n"',
        '-3,3"',
    ]
    csv_dir.mkdir(parents=True)
    for name, file_records in {
        "a": records,
        "b": records[::-1],
        "small": records[:9],
    }.items():
        text = line_end.join([f'{BOM}id,"la.nota",otra', *file_records])
        (csv_dir / f"{name}.csv").write_text(text, "utf-8", newline="")
    unsplit_df = read_csv_table(spark, str(csv_dir.parent))
    expected = Counter(unsplit_df.collect())

    configure({"spark.sql.files.maxPartitionBytes": "3k"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    split_df = read_csv_table(spark, str(csv_dir.parent))
    assert split_df.dtypes == unsplit_df.dtypes
    assert Counter(split_df.collect()) == expected
    assert expected.total() == 2 * 1503 + 9
    partition_sizes = Counter(
        pid for pid, _ in split_df.select(spark_partition_id(), "id").collect()
    )
    assert max(partition_sizes.values()) < 500


@pytest.mark.parametrize(
    "header, record, complaint",
    [
        ("id,nota", "2,Balsas,EXTRA", "more fields than the header"),
        ("id,nota", '2","Balsas', "quote is still open"),
        ("nota,id", "Balsas,2", "header does not conform"),
    ],
)
def test_files_read_in_blocks_are_validated(
    spark, configure, tmp_path, header, record, complaint
):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    records = '1,"dos\nlíneas"\n' * 200
    (tmp_path / "a.csv").write_text(f"id,nota\n{records}", "utf-8")
    (tmp_path / "b.csv").write_text(f"{header}\n{records}{record}\n", "utf-8")
    with pytest.raises(Exception, match=complaint):
        read_csv_table(spark, str(tmp_path))


def test_preserves_quoted_newlines_and_pads_short_records_with_nulls(spark, tmp_path):
    records = '1,"dos\nlíneas",10\r\n2,"a,\n""b"""\r\n' * 40_000
    (tmp_path / "a.csv").write_text(
        f"{BOM}id,nota,monto\r\n{records}3", "utf-8", newline=""
    )
    df = read_csv_table(spark, str(tmp_path))
    assert df.dtypes == [("id", "bigint"), ("nota", "string"), ("monto", "bigint")]
    assert set(df.groupBy(df.columns).count().collect()) == {
        (1, "dos\nlíneas", 10, 40_000),
        (2, 'a,\n"b"', None, 40_000),
        (3, None, None, 1),
    }


@pytest.mark.parametrize("split_lines", [False, True])
@pytest.mark.parametrize(
    "record, complaint",
    [
        ("2,Balsas,20,EXTRA", "more fields than the header"),
        ("2,Balsas,,,EXTRA", "more fields than the header"),
        ('2,Balsas,"20', "quote is still open"),
    ],
)
def test_malformed_record_raises_instead_of_truncating(
    spark, tmp_path, record, complaint, split_lines
):
    (tmp_path / "a.csv").write_text(
        f"id,nombre,monto\n1,Faros,10\n{record}\n3,Coros,30\n"
    )
    with pytest.raises(Exception, match=complaint):
        read_csv_table(spark, str(tmp_path), split_lines)


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("credito,ejecutado\n1,2\n")
    (tmp_path / "b.csv").write_text("ejecutado,credito\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_table(spark, str(tmp_path))


def test_table_name_cannot_cause_path_traversal(spark, tmp_path):
    (tmp_path / "a.csv").write_text("credito\n1\n")
    for name in ("first", "..", ""):
        jobs.import_csv_table(spark, f"{tmp_path}/a.csv", name, str(tmp_path))
    assert len(list(tmp_path.glob("processed/tables/*/_SUCCESS"))) == 3


def expected_family_table(
    source_dir: str, prefixes: tuple[str, ...]
) -> tuple[dict[str, str], list[dict]]:
    """Return the expected column types and rows of the side table for the given dataset prefixes."""
    downloads = brute_force.latest_by_url(source_dir, "csv_downloads")
    header_counts, records = Counter(), []
    urls = {
        entry["dataset_name"]: {
            "portal": entry["url"],
            "dump": dump_url(entry["resource_id"]),
        }.get(entry["channel"])
        for entry in read_input_rows(source_dir, "dataset_manifest")
    }
    for resource in run_sql_spec(source_dir, "catalog_csv_resources"):
        dataset = "{resource_name} ({package_name}/{resource_id})".format(**resource)
        urls[dataset] = resource["download_url"]
    for dataset, url in urls.items():
        file = brute_force.read_csv(
            downloads.get(url) if dataset.startswith(prefixes) else None
        )
        if file.status == "ok":
            names = tuple(
                "a_o" if name.lower() == "año" else name.lower() for name in file.header
            )
            header_counts[names] += 1
            keys = [
                f"{position}:{field}"
                for position, field in enumerate(file.header, start=1)
            ]
            first_key_by_name = dict(reversed(list(zip(names, keys))))
            for row_no, values in enumerate(zip(*file.columns), start=1):
                lineage = {"dataset_name": dataset, "row_no": row_no}
                records.append(
                    (
                        lineage,
                        first_key_by_name,
                        {k: v for k, v in zip(keys, values) if v},
                    )
                )

    most_common_header = min(
        header_counts, key=lambda names: (-header_counts[names], names), default=()
    )
    types, rows = {"dataset_name": "string", "row_no": "bigint"}, [
        row for row, *_ in records
    ]
    for name in dict.fromkeys(filter(str.strip, most_common_header)):
        raw_values = [
            fields.pop(first_key_by_name.get(name), None)
            for _, first_key_by_name, fields in records
        ]
        inferred_type = brute_force.infer_column_type(raw_values)
        types[name] = brute_force.type_of(inferred_type)
        rows = [
            row | {name: value}
            for row, value in zip(
                rows, brute_force.cast_values(raw_values, inferred_type)
            )
        ]
    rows = [
        row | {"other_fields": unmapped} for row, (*_, unmapped) in zip(rows, records)
    ]
    return types | {"other_fields": "map<string,string>"}, rows


def test_side_tables_contain_all_records_of_matching_datasets(
    spark, source_dir, tmp_path
):
    listing_df = jobs.register_side_tables(spark, source_dir, str(tmp_path))
    expected = []
    for table, prefixes in SIDE_TABLES.items():
        types, rows = expected_family_table(source_dir, prefixes)
        assert_same_rows(spark.table(table), rows, tolerance=0)
        expected += [
            (table, n, *column, len(rows)) for n, column in enumerate(types.items(), 1)
        ]
    assert sorted(map(tuple, listing_df.collect())) == sorted(expected)


def test_preserves_values_under_uncommon_blank_or_duplicate_headers(spark, tmp_path):
    files = [
        "anio,inciso,monto\n1,2,3\n",
        "anio,inciso,monto\n4,,5\n",
        "ejercicio,organismo,credito\n6,7,8\n",
        "anio,,monto,MONTO,,row_no\n9,10,11,12,13,14\n",
    ]
    package = {"name": "p", "resources": [make_resource("r", "url3", name="historico")]}
    input_dir = write_source_tables(
        tmp_path,
        dataset_manifest=[
            (f"historico{n}", "portal", None, f"url{n}", None) for n in range(3)
        ],
        catalog_replies=[(1, at_hour(0), reply(package))],
        csv_downloads=[
            (n, f"url{n}", at_hour(0), 200, text.encode())
            for n, text in enumerate(files)
        ],
    )
    jobs.register_side_tables(spark, input_dir)
    rows = {row.dataset_name: row for row in spark.table("raw_historico").collect()}
    cells = [
        cell
        for row in rows.values()
        for cell in (*row[2:-1], *row.other_fields.values())
    ]
    assert sorted(map(int, filter(None, cells))) == list(range(1, 15))
    expected_other_fields = {"2:": "10", "4:MONTO": "12", "5:": "13", "6:row_no": "14"}
    assert rows["historico (p/r)"].other_fields == expected_other_fields


def expected_catalog_history(source_dir: str) -> list[dict]:
    def parse_amount(text):
        return brute_force.number(text and text.replace(",", "."))

    key_parsers = dict.fromkeys(["anio", "inciso", "ue"], brute_force.integer)
    rows = []
    for resource, file in brute_force.get_landed_files(
        source_dir, "ingest_catalog_datastore"
    ):
        names = [name.lower() for name in file.header]
        for row_no, raw_values in enumerate(
            zip(*file.columns) if set(key_parsers) <= set(names) else [], 1
        ):
            row = {key: resource[key] for key in ("package_name", "resource_id")} | {
                "row_no": row_no
            }
            unparsed = {index: text for index, text in enumerate(raw_values) if text}
            for name, parse in (
                key_parsers | {"credito": parse_amount, "ejecucion": parse_amount}
            ).items():
                index = names.index(name) if name in names else None
                row[name] = parse(brute_force.strip(unparsed.get(index)))
                if row[name] is not None:
                    del unparsed[index]
            other_fields = "|".join(
                f"{index + 1}={text}" for index, text in unparsed.items()
            )
            rows.append(row | {"other_fields": other_fields or None})
    return rows


def test_catalog_history_contains_all_resource_records(spark, source_dir, tmp_path):
    history_df = jobs.register_catalog_history(spark, source_dir, str(tmp_path))
    assert_same_rows(history_df, expected_catalog_history(source_dir), tolerance=0)


def test_catalog_history_keeps_unparsable_fields_and_uses_custom_datastore_url(
    spark, tmp_path
):
    content = 'UE,nota,Anio,inciso,anio,credito\n 3 ,ojo,2015,1.0,2016,"7,5"\n,,,,,\n'
    package = {"name": "p", "resources": [make_resource("r", datastore_active=True)]}
    url = "https://otro.example/d/r?bom=True&format=csv"
    input_dir = write_source_tables(
        tmp_path,
        catalog_replies=[(1, at_hour(0), reply(package))],
        csv_downloads=[(1, url, at_hour(0), 200, content.encode())],
    )
    assert jobs.register_catalog_history(spark, input_dir).isEmpty()
    jobs.register_catalog_history(
        spark, input_dir, datastore_url="https://otro.example/d/"
    )
    assert list(
        map(tuple, spark.newSession().table("raw_historico_catalogo").collect())
    ) == [
        ("p", "r", 1, 2015, None, 3, 7.5, None, "2=ojo|4=1.0|5=2016"),
        ("p", "r", 2, None, None, None, None, None, None),
    ]
