"""Helpers for writing small source tables and comparing actual and expected results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from erario.plans import specifications
from erario.plans.warehouse.models import TABLE_SCHEMAS, read_mart
from erario.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def append_parquet_file(
    source_dir: Path | str, table: str, rows: Iterable[dict | Sequence]
) -> None:
    """Append a Parquet file to a table. Rows are dicts, or tuples in column order."""
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in columns])
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    table_dir = Path(source_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{part_index:03d}.parquet",
    )


def write_source_tables(source_dir: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write all input tables. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_parquet_file(source_dir, table, tables.get(table, []))
    return str(source_dir)


def read_input_rows(source_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table as dicts."""
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def run_sql(source_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in a source directory."""
    with duckdb.connect() as conn:
        for table_path in Path(source_dir).glob("*.parquet"):
            if table_path.stem in sql:
                conn.register(table_path.stem, pq.read_table(table_path))
        result = conn.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def run_sql_spec(source_dir: str, job_name: str) -> list[dict]:
    """Run a job's SQL specification and return the resulting rows."""
    return run_sql(source_dir, specifications.get_job_sql(job_name))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows of a small DataFrame as dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def _sort_key(row: dict) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows."""
    values = [row[name] for name in sorted(row)]
    values = [
        sorted(value.items()) if isinstance(value, dict) else value for value in values
    ]
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in values
    ]
    return exact_values, [
        float(f"{value:.9g}") for value in values if isinstance(value, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-6)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in value and type, ignoring order and comparing floats with a tolerance."""
    row_lists = [
        collect_rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_rows, expected_rows = (sorted(rows, key=_sort_key) for rows in row_lists)
    for left, right in zip(actual_rows, expected_rows):
        assert left.keys() == right.keys()
        assert all(
            _values_match(left[name], right[name], tolerance) for name in left
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_marts_match_spec(
    spark: SparkSession, source_dir: str, warehouse_dir: Path
) -> None:
    """Assert that the three stored marts match a full rebuild from the source directory."""
    for name in TABLE_SCHEMAS:
        assert_same_rows(
            read_mart(spark, warehouse_dir, name), run_sql_spec(source_dir, name)
        )


def get_final_plan(df: DataFrame) -> str:
    """Execute a small DataFrame and return the final physical plan from adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented copy of ``df`` and a function reporting how many times it was scanned."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


def read_lake_files(lake_dir: Path) -> dict[str, bytes]:
    """Return the contents of every file under the data lake's ``raw`` directory, by object key."""
    files = (path for path in (lake_dir / "raw").rglob("*") if path.is_file())
    return {str(path.relative_to(lake_dir)): path.read_bytes() for path in files}
