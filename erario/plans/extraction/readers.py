"""Readers extract budget records from report text, returning a JSON array and an outcome.

A reader is any function that maps a text column to a :func:`build_reader_result` struct.
:func:`make_language_model_reader` uses a caller-supplied model, while :func:`table_line_reader` is
regex-based and needs no model.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from erario.functions.json_text import parse_string_records
from erario.functions.numbers import normalize_decimal_separator, is_number
from erario.plans.extraction.checkpoints import RECORD_FIELDS

Reader = Callable[[Column], Column]
# Takes a batch of prompts and returns one response per prompt.
LanguageModel = Callable[[Sequence[str]], Sequence[str]]

# Extraction outcomes for a PDF. Anything other than READ is retried by a later run.
READ = "read"
NO_TEXT = "no_text"
UNRECOGNISED = "unrecognised"
PASSAGE_FAILED = "passage_failed"

EXTRACTION_PROMPT = (
    "List every budget line of the report below as a JSON array of objects with the fields inciso "
    "(agency code), denominacion_inciso (agency name), categoria, monto (amount, with a decimal "
    "dot) and fiscal_year. Answer with the array alone.\n\n"
)

_YEAR_HEADING_PATTERN = r"Ejercicio +([0-9]{4})"
# "Inciso", then code, name, category and amount, separated by tabs or at least two spaces.
_TABLE_LINE_PATTERN = r"(?m)^Inciso +(\S(?:.*\S)?) *$"
_COLUMN_SEPARATOR_PATTERN = r" {2,}|\t+"
_THOUSANDS_SEPARATOR_PATTERN = r"\.(?=[0-9]{3}(?:\.[0-9]{3})*,)"
_OBJECT_ARRAY_PATTERN = r"(?s)\[\s*(\{.*\})\s*\]"
_EMPTY_ARRAY_PATTERN = r"\A[^{]*\[\s*\][^{]*\z"


def build_reader_result(reply: Column, outcome: Column) -> Column:
    """Build a reader's result: the extracted records and an outcome indicating completeness."""
    return F.struct(reply.alias("reply"), outcome.alias("outcome"))


def table_line_reader(text: Column) -> Column:
    """Parse reports formatted as a table of ``Inciso`` lines under ``Ejercicio`` year headings.

    Amounts may use a decimal comma. The outcome is ``unrecognised`` if the report has no such
    lines, or if any line lacks a name, a numeric amount or a year.
    """

    def parse_section_records(section: Column) -> Column:
        def build_record(cells: Column) -> Column:
            amount = normalize_decimal_separator(
                F.regexp_replace(
                    F.element_at(cells, -1), _THOUSANDS_SEPARATOR_PATTERN, ""
                )
            )
            fields = F.struct(
                cells[0].alias("inciso"),
                F.get(cells, 1).alias("denominacion_inciso"),
                F.when(F.size(cells) > 3, cells[2]).alias("categoria"),
                amount.alias("monto"),
                section["year"].alias("fiscal_year"),
            )
            return F.when(F.size(cells) >= 3, fields)

        return F.transform(
            F.transform(
                section["lines"], lambda line: F.split(line, _COLUMN_SEPARATOR_PATTERN)
            ),
            build_record,
        )

    def extract_year_and_lines(section: Column) -> Column:
        return F.struct(
            F.regexp_extract(section, _YEAR_HEADING_PATTERN, 1).alias("year"),
            F.regexp_extract_all(section, F.lit(_TABLE_LINE_PATTERN)).alias("lines"),
        )

    def is_complete(record: Column) -> Column:
        return (
            record.isNotNull()
            & is_number(record["monto"])
            & (record["fiscal_year"] != "")
        )

    def build_result(records: Column) -> Column:
        is_recognised = (F.size(records) > 0) & F.forall(records, is_complete)
        outcome = F.when(is_recognised, READ).otherwise(UNRECOGNISED)
        return build_reader_result(F.to_json(F.filter(records, F.isnotnull)), outcome)

    sections = F.transform(
        F.split(text, f"(?m)^(?={_YEAR_HEADING_PATTERN})"), extract_year_and_lines
    )
    return F.transform(
        F.array(F.flatten(F.transform(sections, parse_section_records))), build_result
    )[0]


def make_language_model_reader(
    load_model: Callable[[], LanguageModel],
    batch_size: int = 8,
    passage_length: int = 8000,
    instruction: str = EXTRACTION_PROMPT,
) -> Reader:
    """Create a reader that sends each report to a model in chunks that fit its context window.

    ``load_model`` is called once per task, on the executor. Records from all chunks are merged into
    one reply. If a response has no valid JSON array, the records from the other chunks are kept and
    the outcome is ``passage_failed``.
    """

    @F.arrow_udf(ArrayType(StringType()))
    def run_inference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            reports = batch.to_pylist()
            prompts = [instruction + chunk for report in reports for chunk in report]
            offsets = range(0, len(prompts), batch_size)
            answers = chain.from_iterable(
                model(prompts[i : i + batch_size]) for i in offsets
            )
            answers_by_report = [
                list(islice(answers, len(report))) for report in reports
            ]
            yield pa.array(answers_by_report, pa.list_(pa.string()))

    def read(text: Column) -> Column:
        answers = run_inference.asNondeterministic()(_chunk_text(text, passage_length))
        # Bind the result to a lambda argument so the UDF runs once, however often it is referenced.
        return F.transform(F.array(answers), _merge_responses)[0]

    return read


def _chunk_text(text: Column, max_length: int) -> Column:
    """Split text into chunks of at most ``max_length`` characters, at line breaks if possible."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?s).{{1,{max_length}}}(?:(?<=\n)|\z)|.{{{max_length}}}"), 0
    )


def _merge_responses(answers: Column) -> Column:
    """Merge the JSON arrays in model responses into one reader result, dropping any prose."""

    def to_json_array(objects: Column) -> Column:
        return F.concat(F.lit("["), objects, F.lit("]"))

    def is_valid(objects: Column) -> Column:
        return (
            F.array_size(parse_string_records(to_json_array(objects), RECORD_FIELDS))
            > 0
        )

    fragments = F.transform(
        answers, lambda answer: F.regexp_extract(answer, _OBJECT_ARRAY_PATTERN, 1)
    )
    valid_fragments = F.filter(fragments, is_valid)
    empty_answers = F.filter(answers, lambda answer: answer.rlike(_EMPTY_ARRAY_PATTERN))
    all_parsed = F.size(valid_fragments) + F.size(empty_answers) == F.size(answers)
    outcome = F.when(all_parsed, READ).otherwise(PASSAGE_FAILED)
    return build_reader_result(
        to_json_array(F.array_join(valid_fragments, ",")), outcome
    )
