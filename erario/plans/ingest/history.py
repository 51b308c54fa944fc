"""Build the credit and execution history by executing unit from matching catalogue resources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.numbers import as_amount, as_integer
from erario.plans.ingest import csv_files, families
from erario.plans.ingest.downloads import resolve_downloads, with_content

HISTORY_TABLE = "raw_historico_catalogo"
# A file is included in the history if its header has all of these columns.
CODE_COLUMNS = ("anio", "inciso", "ue")
AMOUNT_COLUMNS = ("credito", "ejecucion")
_RESOURCE_KEY = ("package_name", "resource_id")


def build_unit_history(catalog_dumps: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return typed records, with provenance, from the valid resources that have the code columns.

    Values that fail to parse or belong to unmapped columns are preserved in ``other_fields`` as
    ``<column number>=<text>`` entries separated by ``|``.
    """
    resolved = resolve_downloads(
        catalog_dumps.select(*_RESOURCE_KEY, "output_key", "url"), downloads
    )
    files = csv_files.parse(with_content(resolved, downloads, "output_key"))
    has_codes = (
        F.size(
            F.array_except(
                F.lit(list(CODE_COLUMNS)), families.normalized_header_names()
            )
        )
        == 0
    )
    records = families.align_records(
        files.filter(has_codes), [*CODE_COLUMNS, *AMOUNT_COLUMNS], _RESOURCE_KEY
    )

    typed_columns = {code: as_integer(code) for code in CODE_COLUMNS} | {
        name: as_amount(name) for name in AMOUNT_COLUMNS
    }
    positions = F.col(families.PLACES)
    parsed_positions = F.array(
        *(
            F.when(F.isnotnull(name), positions[i])
            for i, name in enumerate(typed_columns)
        )
    )

    def format_entry(field: Column) -> Column:
        return F.concat_ws("=", field["column_no"], field["text"])

    other_fields = F.array_join(
        F.transform(families.unmapped_fields(parsed_positions), format_entry), "|"
    )
    return records.withColumns(typed_columns).select(
        *_RESOURCE_KEY,
        "row_no",
        *typed_columns,
        F.nullif(other_fields, F.lit("")).alias("other_fields"),
    )
