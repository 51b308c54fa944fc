"""Reference implementations of the file-processing jobs, using the stdlib CSV, HTML and JSON parsers."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin

from tests.support.tables import read_input_rows, run_sql_spec
from tests.support.tricky_rows import dump_url

csv.field_size_limit(2**30)


def integer(text: str | None) -> int | None:
    is_integer = text is not None and re.fullmatch(r"[+-]?[0-9]+", text)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def number(text: str | None) -> float | None:
    if text is None or not set(text) <= set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def comma_number(text: str) -> float | None:
    return None if "." in text else number(text.replace(",", "."))


def strip(text: str | None) -> str | None:
    return text and text.strip()


PARSERS_BY_TYPE = {
    "bigint": integer,
    "double": number,
    "decimal_comma": comma_number,
    "string": str,
}


def infer_column_type(values: list[str | None], decimal_comma: bool = True) -> str:
    non_null_values = [value for value in values if value is not None]
    candidate_types = [
        kind for kind in PARSERS_BY_TYPE if decimal_comma or kind != "decimal_comma"
    ]
    matching_types = (
        kind
        for kind in candidate_types
        if all(PARSERS_BY_TYPE[kind](v) is not None for v in non_null_values)
    )
    return next(matching_types) if non_null_values else "string"


def type_of(kind: str) -> str:
    return "double" if kind == "decimal_comma" else kind


def cast_values(values: list[str | None], kind: str) -> list:
    return [None if value is None else PARSERS_BY_TYPE[kind](value) for value in values]


@dataclass
class CsvFile:
    download_id: int | None
    status: str
    header: list[str] = field(default_factory=list)
    columns: list[list[str | None]] = field(default_factory=list)
    kinds: list[str] = field(default_factory=list)

    def shape(self) -> dict:
        is_ok = self.status == "ok"
        return {
            "row_count": len(self.columns[0]) if is_ok else None,
            "column_count": len(self.header) if is_ok else None,
        }

    def outcome(self) -> dict:
        return {"download_id": self.download_id, "status": self.status, **self.shape()}

    def numbered_columns(self) -> list[tuple[int, str, str, list]]:
        return list(
            zip(range(1, len(self.header) + 1), self.header, self.kinds, self.columns)
        )

    def typed_columns(self) -> list[list]:
        return [
            cast_values(values, kind) for values, kind in zip(self.columns, self.kinds)
        ]


def read_csv(download: dict | None, strict: bool = False) -> CsvFile:
    if download is None:
        return CsvFile(None, "not_fetched")
    download_id = download["download_id"]
    if not 200 <= (download["http_status"] or 0) <= 299:
        return CsvFile(download_id, "http_error")
    try:
        text = (download["content"] or b"").decode("utf-8-sig")
        rows = [
            row for row in csv.reader(io.StringIO(text, newline=""), strict=True) if row
        ]
    except (UnicodeDecodeError, csv.Error):
        return CsvFile(download_id, "parse_error")
    if len(rows) < 2:
        return CsvFile(download_id, "empty")
    header, *records = rows
    if any(len(record) > len(header) for record in records):
        return CsvFile(download_id, "parse_error")
    padded = [record + [""] * (len(header) - len(record)) for record in records]
    columns = [[value or None for value in values] for values in zip(*padded)]
    kinds = [
        (
            infer_column_type(c[:5000], decimal_comma=False)
            if strict
            else infer_column_type(c)
        )
        for c in columns
    ]
    if any(
        cast_values(c, kind).count(None) > c.count(None)
        for c, kind in zip(columns, kinds)
    ):
        return CsvFile(download_id, "type_error")
    return CsvFile(download_id, "ok", header, columns, kinds)


def read_in_fetch_order(source_dir: str, table: str) -> list[dict]:
    return sorted(
        read_input_rows(source_dir, table),
        key=lambda r: (r["fetched_at"], r["download_id"]),
    )


def latest_by_url(source_dir: str, table: str) -> dict[str, dict]:
    return {row["url"]: row for row in read_in_fetch_order(source_dir, table)}


def _get_ingest_targets(source_dir: str, job: str) -> list[tuple[dict, str | None]]:
    if "catalog" in job:
        is_datastore = job == "ingest_catalog_datastore"
        report_columns = ["package_name", "resource_id", "output_key"]
        report_columns += ["resource_name", "via_datastore"] if is_datastore else []
        return [
            (
                {name: row[name] for name in report_columns},
                row["download_url" if is_datastore else "url"],
            )
            for row in run_sql_spec(source_dir, "catalog_csv_resources")
        ]
    targets = []
    for row in read_input_rows(source_dir, "dataset_manifest"):
        name = row["dataset_name"]
        report_columns = {
            "dataset_name": name,
            "output_key": f"raw/transparency/{name}.parquet",
        }
        if (job, row["channel"]) == ("ingest_portal_csv", "portal"):
            targets.append((report_columns, row["url"]))
        if (job, row["channel"]) == ("ingest_budget_dumps", "dump"):
            targets.append(
                (report_columns, row["resource_id"] and dump_url(row["resource_id"]))
            )
    return targets


@cache
def ingested(source_dir: str, job: str) -> list[tuple[dict, CsvFile]]:
    """Return each report row of a CSV ingestion job, paired with its parsed file."""
    strict = job in ("ingest_catalog_csv", "ingest_portal_csv")
    downloads = latest_by_url(source_dir, "csv_downloads")
    results = []
    for report_columns, url in _get_ingest_targets(source_dir, job):
        file = read_csv(downloads.get(url), strict)
        types = (
            {}
            if strict
            else {"column_types": ",".join(map(type_of, file.kinds)) or None}
        )
        results.append(({**report_columns, **file.outcome(), **types}, file))
    return results


def get_landed_files(source_dir: str, job: str) -> list[tuple[dict, CsvFile]]:
    return [
        (row, file) for row, file in ingested(source_dir, job) if file.status == "ok"
    ]


def _stage_credit_rows(dataset_name: str, file: CsvFile) -> list[dict]:
    source_by_prefix = {
        f"credito_{year}": "credits_2011_2019" for year in range(2011, 2020)
    }
    source_by_prefix |= dict.fromkeys(
        ["credito_2020", "credito_resumen"], "credits_2020_resumen"
    )
    source_by_prefix |= {"credito_2021": "credits_2021"}
    source = next(
        (
            source
            for prefix, source in source_by_prefix.items()
            if dataset_name.startswith(prefix)
        ),
        None,
    )
    headers = ["a_o" if name.lower() == "año" else name.lower() for name in file.header]
    is_2021 = source == "credits_2021"

    def parse_amount(text):
        return number(text and text.replace(",", "."))

    rows = []
    for row_no, record in enumerate(zip(*file.columns), start=1):
        get_field = dict(reversed(list(zip(headers, map(strip, record))))).get
        row = {
            "dataset_name": dataset_name,
            "row_no": row_no,
            "fiscal_year": integer(get_field("a_o")),
            "org_id": integer(get_field("organismo_codigo" if is_2021 else "org_id")),
            "org_nombre": get_field("organismo_nombre" if is_2021 else "org_nombre"),
            "ue_id": integer(get_field("ue_codigo" if is_2021 else "ue_id")),
            "ue_nombre": get_field("ue_nombre"),
            "area_programatica": get_field("ap_nombre"),
            "programa": get_field("programa_nombre"),
            "tipo_gasto": get_field("tipo_gasto_nombre"),
            "monto_aprobado": parse_amount(
                get_field("credito" if is_2021 else "monto_aprobado")
            ),
            "monto_vigente": parse_amount(
                get_field("credito" if is_2021 else "monto_vigente")
            ),
            "monto_ejecutado": parse_amount(
                get_field("ejecutado" if is_2021 else "monto_ejecutado")
            ),
            "data_source": source,
        }
        if source and row["fiscal_year"] is not None and row["org_id"] is not None:
            rows.append(row)
    return rows


def stage_credit_dumps(source_dir: str) -> list[dict]:
    """Return the staged rows of all successfully ingested credit dumps."""
    dumps = get_landed_files(source_dir, "ingest_budget_dumps")
    return [
        row
        for dump, file in dumps
        for row in _stage_credit_rows(dump["dataset_name"], file)
    ]


def build_source_registry(source_dir: str) -> dict[str, list[tuple[str, CsvFile]]]:
    """Map each source name to its landed ``(origin, file)`` candidates; the last takes precedence."""
    candidates: dict[str, list] = {}
    catalog_files = get_landed_files(source_dir, "ingest_catalog_datastore")
    catalog_files.sort(
        key=lambda entry: (entry[0]["package_name"], entry[0]["resource_id"])
    )
    for row, file in catalog_files:
        candidates.setdefault(row["resource_name"], []).append(("catalog", file))
    for row, file in get_landed_files(source_dir, "ingest_budget_dumps"):
        candidates.setdefault(row["dataset_name"], []).append(("dump", file))
    return candidates


class _AnchorParser(HTMLParser):
    # These are text-only elements in HTML5, but some HTMLParser versions omit textarea and title.
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self, html: str):
        super().__init__()
        self.hrefs: list[str] = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs += [value or "" for name, value in attrs if name == "href"][:1]


def extract_anchor_hrefs(html: str) -> list[str]:
    return _AnchorParser(html).hrefs


def _resolve_url(base_url: str, href: str) -> str:
    if re.match(r"\w+:", href):
        return href
    # urljoin drops empty path segments, which RFC 3986 preserves, so protect them with a placeholder.
    return urljoin(base_url, re.sub(r"(?<=./)(?=/)", "EMPTY", href)).replace(
        "EMPTY", ""
    )


def extract_page_links(source_dir: str) -> list[dict]:
    rows = []
    for page in sorted(
        read_input_rows(source_dir, "site_pages"), key=lambda page: page["page_id"]
    ):
        if page["html"] is None or not page["url"].startswith(("http://", "https://")):
            continue
        hrefs = extract_anchor_hrefs(page["html"])
        hrefs = [
            h for h in hrefs if h.endswith(".pdf") and "/sites/default/files/" in h
        ]
        links = dict.fromkeys(_resolve_url(page["url"], href) for href in hrefs)
        rows += [
            {
                "page_id": page["page_id"],
                "link": link,
                "link_no": link_no,
                "file_name": get_basename(link),
            }
            for link_no, link in enumerate(links, start=1)
        ]
    return rows


def get_basename(path: str) -> str:
    return path.rpartition("/")[2]


def ingest_pdfs(source_dir: str) -> tuple[list[dict], dict[str, bytes]]:
    """Return the PDF ingestion report and the contents of the stored files, by object key."""
    downloads = latest_by_url(source_dir, "pdf_downloads")
    existing_keys = {
        row["object_path"] for row in read_input_rows(source_dir, "lake_objects")
    }
    report, stored_files = [], {}
    for link in dict.fromkeys(row["link"] for row in extract_page_links(source_dir)):
        key = f"raw/pdfs/{get_basename(link)}"
        download = downloads.get(link)
        row = {"link": link, "file_name": get_basename(link), "output_key": key}
        row |= {"download_id": None, "size_bytes": None}
        if key in existing_keys or key in stored_files:
            row["status"] = "cached"
        elif download is None:
            row["status"] = "not_fetched"
        elif not 200 <= (download["http_status"] or 0) <= 299:
            row["status"] = "http_error"
        else:
            stored_files[key] = download["content"] or b""
            row |= {
                "download_id": download["download_id"],
                "size_bytes": len(stored_files[key]),
            }
            row["status"] = "ok"
        report.append(row)
    return report, stored_files


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def parse_reply_records(
    reply: str | None, fields: tuple[str, ...]
) -> list[dict] | None:
    """Parse a reply into records of strings, or return ``None`` if it is not a JSON array of objects."""
    try:
        items = json.loads(
            reply or "",
            parse_int=str,
            parse_float=str,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return None
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return None
    return [
        {f: item[f] if isinstance(item.get(f), str) else None for f in fields}
        for item in items
    ]


def with_numbers(record: dict) -> dict:
    amount = number(strip(record["monto"]))
    year = integer(strip(record["fiscal_year"]))
    return {**record, "monto": amount, "fiscal_year": year}


def consolidate_checkpoints(source_dir: str) -> list[dict]:
    """Return the uncast records of each PDF's latest checkpoint that pass the year and amount checks."""
    checkpoints = read_input_rows(source_dir, "extraction_checkpoints")
    checkpoints.sort(
        key=lambda checkpoint: (checkpoint["saved_at"], checkpoint["checkpoint_id"])
    )
    fields = ("inciso", "denominacion_inciso", "categoria", "monto", "fiscal_year")
    rows = []
    for pdf_name, checkpoint in {
        checkpoint["pdf_source_file"]: checkpoint for checkpoint in checkpoints
    }.items():
        for record_no, record in enumerate(
            parse_reply_records(checkpoint["reply"], fields) or [], start=1
        ):
            typed_record = with_numbers(record)
            if (
                1985 <= (typed_record["fiscal_year"] or 0) <= 2030
                and (typed_record["monto"] or 0) <= 1e15
            ):
                lineage = {
                    "pdf_source_file": pdf_name,
                    "checkpoint_id": checkpoint["checkpoint_id"],
                }
                rows.append({**lineage, "record_no": record_no, **record})
    return rows
