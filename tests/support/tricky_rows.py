"""Edge-case rows for every input table.

All test data is synthetic, including the deliberately corrupted files and model responses.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

NBSP = chr(0xA0)
EM_SPACE = chr(0x2003)
BOM = chr(0xFEFF)
# The full-width letter sorts first by code point; the emoji sorts first by UTF-16 code unit.
FULL_WIDTH_A, EMOJI = chr(0xFF21), chr(0x1F3DB)


def at_hour(hours: float) -> datetime:
    """Return a timestamp offset by `hours` from the start of a weekly run."""
    return datetime(2025, 1, 6, 6) + timedelta(hours=hours)


def dump_url(resource_id: str) -> str:
    return f"https://catalogo.example/datastore/dump/{resource_id}?bom=True&format=csv"


def make_credit_row(
    year, agency_id, agency_name, category, current, executed=None, approved=None
) -> tuple:
    """Build a row for either of the credit tables covering years up to 2020."""
    return (
        year,
        agency_id,
        agency_name,
        1,
        " Unidad ",
        "Área",
        None,
        category,
        approved,
        current,
        executed,
    )


def make_credit_2021_row(
    year, agency_id, agency_name, category, amount, executed=None
) -> tuple:
    return (
        year,
        agency_id,
        agency_name,
        None,
        None,
        "",
        "Programa",
        category,
        amount,
        executed,
    )


def make_pdf(*lines: bytes) -> bytes:
    """Build a minimal PDF containing the given lines of text."""
    text_operators = b"".join(b"(" + line + b") '\n" for line in lines)
    return (
        b"%PDF-1.4\n1 0 obj\nstream\nBT\n"
        + text_operators
        + b"ET\nendstream\nstartxref\n9\n%%EOF\n"
    )


TEXT_AMOUNTS = [
    *(
        "208384,26",
        " 5 ",
        f"{NBSP}7,5\t",
        "+,5",
        "3,",
        "1,5E+3",
        "-0",
        "1.234",
        "1e-999",
    ),
    *(
        "1.234,56",
        "-1.234.567",
        "1234.567,8",
        "NaN",
        "Infinity",
        "1,5d",
        "1_000",
        "0x10",
        "1e999",
    ),
    *("", f" {NBSP}", "n/d", "1 2", "-", ",", "1e", "١٢", None),
]

CREDITS_INT = [
    make_credit_row(2011, 1, "Ministerio de Faros", "Obras", 100, 50, 100),
    make_credit_row(2011, 1, "Ministerio de Faros", "Obras", 100, 50, 100),
    make_credit_row(
        2011, 1, f"\tMinisterio de Faros{NBSP}\n", f"{EM_SPACE}Obras", 800, 97, 700
    ),
    make_credit_row(2012, 1, "MINISTERIO DE FAROS", "Obras", None, 5),
    make_credit_row(2012, 1, "MF", "Obras", 0, 0),
    make_credit_row(2014, 1, None, "Obras", -5, -1),
    make_credit_row(2015, 1, "Ministerio de Faros", "Obras", 800, -97),
    make_credit_row(2011, 2, "   ", None, 10, 30),
    make_credit_row(2012, 2, "TB", None, 10),
    make_credit_row(2013, 2, "TB", "", None),
    make_credit_row(2011, 3, None, "obras", 7, 7),
    make_credit_row(2012, 4, "Órgano", FULL_WIDTH_A, 9),
    make_credit_row(2012, 4, "Zona", EMOJI, 9),
    make_credit_row(2013, 5, "a-b", "c", 1),
    make_credit_row(2013, 5, "a", "b-c", 2),
    make_credit_row(1999, 101, EMOJI * 40, "Obras", 2**40, 1),
    make_credit_row(2030, 102, "Sin crédito", "Obras", None),
    make_credit_row(2012, 7, None, "Obras", 40, 4),
    make_credit_row(None, 1, "Sin año", "Obras", 1),
    make_credit_row(2011, None, "Sin código", "Obras", 1),
    (None,) * 11,
]
CREDITS_STR = [
    *[
        make_credit_row(2020, 6, "Consejo", "Insumos", text, text, "1")
        for text in TEXT_AMOUNTS
    ],
    make_credit_row(2011, 1, "Ministerio de Faros", "Obras", "100", "49,5"),
    make_credit_row(None, 6, "Consejo", "Insumos", "1.234,56"),
]
CREDITS_2021 = [
    make_credit_2021_row(2021, 1, "Agencia de Faros", "Obras", "150,5", "10"),
    make_credit_2021_row(2010, 2, "Tribunal de Balsas", None, "4"),
    make_credit_2021_row(2011, 3, None, "obras", "1.000,5", ""),
    make_credit_2021_row(2021, 103, "Nueva", "Arriendos", "3"),
    make_credit_2021_row(2021, None, "Sin código", "Obras", "n/d"),
]

EXTRACTIONS = [
    ("1", "Faros (leído)", "Obras", "90", "2011", "a.pdf"),
    ("1", "Faros (leído)", "Obras", "90", "2011", "a.pdf"),
    (" +01 ", "Faros", " Texto libre ", f"1.5e3{NBSP}", "2000", f" b.pdf{NBSP}"),
    ("2", "Balsas y muelles", "Muelles", ".01", "2030", None),
    ("7", "Leído", None, "5.", "2030", ""),
    ("36", "TICS", "", "8", "2005", "c.pdf"),
    ("36", "abcd", None, "8", "2006", "c.pdf"),
    *[
        (n, "Nombre", "X", "1", "2011", "d.pdf")
        for n in ("0", "37", "7.0", "", "9" * 20, None)
    ],
    *[
        ("1", "Nombre", "X", "1", year, "d.pdf")
        for year in ("1999", "2031", "2011-12", None)
    ],
    *[
        ("1", "Nombre", "X", amount, "2011", "e.pdf")
        for amount in ("0", "-1", "1,5", "inf", None)
    ],
    *[
        ("1", name, "X", "1", "2011", "e.pdf")
        for name in (" abc ", "TIC equipo", " Silla ", None)
    ],
    ("1", "Unidad\tX", "X", "1e999", "2011", "e.pdf"),
]

_RECORD_JSON = (
    '{"inciso": 1, "denominacion_inciso": " Faros ", "monto": "5", "fiscal_year": 2011}'
)
EXTRACTION_REPLIES = [
    '[{"inciso": 1.50, "categoria": 1E+2, "monto": 1e15, "fiscal_year": " 1985"},'
    ' {"monto": 1000000000000001, "fiscal_year": 2011}, {"fiscal_year": 2011.0}, {},'
    ' {"inciso": true, "categoria": {"a": 1}, "monto": [1], "fiscal_year": "2030", "otro": 3},'
    ' {"inciso": "true", "categoria": "dijo \\"1\\" \\\\ \\u00f1 =", "fiscal_year": 2011},'
    ' {"inciso": -0, "inciso": -0.0, "monto": "NaN", "fiscal_year": 2011}, {"fiscal_year": 2031}]',
    f" [{_RECORD_JSON},\n{_RECORD_JSON}] \n",
    f"[{_RECORD_JSON}] Espero que sirva.",
    f"[{_RECORD_JSON}, {_RECORD_JSON[:20]}",
    f"[{_RECORD_JSON}, null]",
    f"[{_RECORD_JSON}, 7]",
    f"[{_RECORD_JSON}, [{_RECORD_JSON}]]",
    f"[{_RECORD_JSON},]",
    f"[{_RECORD_JSON}], [{_RECORD_JSON}]",
    f"[{_RECORD_JSON}]]",
    _RECORD_JSON,
    '[{"monto": NaN, "fiscal_year": 2011}]',
    '[{"inciso": 01, "fiscal_year": 2011}]',
    '[{12: 1, "fiscal_year": 2011}]',
    "[{'fiscal_year': 2011}]",
    *("[]", "", "null", "No encuentro datos.", None),
]
CHECKPOINTS = [
    *[
        (index, f"r{index}.pdf", at_hour(1), reply)
        for index, reply in enumerate(EXTRACTION_REPLIES)
    ],
    (101, "a.pdf", at_hour(2), f"[{_RECORD_JSON}]"),
    (100, "a.pdf", at_hour(2), "[]"),
    (102, "a.pdf", at_hour(1), "[]"),
    (103, "b.pdf", at_hour(1), f"[{_RECORD_JSON}]"),
    (104, "c.pdf", at_hour(1), f"[{_RECORD_JSON}]"),
    (105, "c.pdf", at_hour(2), "cortado"),
    (106, " d.pdf", at_hour(1), f"[{_RECORD_JSON}]"),
]


def reply(*packages: dict) -> str:
    return json.dumps({"success": True, "result": {"results": list(packages)}})


def make_resource(
    resource_id, url="https://portal.example/comun.csv", **overrides
) -> dict:
    return {"id": resource_id, "format": "CSV", "url": url, **overrides}


CATALOG_REPLIES = [
    (9, at_hour(0), reply({"name": "faros", "resources": [make_resource("retirado")]})),
    (
        8,
        at_hour(0),
        reply(
            {"name": "vaciado", "resources": [make_resource("retirado")]},
            {"name": "viejo"},
        ),
    ),
    (
        2,
        at_hour(5),
        reply(
            {"name": "faros", "resources": [make_resource("pisado")]},
            {
                "name": "faros",
                "title": EMOJI * 70,
                "resources": [
                    make_resource("a", name="primero"),
                    make_resource("a", name="Serie", format="csv"),
                    make_resource("a", format="PDF"),
                    make_resource("tipos", name="Serie", datastore_active=True),
                    make_resource(
                        "largo",
                        "https://portal.example/largo.csv",
                        datastore_active=False,
                    ),
                    make_resource(
                        "roto", "https://portal.example/roto.csv", name="Serie"
                    ),
                    make_resource("dump", name="credito_2020_a"),
                    make_resource("sin-bajar", "https://portal.example/nunca.csv"),
                    make_resource("b", url=""),
                    make_resource("c", format=" CSV"),
                    make_resource(None),
                    {"id": "d"},
                ],
            },
            {"name": "vaciado", "title": "", "resources": None},
            {
                "name": "../fuera",
                "resources": [
                    make_resource("x/y"),
                    make_resource("n" * 300, name="Otra"),
                ],
            },
            {"name": None, "resources": [make_resource("huerfano")]},
        ),
    ),
    (1, at_hour(5), reply({"name": "faros", "resources": []})),
    (3, at_hour(9), reply({"name": "faros"}, {"name": "cortado"})[:-6]),
    (4, at_hour(9), reply({"name": "faros"}) + "<!-- proxy -->"),
    (5, at_hour(9), '{"result": {"results": {"name": "faros"}}}'),
    (6, at_hour(9), f"[{reply({'name': 'faros'})}]"),
    (7, at_hour(9), None),
    (
        10,
        at_hour(9),
        reply({"resources": "", "name": "raro"}, None, 7, {"name": "vecino"}),
    ),
]

MANIFEST = [
    ("credito_2011_a", "dump", "c2011", None, None),
    ("credito_2019_igual", "dump", "c2011", None, None),
    ("credito_2020_a", "dump", "c2020", None, None),
    ("credito_resumen_roto", "dump", "roto", None, None),
    ("credito_2021_a", "dump", "c2021", None, None),
    ("credito_2022_a", "dump", "c2021", None, None),
    ("organismos", "dump", "tipos", None, None),
    ("sin_recurso", "dump", None, "https://portal.example/comun.csv", None),
    ("empresas", "portal", None, "https://portal.example/comun.csv", None),
    ("historial", "portal", None, "https://portal.example/largo.csv", None),
    ("plantilla", "portal", None, "https://portal.example/tardio.csv", None),
    ("sin_url", "portal", "tipos", None, None),
    ("otro_canal", "Dump", "tipos", None, None),
]

EDGE_CASE_CSV_FILES = [
    *(
        b"",
        None,
        BOM.encode(),
        b"a,b",
        b"a,b\r\n\r\n",
        b"\n\na\r1\r\r2",
        b'a\n""\n',
        b"a\n \n",
    ),
    *(b'a,b\n"1,2\n3,4', b'a,b\n"1"x,2', b'a,b\n"1" ,2', b"a,b\n1,2,"),
    *(b"a\n\xf1", b"a\n\xed\xa0\x80"),
    *(b'a,b\n1"2,\\"\n "3",4', b'"a\n,""b",c\n"x\r\n\r\ny",""""'),
    *(b"a;b\n1;2\n", b",\n,\n", b"a\n\x00"),
    f"{BOM}{BOM}a\n{BOM}1".encode(),
]
_MIXED_TYPES_CSV = (
    f"{BOM}entero,grande,punto,coma,mezcla,texto,nada,,AÑO,año,Crédito,igual\r\n"
    '+7,9223372036854775807,1.,"1,5","1,5", 12,,1,2011,NaN,1e999,0.1\r\n'
    '-007,9223372036854775808,+.5e1,"-,5E-1",2.5,3,"",2,2012,null,1,0.1\r\n'
    "-9223372036854775808,1,1e-999,+4,3,4,,,,,,0.1\r\n"
    "9007199254740993\r\n"
)
_CSV_BY_URL = {
    dump_url("tipos"): _MIXED_TYPES_CSV,
    dump_url("roto"): 'AÑO,ORG_ID\n2020,"1',
    dump_url("c2011"): (
        "_id,AÑO,A_O,ORG_ID,ORG_NOMBRE,MONTO_VIGENTE,monto_vigente, UE_ID\n"
        '1,2011,1999, 1 , Faros ,"10,5",7,3\n2,2011.0,2011,1,x,1,1,1\n\n3,2012,,2\n4,,,2\n'
    ),
    dump_url("c2020"): "A_O,ORG_ID,MONTO_VIGENTE,UE_ID\n2020,1,5,x\n2020,1,5,x\n",
    dump_url(
        "c2021"
    ): 'año,organismo_codigo,credito,ejecutado\n2021,1,"1.234,5",3.5\n2021,2,8,\n',
    "https://portal.example/comun.csv": 'monto,Programa\n"1,5",a\n' + "2,b\n" * 6,
    "https://portal.example/largo.csv": "n,m\n" + "1,2\n" * 5000 + "1.5,2\n",
    "https://portal.example/tardio.csv": "n,m\n" + ",1\n" * 4999 + ",1.5\n" + "7,2\n",
}
CSV_DOWNLOADS = [
    *[
        (n, url, at_hour(24), 200, text.encode())
        for n, (url, text) in enumerate(_CSV_BY_URL.items(), 10)
    ],
    *[
        (n, "https://x.example/raro", at_hour(-n), 200, raw)
        for n, raw in enumerate(EDGE_CASE_CSV_FILES, 100)
    ],
    (1, dump_url("tipos"), at_hour(24), 200, b"empatado\n1\n"),
    (50, dump_url("tipos"), at_hour(-0.001), 299, b"anterior\n1\n"),
    (51, "https://portal.example/roto.csv", at_hour(0), 200, b"a\n1\n"),
    (52, "https://portal.example/roto.csv", at_hour(167.999), 403, b"a\n1\n"),
    (53, "https://portal.example/roto.csv", at_hour(168), None, None),
    (54, "https://portal.example/caido.csv", at_hour(168), 300, b"\xff"),
]

_SITE_URL = "https://sitio.example"
_FILES_PATH = "/sites/default/files"
_PAGE_HTML = f"""<!DOCTYPE html><title><a href="{_FILES_PATH}/titulo.pdf"></title>
<a href="{_FILES_PATH}/x/a.pdf">falla</a> <A HREF='../..{_FILES_PATH}/y/a.pdf'>sirve</A>
<a href={_FILES_PATH}/z/a.pdf>después</a> <a href="{_SITE_URL}{_FILES_PATH}/x/a.pdf">otra vez</a>
<a title="a > b" data-href="{_FILES_PATH}/no.pdf"\n href = "//otro.example{_FILES_PATH}/ñ &amp; b.pdf">
<a href="{_FILES_PATH}/c&#46;pdf" href="{_FILES_PATH}/segundo.pdf"> <a href="{_FILES_PATH}/d&e&ntilde;.pdf"/>
<a href="{_SITE_URL}/q/..{_FILES_PATH}/tal-cual.pdf"> <a href=".{_FILES_PATH}//./doble.pdf">
<a href="?f={_FILES_PATH}/consulta.pdf"> <a href="../../../..{_FILES_PATH}/lago.pdf"> 1 < 2
<!-- <a href="{_FILES_PATH}/no.pdf"> --> <SCRIPT>"<a href='{_FILES_PATH}/no.pdf'>"</SCRIPT >
<img alt='<a href="{_FILES_PATH}/no.pdf">'> <abbr href="{_FILES_PATH}/no.pdf"> <a href> <a name="x">
<a href="{_FILES_PATH}/no.pdf "> <a href="{_FILES_PATH}/no.PDF"> <a href="sites/default/files/no.pdf">
<p class=it's><a href="{_FILES_PATH}/vacio.pdf"> <!-- <a href="{_FILES_PATH}/no.pdf">"""
SITE_PAGES = [
    (2, f"{_SITE_URL}/es/cuentas/uno?p=1#arriba", at_hour(0), _PAGE_HTML),
    (
        3,
        _SITE_URL,
        at_hour(0),
        f'<a href="v{_FILES_PATH}/f.pdf"><a href="{_FILES_PATH}/z/a.pdf">',
    ),
    (
        1,
        _SITE_URL,
        at_hour(9),
        f'<a href="{_FILES_PATH}/w/a.pdf"><a href="{_FILES_PATH}/cortado.pdf',
    ),
    (4, "ftp://sitio.example/", at_hour(0), _PAGE_HTML),
    (5, "/relativa", at_hour(0), _PAGE_HTML),
    (6, _SITE_URL, at_hour(0), None),
]

REPORT_PDF = make_pdf(
    b"Ejercicio 2011", b"Inciso 1  Faros \\(norte\\)  Vi\xe1ticos  1500"
)
PDF_DOWNLOADS = [
    (1, f"{_SITE_URL}{_FILES_PATH}/x/a.pdf", at_hour(2), 503, b"<html>"),
    (2, f"{_SITE_URL}{_FILES_PATH}/x/a.pdf", at_hour(1), 200, REPORT_PDF),
    (4, f"{_SITE_URL}{_FILES_PATH}/y/a.pdf", at_hour(1), 200, b"<html>"),
    (3, f"{_SITE_URL}{_FILES_PATH}/y/a.pdf", at_hour(1), 404, None),
    (5, f"{_SITE_URL}{_FILES_PATH}/z/a.pdf", at_hour(1), 200, REPORT_PDF[:-8]),
    (
        6,
        f"{_SITE_URL}{_FILES_PATH}/lago.pdf",
        at_hour(1),
        200,
        REPORT_PDF + b"\xff" * 1018,
    ),
    (
        7,
        f"{_SITE_URL}{_FILES_PATH}/lago.pdf",
        at_hour(1),
        200,
        REPORT_PDF + b"\xff" * 1019,
    ),
    (8, f"{_SITE_URL}{_FILES_PATH}/vacio.pdf", at_hour(200), 204, None),
    (9, f"https://otro.example{_FILES_PATH}/ñ & b.pdf", at_hour(-1), 200, REPORT_PDF),
    (10, f"{_SITE_URL}{_FILES_PATH}/c.pdf", at_hour(1), None, REPORT_PDF),
    (11, "sin-barra", at_hour(1), 200, REPORT_PDF.replace(b"startxref", b"STARTXREF")),
    (12, f"{_SITE_URL}/carpeta/", at_hour(1), 200, b""),
    (13, f"{_SITE_URL}/..", at_hour(1), 200, b"%PDF"),
]

LAKE_OBJECTS = [
    (path, size, at_hour(-999))
    for path, size in {
        "raw/pdfs/": 0,
        "raw/pdfs/lago.pdf": 512,
        "raw/pdfs/2011/a.pdf": 1536,
        "raw/pdfs/2011/": 0,
        "raw/pdfs/b.pdf": 2560,
        "raw/pdfs/e.pdf": 0,
        "raw/pdfs/Z.PDF": 513,
        "raw/pdfs/ñ.pdf": 2**33,
        "raw/pdfs_viejos/a.pdf": 1,
        "RAW/ckan/faros_a.parquet": 1,
        "raw/transparency/empresas.parquet": 10,
        "raw/transparency/copias/empresas.parquet": 0,
    }.items()
]

TABLES = {
    "raw_budget_credits_int": CREDITS_INT,
    "raw_budget_credits_str": CREDITS_STR,
    "raw_budget_credits_2021": CREDITS_2021,
    "raw_pdf_extractions": EXTRACTIONS,
    "extraction_checkpoints": CHECKPOINTS,
    "catalog_replies": CATALOG_REPLIES,
    "dataset_manifest": MANIFEST,
    "csv_downloads": CSV_DOWNLOADS,
    "site_pages": SITE_PAGES,
    "pdf_downloads": PDF_DOWNLOADS,
    "lake_objects": LAKE_OBJECTS,
}
