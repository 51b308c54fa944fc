"""PDF validation and text extraction for simple reports."""

import re
import zlib
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TRAILER_BYTES = 1024

_STREAM = re.compile(rb"\bstream\r?\n(.*?)endstream", re.S)
_TEXT_OPERATOR = re.compile(
    rb"\(((?:[^()\\]++|\\.|\([^()]*+\))*+)\)\s*+(?:Tj|'|\")", re.S
)
_UNSUPPORTED_TEXT_OPERATOR = re.compile(rb"\]\s*+TJ|<[0-9A-Fa-f\s]*+>\s*+(?:Tj|'|\")")
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(.))", re.S)
_CONTROL_ESCAPES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
}


def validate_pdf(content: Column) -> Column:
    """Return ``ok`` or a failure reason: ``empty``, ``not_pdf``, ``truncated`` or ``no_xref``."""
    trailer = F.substr(content, F.lit(-TRAILER_BYTES))
    return (
        F.when(content.isNull() | (F.octet_length(content) == 0), "empty")
        .when(~F.startswith(content, F.lit(b"%PDF-")), "not_pdf")
        .when(~F.contains(trailer, F.lit(b"%%EOF")), "truncated")
        .when(~F.contains(trailer, F.lit(b"startxref")), "no_xref")
        .otherwise("ok")
    )


def _decode_escape(escape: re.Match) -> bytes:
    octal, character = escape.groups()
    return (
        bytes([int(octal, 8) & 0xFF])
        if octal
        else _CONTROL_ESCAPES.get(character, character)
    )


def extract_pdf_text(content: bytes) -> str:
    """Extract text from a PDF's uncompressed or deflated content streams, one string per line.

    This supports generated reports in a standard font. Scans and fonts with custom encodings
    need a PDF library, which can be passed to the extraction job in place of :func:`pdf_text`.
    Any unsupported text operator makes the result empty, so partial text never looks complete.
    """
    lines = []
    for stream in _STREAM.findall(content):
        with suppress(zlib.error):
            stream = zlib.decompress(stream)
        if re.search(rb"(?:\A|\s)BT\s", stream):
            if _UNSUPPORTED_TEXT_OPERATOR.search(stream):
                return ""
            lines += [
                _ESCAPE.sub(_decode_escape, text)
                for text in _TEXT_OPERATOR.findall(stream)
            ]
    return b"\n".join(lines).decode("cp1252", errors="replace")


@F.arrow_udf(StringType())
def pdf_text(contents: pa.Array) -> pa.Array:
    """Apply :func:`extract_pdf_text` to a binary column."""
    return pa.array(
        [extract_pdf_text(content or b"") for content in contents.to_pylist()],
        pa.string(),
    )
