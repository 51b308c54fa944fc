"""Link extraction from HTML pages and resolution to absolute URLs.

Pages are scanned on the JVM. Only candidate URLs are sent to Python, which provides the table of
HTML character references.
"""

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?>"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
# Elements whose content is raw text, even if it looks like markup.
_TEXT_ELEMENTS = "iframe|noembed|noframes|script|style|textarea|title|xmp"
_RAW_TEXT = rf"<({_TEXT_ELEMENTS}){_NAME_END}{_ATTRIBUTES}.*?(?:</\1{_NAME_END}|\z)"
_ANCHOR = rf"<a{_NAME_END}(?:[\s/]++|(?!href[\s/>=]){_ATTRIBUTE})*+href\s*+=\s*+({_VALUE}){_ATTRIBUTES}>"
_OTHER_TAG = rf"</?[a-z][^\s/>]*+{_ATTRIBUTES}|<[!?/][^>]*+"
# Match non-anchor markup too, so that anchor-like text inside it is skipped.
_MARKUP = f"(?is){_COMMENT}|{_RAW_TEXT}|{_ANCHOR}|{_OTHER_TAG}"
_HREF_GROUP = 2
_QUOTED_VALUE = r"""(?s)\A(["'])(.*)\1\z"""

_CHARACTER_REFERENCE = re.compile(
    r"&(#[0-9]{1,32};?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+[;=]?)"
)
# Scheme, authority, path, query and fragment with their delimiters (RFC 3986, appendix B).
_URL_PARTS = re.compile(
    r"([a-zA-Z][a-zA-Z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.S
)


def is_http_url(url: Column) -> Column:
    """Check whether a URL is absolute and uses HTTP or HTTPS."""
    return url.rlike(r"(?i)\Ahttps?://[^/?#]")


def extract_hrefs(page: Column) -> Column:
    """Extract non-empty ``href`` values from ``a`` elements, in page order and without decoding."""
    raw_hrefs = F.array_remove(
        F.regexp_extract_all(page, F.lit(_MARKUP), _HREF_GROUP), ""
    )
    return F.transform(
        raw_hrefs, lambda href: F.regexp_replace(href, _QUOTED_VALUE, "$2")
    )


def decode_attribute(value: str) -> str:
    """Decode character references as browsers do in attributes, leaving ``&copy=1`` unchanged."""

    def decode_reference(match: re.Match) -> str:
        is_known = match[1].startswith("#") or match[1] in html5
        return html.unescape(match[0]) if is_known else match[0]

    return _CHARACTER_REFERENCE.sub(decode_reference, value)


def _remove_dot_segments(path: str) -> str:
    segments = path.split("/")[1:]
    output_segments: list[str] = []
    for segment in segments:
        if segment == "..":
            del output_segments[-1:]
        elif segment != ".":
            output_segments.append(segment)
    if segments and segments[-1] in (".", ".."):
        output_segments.append("")
    return "".join(f"/{segment}" for segment in output_segments)


def resolve_url(base_url: str, href: str) -> str:
    """Resolve ``href`` against an absolute base URL according to RFC 3986.

    Unlike ``urllib.parse.urljoin``, this never raises and preserves whitespace and empty path
    segments, so the result matches the URL in the fetch log.
    """
    scheme, authority, path, query, fragment = _URL_PARTS.match(href).groups("")
    if scheme:
        return href
    scheme, base_authority, base_path, base_query, _ = _URL_PARTS.match(
        base_url
    ).groups("")
    if not authority and not path:
        return scheme + base_authority + base_path + (query or base_query) + fragment
    if not authority and not path.startswith("/"):
        path = f"{base_path.rpartition('/')[0]}/{path}"
    return (
        scheme
        + (authority or base_authority)
        + _remove_dot_segments(path)
        + query
        + fragment
    )


def extract_matching_links(
    url: Column, page: Column, suffix: str, substring: str
) -> Column:
    """Return distinct absolute links whose ``href`` has the suffix and substring, in page order."""

    def resolve_matching_hrefs(base_url: str, hrefs: list[str] | None) -> list[str]:
        decoded_hrefs = map(decode_attribute, hrefs or [])
        return [
            resolve_url(base_url, h)
            for h in decoded_hrefs
            if h.endswith(suffix) and substring in h
        ]

    @F.arrow_udf(ArrayType(StringType()))
    def resolve_links(base_urls: pa.Array, hrefs: pa.Array) -> pa.Array:
        links = list(
            map(resolve_matching_hrefs, base_urls.to_pylist(), hrefs.to_pylist())
        )
        return pa.array(links, pa.list_(pa.string()))

    def is_candidate(href: Column) -> Column:
        return href.contains("&") | (href.endswith(suffix) & href.contains(substring))

    candidates = F.when(is_http_url(url), F.filter(extract_hrefs(page), is_candidate))
    return F.array_distinct(resolve_links(url, candidates))
