"""Detect and redact personally identifiable information (PII).

Regexes with validators detect e-mail addresses, IPv4 addresses, card numbers and international
phone numbers. A semi-Markov conditional random field covers what they miss: mistyped card numbers,
national phone formats, IPv6, bank accounts, identity numbers, secrets, dates of birth, street
addresses and names that follow a title. Names without a title need a model trained on such names.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.batches import (
    Columns,
    annotate,
    unnest_metadata_columns,
    nest_metadata_columns,
)
from erario.llm.pii_examples import FORMATS, generate_examples
from erario.llm.segments import find_candidate_texts
from erario.llm.semi_crf import Span, SpanModel

GENERATED_EXAMPLES = 4_000
MAX_EXAMPLE_CHARS = 300
SLICE_BYTES = 2 << 20
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_ipv4(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _digits(match[0])[::-1]
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Maps each PII kind to its regex and match validator. The optional domain and the look-behind
# prevent a long run of letters or digits from being rescanned from every character.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1] is not None,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_valid_ipv4),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda match: 9 <= len(_digits(match[0])) <= 15,
    ),
}


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, sorted by start, then kind."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in filter(is_valid, pattern.finditer(text))
    ]
    return sorted(spans, key=lambda span: span[1])


@cache
def standard_model() -> SpanModel:
    """Return the default span model, trained on synthetic examples only."""
    return SpanModel.fit(generate_examples(GENERATED_EXAMPLES), list(FORMATS))


def train_model(labelled_df: DataFrame, max_examples: int = 20_000) -> SpanModel:
    """Train a span model on synthetic examples plus labelled rows, which may add new PII kinds.

    ``labelled_df`` has ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end`` structs.
    Of the rows with at most ``MAX_EXAMPLE_CHARS`` characters, the ``max_examples`` with the lowest
    hash are sampled.
    """
    eligible_df = labelled_df.select("text", "spans").filter(
        F.length("text") <= MAX_EXAMPLE_CHARS
    )
    examples = generate_examples(GENERATED_EXAMPLES) + [
        (text, [(span.kind, span.start, span.end) for span in spans or []])
        for text, spans in eligible_df.orderBy(F.xxhash64("text", "spans")).take(
            max_examples
        )
    ]
    new_kinds = {kind for _, spans in examples for kind, _, _ in spans} - set(FORMATS)
    random.Random(0).shuffle(examples)
    return SpanModel.fit(examples, [*FORMATS, *sorted(new_kinds)])


def _detect_spans(
    texts: pa.Array, model: SpanModel
) -> Iterator[tuple[int, str, list[tuple]]]:
    """Yield ``(index, text, spans)`` for each text in which PII is detected."""
    indices = np.arange(len(texts)) if model.every_span else find_candidate_texts(texts)
    if not len(indices):
        return
    candidates = texts.take(indices)
    ranks = {
        kind: rank for rank, kind in enumerate(dict.fromkeys([*PATTERNS, *model.kinds]))
    }
    for index, text, model_spans in zip(
        indices, candidates.to_pylist(), model.spans(candidates)
    ):
        spans, covered = [], bytearray(len(text))
        for kind, start, end in pattern_spans(text):
            spans.append((kind, start, end, True))
            covered[start:end] = b"\1" * (end - start)
        spans += [
            (*span, False) for span in model_spans if 0 in covered[span[1] : span[2]]
        ]
        if spans:
            yield index, text, sorted(
                spans, key=lambda span: (span[1], ranks[span[0]], span[2])
            )


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus the PII ``spans`` in each row's full text.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``by_pattern``
    flag for regex matches. Model spans are included unless regex spans fully cover them. Spans are
    sorted by start, then kind. Null or empty texts have no spans, and duplicate rows get identical
    spans. An existing ``spans`` column is overwritten. This does not trigger a shuffle.
    """
    model = model or standard_model()

    def detect_batch(texts: pa.Array) -> Columns:
        spans_by_index = {i: spans for i, _, spans in _detect_spans(texts, model)}
        return [[spans_by_index.get(i, []) for i in range(len(texts))]]

    return annotate(docs, detect_batch, f"spans {_SPANS_SCHEMA}", keep, SLICE_BYTES)


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each PII span with a tag such as ``<EMAIL>``; overlapping spans share one tag.

    ``n_chars``, if present, is recomputed for redacted texts. Rows without spans, including null
    texts, and all other columns are left unchanged.
    """
    model = model or standard_model()

    def redact_batch(texts: pa.Array) -> Columns:
        redacted_by_index = {
            i: _mask_spans(text, spans)
            for i, text, spans in _detect_spans(texts, model)
        }
        return [list(map(redacted_by_index.get, range(len(texts))))]

    annotated_df = annotate(
        nest_metadata_columns(docs),
        redact_batch,
        "redacted string",
        max_bytes=SLICE_BYTES,
    )
    n_chars = F.coalesce(F.length("redacted"), "others.n_chars")
    return unnest_metadata_columns(
        annotated_df, docs.columns, text=F.coalesce("redacted", "text"), n_chars=n_chars
    )
