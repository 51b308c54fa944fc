"""Synthetic documents and helpers shared by the tests and their reference implementations."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from erario.frames import create_local_df

LONG_TEXT = " ".join(
    f"luna{'abcdefg'[n % 7] * (n % 11)} sol mar{'xyz'[n % 3]}" for n in range(60_000)
)

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "size",
        "score",
        "spans",
        "key",
        "row",
        "others",
        "plan",
        "kept",
        "term",
        "group",
        "shard",
    ),
    *("count", "label", "component", "redacted", "place", "_0", "a.b"),
)
EDGE_CASE_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    + ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
)
EDGE_CASE_ROWS = [
    (
        doc_id,
        text,
        lang,
        source,
        None if text is None else len(text),
        *CONFLICTING_COLUMN_NAMES,
    )
    for doc_id, text, lang, source in [
        (1, "the quick brown fox jumps over the lazy dog", "en", "web"),
        (1, "the quick brown fox jumps over the lazy dog", "en", "web"),
        (2, "The Quick\tbrown fox jumps over the lazy dog\n", None, "books"),
        (3, None, "en", None),
        (4, "", "es", "web"),
        (5, " \t\r\n", None, "blank"),
        (6, LONG_TEXT, "es", "books"),
        (-7, "señal \U0001f98a única\x00 del año", "es", None),
        (None, "a row without an id", "en", "web"),
        (2**63 - 1, "12 !?", "en", ""),
    ]
]


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from local rows, coalesced to two partitions."""
    return create_local_df(spark, rows, schema).coalesce(2)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id bigint, text string")


def index_by_doc_id(df: DataFrame) -> dict[int | None, Row]:
    """Collect a DataFrame into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def tokenize(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghij"
) -> list[str]:
    """Generate random words with few duplicates."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]
