"""Normalize chat records of various layouts to canonical turns with built-in Spark functions only.

A record's fingerprint is the hash of its non-null nested field paths, such as
``messages[].role``. Each layout declares its paths and how they map to turns, which determines the
fingerprints it matches. To support another dataset, add an entry to ``LAYOUTS``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import md5
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from erario.functions.text import quoted

LIST_PATH_SEPARATOR = "[]."


@dataclass(frozen=True)
class FixedRoleTurn:
    """A fixed-role turn that joins its non-empty fields with blank lines; omitted if all are null."""

    role: str
    paths: tuple[str, ...]

    def turns(self, resolver: _FieldResolver) -> Column:
        """Return an array of zero or one turns."""
        values = [resolver.value(path) for path in self.paths]
        text = F.concat_ws("\n\n", *(F.when(value != "", value) for value in values))
        turn_count = F.coalesce(*values).isNotNull().cast("int")
        return F.array_repeat(_build_turn(F.lit(self.role), text), turn_count)


@dataclass(frozen=True)
class DynamicRoleTurns:
    """Turns whose role is read from a field: a single turn, or one per element for array paths."""

    role_path: str
    text_path: str
    aliases: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths that the turns are read from."""
        return self.role_path, self.text_path

    def turns(self, resolver: _FieldResolver) -> Column:
        """Return an array of turns with role aliases resolved."""

        def normalize_turn(role: Column, text: Column) -> Column:
            alias_cases = (F.when(role == alias, name) for alias, name in self.aliases)
            return _build_turn(F.coalesce(*alias_cases, role), text)

        roles, texts = map(resolver.value, self.paths)
        is_array = LIST_PATH_SEPARATOR in self.role_path
        return (
            F.zip_with(roles, texts, normalize_turn)
            if is_array
            else F.array(normalize_turn(roles, texts))
        )


@dataclass(frozen=True)
class ChatLayout:
    """A record layout, defined by its required field paths and the parts that produce its turns."""

    name: str
    required: tuple[str, ...]
    parts: tuple[FixedRoleTurn | DynamicRoleTurns, ...]

    @property
    def paths(self) -> set[str]:
        """All required and optional field paths of the layout."""
        return {*self.required, *(path for part in self.parts for path in part.paths)}

    def fingerprints(self) -> list[str]:
        """Return a fingerprint for each non-empty set of paths that includes the required ones."""
        optional = self.paths - set(self.required)
        subsets = (
            subset
            for n in range(len(optional) + 1)
            for subset in combinations(optional, n)
        )
        path_keys = (",".join(sorted([*self.required, *subset])) for subset in subsets)
        return sorted(
            md5(path_key.encode()).hexdigest() for path_key in path_keys if path_key
        )


_SYSTEM_TURN = FixedRoleTurn("system", ("system",))
_ROLE_ALIASES = (
    ("human", "user"),
    ("gpt", "assistant"),
    ("bot", "assistant"),
    ("model", "assistant"),
)

# Layouts of common public instruction and chat datasets. Each record uses the first that matches.
LAYOUTS = (
    ChatLayout("turn", (), (DynamicRoleTurns("role", "text"),)),
    ChatLayout(
        "message",
        ("role", "content"),
        (DynamicRoleTurns("role", "content", _ROLE_ALIASES),),
    ),
    ChatLayout(
        "messages",
        ("messages[].role",),
        (
            _SYSTEM_TURN,
            DynamicRoleTurns("messages[].role", "messages[].content", _ROLE_ALIASES),
        ),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM_TURN,
            DynamicRoleTurns(
                "conversations[].from", "conversations[].value", _ROLE_ALIASES
            ),
        ),
    ),
    ChatLayout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("instruction", "input", "context")),
            FixedRoleTurn("assistant", ("output", "response")),
        ),
    ),
    ChatLayout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("completion", "response")),
        ),
    ),
    ChatLayout(
        "question",
        ("question",),
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("context", "question")),
            FixedRoleTurn("assistant", ("answer", "response")),
        ),
    ),
)


def _build_turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


def iter_field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the path of every leaf field in a schema."""
    if isinstance(data_type, StructType):
        for field in data_type:
            name = quoted(field.name) if "." in field.name else field.name
            yield from iter_field_paths(
                field.dataType, f"{prefix}.{name}" if prefix else name
            )
    elif isinstance(data_type, ArrayType):
        yield from iter_field_paths(data_type.elementType, f"{prefix}[]")
    else:
        yield prefix


class _FieldResolver:
    """Resolve field paths to string columns. Paths not in the schema give null or an empty array."""

    def __init__(self, schema: StructType):
        self.paths = set(iter_field_paths(schema))

    def value(self, path: str) -> Column:
        segments = path.replace(LIST_PATH_SEPARATOR, ".").split(".")
        field = (
            F.col(".".join(map(quoted, segments)))
            if path in self.paths
            else F.lit(None)
        )
        if LIST_PATH_SEPARATOR in path:
            return F.coalesce(field.cast("array<string>"), F.array())
        return field.cast("string")

    def fills(self, path: str) -> Column:
        value = self.value(path)
        return (
            F.exists(value, F.isnotnull)
            if LIST_PATH_SEPARATOR in path
            else value.isNotNull()
        )


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (an array of role and text) to each record.

    The DataFrame may mix layouts, for example when JSON files are read together. Fields that no
    layout declares are ignored. A null role or text becomes an empty string. Unmatched records are
    kept with null ``layout`` and ``turns``. Existing columns with the same names are overwritten.
    """
    resolver = _FieldResolver(records.schema)
    known_paths = resolver.paths & {path for layout in layouts for path in layout.paths}
    non_null_paths = F.concat_ws(
        ",", *(F.when(resolver.fills(path), path) for path in sorted(known_paths))
    )

    def select_by_layout(values: Sequence[Column]) -> Column:
        conditions = (
            F.col("fingerprint").isin(layout.fingerprints()) for layout in layouts
        )
        return F.coalesce(*map(F.when, conditions, values))

    turns = [
        F.concat(*(part.turns(resolver) for part in layout.parts)) for layout in layouts
    ]
    return records.withColumn("fingerprint", F.md5(non_null_paths)).withColumns(
        {
            "layout": select_by_layout([F.lit(layout.name) for layout in layouts]),
            "turns": select_by_layout(turns),
        }
    )
