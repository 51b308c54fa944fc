"""Reference DuckDB SQL for job results, stored in ``sql`` directories next to the jobs.

A statement references input tables and other statements by name after ``FROM`` or ``JOIN``. Jobs
never run this SQL: it is an independent implementation that the tests compare results against.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    package_dir = Path(__file__).parent.parent
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in package_dir.glob("**/sql/*.sql")
    }


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_load_statements())


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the statements that ``sql`` transitively depends on, in topological order."""
    direct_dependencies = [
        name for name in _RELATION_PATTERN.findall(sql) if name in _load_statements()
    ]
    chains = (
        [*_resolve_dependencies(_load_statements()[name]), name]
        for name in direct_dependencies
    )
    return list(dict.fromkeys(name for chain in chains for name in chain))


def inline_dependencies(sql: str) -> str:
    """Inline the dependencies of ``sql`` as CTEs, so that it reads only input tables."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(sql)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def get_job_sql(name: str) -> str:
    """Return a job's reference SQL with its dependencies inlined."""
    return inline_dependencies(_load_statements()[name])
