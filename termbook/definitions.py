"""Reference SQL definitions of the jobs with their default settings, in DuckDB's dialect.

A definition expresses a job's expected output as simply as possible, ignoring scalability, and the
tests compare the job against it. Each is a ``<name>.sql`` file in the ``sql`` folder next to the
job's code. A ``-- uses: a, b`` line includes other definitions as CTEs with those names, and ``$a``
inlines a whole definition so that it runs against tables overridden by the enclosing query.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_sql_definition(name: str) -> str:
    """Return a self-contained query that computes ``name`` from the source tables."""
    dependencies = dict.fromkeys(_resolve_dependencies(name))
    ctes = ",\n".join(
        f"{cte} AS (\n{_expand_references(cte)})" for cte in (*dependencies, name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_definition_names() -> list[str]:
    """Return the names of all definitions, including shared relations."""
    return sorted(_load_sql_files())


def _expand_references(name: str) -> str:
    return re.sub(
        r"\$(\w+)", lambda match: get_sql_definition(match[1]), _load_sql_files()[name]
    )


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [
        resolved
        for dep in direct_deps
        for resolved in (*_resolve_dependencies(dep), dep)
    ]


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
