"""Independent DuckDB reference queries for validating the results of the Spark jobs.

Each query is a ``.sql`` file next to the job it validates and reads the input tables as views.
A ``-- uses: a, b`` line declares its dependencies on other queries.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = [*_PACKAGE_DIR.glob("plans/*/*.sql"), *_PACKAGE_DIR.glob("streaming/*.sql")]
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(sql: str) -> list[str]:
    dependencies = []
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            dependencies += [*_resolve_dependencies(_load_statements()[name]), name]
    return list(dict.fromkeys(dependencies))


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` as a single query with its dependencies inlined as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(sql)
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"answer AS (\n{sql})"]) + "\nSELECT * FROM answer"
    )


def get_query(name: str) -> str:
    """Return the query stored under ``name``, with its dependencies inlined."""
    return inline_dependencies(_load_statements()[name])


def names() -> set[str]:
    """Return the names of all queries, including shared dependencies."""
    return set(_load_statements())
