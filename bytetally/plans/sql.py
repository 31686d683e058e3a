"""Reference DuckDB SQL for each plan, written against views named after the input tables.

Each query lives next to its plan's code, in a ``.sql`` file named after the plan. The queries favour readability
over performance, and the tests compare plan output against them. A file can declare dependencies on a
``-- uses:`` line and then select from them. Queries used by several packages live in ``shared``.
"""

import re
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    subdirs = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    sql_files = (
        file
        for subdir in subdirs
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def has_sql(name: str) -> bool:
    """Return whether the plan has a reference SQL query. Approximations and fitted models have none."""
    return name in _load_statements()


def _resolve_dependencies(name: str) -> dict[str, str]:
    query = _load_statements()[name]
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(query):
        for dependency_name in line.split(", "):
            dependencies |= _resolve_dependencies(dependency_name)
    return dependencies | {name: query}


def build_sql(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies included as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{query})"
        for cte_name, query in _resolve_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
