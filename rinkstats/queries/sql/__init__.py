"""DuckDB SQL reference implementations of the queries, used for expected results in tests.

Each ``<name>.sql`` is a single SELECT over the tables in a data directory and over other SQL files
in this package, referenced as if they were views. The statements favour clarity over performance.
"""

import re
from importlib import resources


def names() -> set[str]:
    """Return the names of all statements, including helpers used only by other statements."""
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }


def statement(name: str) -> str:
    """Return the SQL for ``name``, ready to run against the tables in a data directory."""
    if name not in names():
        raise KeyError(name)
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prepend a CTE for every statement that ``query`` depends on, directly or transitively."""
    statement_names, ctes = names(), {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in statement_names and name not in ctes:
                body = (
                    resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
                )
                resolve_dependencies(body)
                ctes[name] = f"{name} AS (\n{body})"

    resolve_dependencies(query)
    with_clause = "WITH " + ",\n".join(ctes.values()) + "\n" if ctes else ""
    return f"{with_clause}SELECT * FROM ({query})"
