"""Reference definitions of the query results, written in plain DuckDB SQL.

Each package keeps one `.sql` file per result in its `sql` folder. They favour readability over
scalability, and the tests compare the Spark jobs against them. A file may select from the input
tables and from any other definition by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _files()


def get_definition(name: str) -> str:
    """Return a SQL statement that computes the named result from the input tables."""
    return build_standalone_query(f"SELECT * FROM {name}")


def build_standalone_query(statement: str) -> str:
    """Return `statement` with the definitions it depends on prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if has_definition(source) and source not in dependencies:
                body = _files()[source].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[source] = body

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{source} AS (\n{body})" for source, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
