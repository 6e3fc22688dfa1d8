"""Reference DuckDB SQL queries that define each job's expected output from the input tables.

They favor clarity over scalability, and the tests compare each job with its reference query.
A file ``sql/NAME.sql`` can declare dependencies on others with a first line ``-- uses: A, B``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("**/sql/*.sql"))}


def expand_dependencies(sql: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    statement_files = find_statement_files()
    dependencies = {}

    def collect_dependencies(body: str) -> None:
        header = re.match(r"-- uses: (.+)", body)
        for name in header.group(1).split(", ") if header else ():
            if name not in dependencies:
                collect_dependencies(
                    dependency_sql := statement_files[name].read_text(encoding="utf-8")
                )
                dependencies[name] = dependency_sql

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies expanded."""
    return expand_dependencies(find_statement_files()[name].read_text(encoding="utf-8"))
