"""Reference SQL that specifies the expected result of each query.

Each package keeps one DuckDB statement per query in its ``sql`` folder. They favour clarity over speed, and the
tests compare the Spark queries against them. A statement declares its dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def spec_names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def spec_sql(name: str) -> str:
    """Return the complete SQL for the query ``name``. It reads from views named after the source tables."""
    return prepend_ctes(_load_statement(name))


def prepend_ctes(statement: str) -> str:
    """Prepend the transitive dependencies of ``statement`` as common table expressions."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql = _load_statement(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def _load_statement(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL statement is named {name}")
