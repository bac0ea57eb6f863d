"""Reference DuckDB SQL queries that define each job's expected output for tests.

The queries are stored in `sql` directories next to the jobs. A query declares its dependencies in
a `-- uses:` comment.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def sql_definition(name: str) -> str:
    """Return a self-contained query. Input tables must be registered as views of the same name."""
    return with_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of `query` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split():
            if name not in dependencies:
                dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    collect_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
