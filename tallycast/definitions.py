"""Reference implementations of the deterministic queries in DuckDB SQL.

Each SQL file is in the ``sql`` directory next to its query. They favour clarity over scalability and share no
code with the Spark jobs, so tests can use them as an independent check on the Spark results.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_sql_query(name: str) -> str:
    """Build a single SQL statement over the input tables, including the named query's dependencies as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    body = _SQL_FILES[name].read_text(encoding="utf-8")
    if not dependencies:
        return body
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_SQL_FILES[dep].read_text(encoding='utf-8')})"
        for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in _RELATION_PATTERN.findall(
            _SQL_FILES[name].read_text(encoding="utf-8")
        )
        if table in _SQL_FILES
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )
