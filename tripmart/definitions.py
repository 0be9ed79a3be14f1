"""Reference SQL definitions used to validate query results with DuckDB.

Each package stores its statements in a ``sql`` directory. A statement can reference other statements
as tables by declaring them as dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_ROOT = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_definition(name: str, *extra_roots: Path) -> str:
    """Return statement ``name`` as a single query over the source tables, with its dependencies as CTEs."""
    paths = {
        path.stem: path
        for root in (_SQL_ROOT, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }
    statements: dict[str, str] = {}

    def load_statement(statement_name: str) -> None:
        sql = paths[statement_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(","):
                load_statement(dependency.strip())
        statements.setdefault(statement_name, sql)

    load_statement(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
