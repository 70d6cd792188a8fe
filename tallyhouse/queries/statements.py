"""DuckDB SQL reference implementations used to independently verify query results.

Each `sql/<query>.sql` reads from the data folder's tables and the shared views in `sql/views`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"


def statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def statement(name: str) -> str:
    """Load a query's SQL, including the shared views it depends on."""
    return with_views((_SQL_FOLDER / f"{name}.sql").read_text())


def with_views(sql: str) -> str:
    """Make `sql` self-contained by defining its shared views as CTEs, in dependency order."""
    views = {
        path.stem: path.read_text() for path in (_SQL_FOLDER / "views").glob("*.sql")
    }
    required_views: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        for token in re.findall(r"\w+", text):
            if token in views and token not in required_views:
                collect_dependencies(views[token])
                required_views[token] = views[token]

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{text})" for name, text in required_views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if required_views else sql
