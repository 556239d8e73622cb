"""Reference SQL for validating query results with DuckDB.

Each statement lives in a ``sql`` folder next to the code it validates and favors clarity over
speed. A statement can select from the input tables, and from other statements by file name.
``{{name}}`` inlines a statement, so its table names resolve in the scope where it is inlined.
These statements are not used by any job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache
from pathlib import Path

DEFAULT_SQL_DIRS = (Path(__file__).parent,)


def has_sql_query(name: str, folders: Sequence[Path] = DEFAULT_SQL_DIRS) -> bool:
    """Return whether a statement with the given name exists."""
    return name in _load_statements(tuple(folders))


def build_sql_query(name: str, folders: Sequence[Path] = DEFAULT_SQL_DIRS) -> str:
    """Build a self-contained query with the named statement and its dependencies as CTEs."""
    statements = _load_statements(tuple(folders))
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in statements and cte_name not in ctes:
            for dependency in re.findall(
                r"\b(?:FROM|JOIN)\s+(\w+)", statements[cte_name]
            ):
                add_cte(dependency)
            ctes[cte_name] = re.sub(
                r"{{(\w+)}}",
                lambda m: build_sql_query(m[1], folders),
                statements[cte_name],
            )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


@cache
def _load_statements(folders: tuple[Path, ...]) -> dict[str, str]:
    files = (file for folder in folders for file in folder.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
