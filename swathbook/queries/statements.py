"""Load the DuckDB reference SQL stored alongside the queries, which defines their expected results.

Statements reference input tables by name, and may also reference another ``.sql`` file as if it were a table.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def statement(name: str) -> str:
    """Return the statement in ``<name>.sql`` with its dependencies inlined."""
    return inline_ctes(_SQL_FILES[name].read_text())


def inline_ctes(sql: str) -> str:
    """Prepend the SQL files that a statement depends on as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in _TABLE_NAME_PATTERN.findall(query):
            if name in _SQL_FILES and name not in ctes:
                definition = _SQL_FILES[name].read_text()
                collect_dependencies(definition)
                ctes[name] = definition

    collect_dependencies(sql)
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"
