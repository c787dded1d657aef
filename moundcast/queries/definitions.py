"""Reference implementations of the queries in DuckDB SQL, stored in ``sql/``.

They favour clarity over speed, and the tests compare the Spark results against them.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    path = _SQL_FOLDER / f"{name}.sql"
    if name not in resolved and path.is_file():
        statement = path.read_text(encoding="utf-8")
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
            _resolve_dependencies(table, resolved)
        resolved[name] = statement
    return resolved


def build_query_sql(name: str) -> str:
    """Build the SQL for query ``name``, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{table} AS (\n{statement})"
        for table, statement in _resolve_dependencies(name, {}).items()
    )
    if not ctes:
        raise KeyError(f"There is no SQL statement of {name}")
    return f"WITH {ctes}\nSELECT * FROM {name}"
