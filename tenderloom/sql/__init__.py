"""Reference DuckDB SQL that defines the expected results of the queries.

Each statement is named after its query and stored in the `sql` folder of the query's package. It reads the tables of
a data folder as views and is written for clarity rather than scale; the tests compare each query against it. A
`-- with: a, b` directive includes this package's shared definitions `a.sql` and `b.sql` as CTEs.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_statement(query: Callable) -> bool:
    """Return whether the query has a reference SQL statement."""
    return "." in query.__module__ and _get_sql_resource(query).is_file()


def statement(query: Callable) -> str:
    """Return the complete SQL statement for a query function, including shared CTEs."""
    body = _get_sql_resource(query).read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_definitions(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _get_sql_resource(query: Callable) -> Traversable:
    return files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"


def _resolve_definitions(sql: str) -> dict[str, str]:
    """Recursively resolve the shared CTE definitions that `sql` requires, in dependency order."""
    definitions: dict[str, str] = {}
    for names in re.findall(r"^-- with: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            definition = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
            definitions |= _resolve_definitions(definition) | {name: definition}
    return definitions
