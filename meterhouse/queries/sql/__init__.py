"""Independent DuckDB SQL implementations of the queries, used as a reference by the tests.

Each file expects a data folder's tables to be registered as views with the same names, and may use
the CTEs defined in ``shared_relations.sql``.
"""

from importlib.resources import files

_SHARED_CTES_NAME = "shared_relations"


def list_sql_queries() -> list[str]:
    """List the names of the queries that have a SQL implementation."""
    names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name[:-4]
        for name in names
        if name.endswith(".sql") and name != f"{_SHARED_CTES_NAME}.sql"
    )


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to make a query self-contained."""
    return f"{_read_sql_file(_SHARED_CTES_NAME)}\nSELECT * FROM (\n{query}\n)"


def duckdb_sql(name: str) -> str:
    """Return the self-contained SQL for the named query."""
    return with_shared_ctes(_read_sql_file(name))


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
