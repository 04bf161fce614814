"""The warehouse queries restated as DuckDB SQL over the six extracts.

The ``sql/`` folder holds one file per query plus ``warehouse_views.sql``,
the silver and gold relations as common table expressions. Each file is an
independent statement of what the query returns; the tests run it over
the same extracts (registered as views under their table names) and
compare the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources

SQL_FOLDER = "sql"
PRELUDE = "warehouse_views"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(SQL_FOLDER, f"{name}.sql").read_text()


def query_names() -> list[str]:
    folder = resources.files(__package__).joinpath(SQL_FOLDER)
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != PRELUDE)


def duckdb_sql(name: str) -> str:
    """One complete DuckDB statement for the named query."""
    prelude = "\n".join(line for line in _read(PRELUDE).splitlines() if not line.startswith("--"))
    body = _read(name).strip().rstrip(";")
    return f"WITH {prelude}\nSELECT * FROM (\n{body}\n) AS result"


def duckdb_queries() -> dict[str, str]:
    """Every query that has SQL, keyed by query name."""
    return {name: duckdb_sql(name) for name in query_names()}
