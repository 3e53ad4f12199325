"""Reference implementations of the queries in plain DuckDB SQL over the raw tables.

Each statement is in the ``sql`` directory of its query's package and uses the shared CTEs in ``terms.sql``. They are
written for clarity rather than scale, and the tests compare the Spark jobs against them.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def _files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_SQL_DIR.parent.glob("*/sql/*.sql"))}


def names() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return list(_files())


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query. The resulting statement expects a view for each landed and raw table."""
    ctes = (_SQL_DIR / "terms.sql").read_text()
    return f"WITH {ctes}SELECT * FROM (\n{query})"


def load_statement(name: str) -> str:
    """Load a query's SQL as a self-contained statement."""
    return with_shared_ctes(_files()[name].read_text())
