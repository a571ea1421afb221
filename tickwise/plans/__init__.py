"""Whole jobs composed from the operators, batch form."""

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """The DuckDB reference SQL of a catalog job, if it has one.

    The SQL reads the tables as views under their own names and states the
    job's result by brute force (whole-group windows, global numbering), so
    it can check the parallel plans.
    """
    path = _SQL / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL.glob("*.sql"))
