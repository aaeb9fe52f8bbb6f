"""Reference SQL for checking jobs: the same results stated declaratively in DuckDB's dialect,
over views named after the tables. Each ``sql/<job>.sql`` holds the final query; ``sql/base.sql``
holds the shared definitions of landing, cleaned, trusted and labelled rows it builds on."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem != "base")


def base_sql() -> str:
    """The shared definitions every reference query starts with."""
    return (_SQL_DIR / "base.sql").read_text()


def reference_sql(name: str) -> str:
    """The full reference query of a job: shared definitions, then the job's own query."""
    return f"{base_sql()}\n{(_SQL_DIR / f'{name}.sql').read_text()}"
