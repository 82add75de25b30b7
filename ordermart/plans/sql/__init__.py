"""Reference SQL (DuckDB dialect) for the queries whose result can be stated
exactly.  Tests run it over the same source tables and compare.

Each ``<query>.sql`` file refers to the staging models and facts by name;
``reference_sql(name)`` puts the model definitions of ``models.sql`` in front
as common table expressions.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "models.sql")


def reference_sql(name: str) -> str:
    """Complete DuckDB query for ``name`` over the source tables."""
    body = _read(name).strip().rstrip(";")
    return f"WITH {_read('models').strip()}\nSELECT * FROM (\n{body}\n) AS result"
