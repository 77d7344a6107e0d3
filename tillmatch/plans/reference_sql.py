"""Reference SQL: what some queries return, stated in plain SQL over the raw
tables (registered as views under their names). The tests run it in DuckDB
and compare it with the Spark jobs."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` beside the plans."""
    return resources.files("tillmatch.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("tillmatch.plans").iterdir() if p.name.endswith(".sql"))
