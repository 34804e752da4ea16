"""Reference SQL for DuckDB that states what a report returns.

Each report with an exact SQL statement has a ``<report>.sql`` file in this
folder.  Files use the shared table definitions of ``feature_tables.sql``
(a list of common table expressions over views named like the raw tables).
A file that starts with a comma adds further expressions to that list before
its final ``SELECT``.
"""

from __future__ import annotations

from importlib import resources


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def oracle_sql(name: str, package: str = "cartlens.plans", preamble: str = "feature_tables") -> str:
    """The complete DuckDB statement for the report ``name``."""
    body = _read(package, name).strip()
    base = _read("cartlens.plans", preamble).strip()
    base = "\n".join(line for line in base.splitlines() if not line.startswith("--"))
    return f"WITH {base}\n{body}\n"


def available(package: str = "cartlens.plans") -> list[str]:
    """Names of the reports that have reference SQL in ``package``."""
    return sorted(
        p.name[:-4]
        for p in resources.files(package).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] != "feature_tables"
    )
