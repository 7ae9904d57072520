"""Reference SQL kept beside the operators, used to test the Spark jobs.

Each ``<name>.sql`` file states in plain SQL (DuckDB dialect, over the raw
tables as views under their own names) what the job ``name`` returns.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["starmart.operators", "starmart.sources", "starmart.functions", "starmart.plans"]


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when it has none."""
    for package in _PACKAGES:
        path = resources.files(package) / f"{name}.sql"
        if path.is_file():
            return path.read_text()
    return None


def reference_sql_names() -> list[str]:
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[:-4])
    return sorted(names)
