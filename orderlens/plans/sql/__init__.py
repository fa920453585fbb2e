"""Reference SQL of report jobs, one ``<job>.sql`` file each.

The statements run in DuckDB over the stored tables registered as views under
their own names, and state at the default report instant what each job
returns. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
