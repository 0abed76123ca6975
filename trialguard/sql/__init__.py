"""Reference SQL, one file per job, stating in DuckDB's dialect what each job returns.

The files read views named after the landed tables. They are slow, whole-table statements
meant as an independent second implementation for tests, not as the production plan.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
