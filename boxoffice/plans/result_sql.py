"""Plain SQL statements of what some jobs compute, for cross-checking.

Each ``sql/<job>.sql`` file states a job's result as one SELECT over views named
like the tables (venue, showing, registration, ...), using the jobs' default
business day. Tests run them on an independent SQL engine and compare rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("boxoffice.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    return (resources.files("boxoffice.plans") / "sql" / f"{name}.sql").read_text()
