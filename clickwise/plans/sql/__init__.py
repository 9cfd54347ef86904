"""Plain SQL statements of what some queries return, one file per query.

They read the click-log tables as views named after the tables and state
each result independently of the DataFrame code, so the tests can check
the Spark jobs against another engine.
"""

from __future__ import annotations

from importlib import resources


def statement_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
