"""DuckDB SQL that states what some lake jobs return, used to test them.

Each file is named for the job it checks and runs over views named like the
lake's tables. File order is DuckDB's scan order, ``row_number() OVER ()``.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
