"""DuckDB SQL stating the result of the deterministic vitals queries.

Each ``<query>.sql`` file computes the same rows as the query of that name over
the tables registered as views under their names; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
