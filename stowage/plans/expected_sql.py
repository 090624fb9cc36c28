"""DuckDB SQL stating the result of queries whose output is fixed.

Each ``<query>.sql`` file beside this module computes, over views named after
the input tables, the rows the query of the same name returns with its
default parameters.  The tests compare every such query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of this package."""
    found = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            found[item.name[: -len(".sql")]] = item.read_text()
    return dict(sorted(found.items()))
