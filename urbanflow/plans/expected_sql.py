"""DuckDB SQL that states what some jobs return, used to test them.

Each ``<job>.sql`` file beside this module is a query over the input tables,
registered as views under their table names.  The SQL is written for
clarity, not speed; it is a statement of the result, not an alternative plan.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL for every ``.sql`` file in this package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
