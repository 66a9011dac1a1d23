"""DuckDB SQL stating what each query returns, kept beside the query's code.

Each ``<name>.sql`` file next to a plan module is an independent statement of
the query of the same name over the Raw tables registered as views under their
own names. The test suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = ("plans", "operators", "streaming", "jobs")


def expected_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query with a SQL statement."""
    root = Path(__file__).parent
    out = {}
    for folder in _FOLDERS:
        for path in sorted((root / folder).glob("*.sql")):
            out[path.stem] = path.read_text(encoding="utf-8")
    return out


def fixed_instant(sql: str) -> str | None:
    """The run instant a statement is written for, if its first line names one.

    Statements of queries stamped with the run's ``as_of`` start with
    ``-- at <ISO instant>: ...``; running the query with that ``as_of`` gives
    the same rows.
    """
    first = sql.split("\n", 1)[0]
    if first.startswith("-- at ") and ": " in first:
        return first[len("-- at "):].split(": ", 1)[0]
    return None
