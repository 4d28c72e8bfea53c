"""Reference SQL statements for validating job results with an independent engine.

Each is stored in the ``sql`` directory next to the job's code, uses the DuckDB dialect, and refers to tables
by their warehouse names. A ``{{name}}`` placeholder includes another statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_statement(name: str) -> bool:
    """Return whether the named job has a reference SQL statement."""
    return name in _SQL_PATHS


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its includes."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(match[1])}\n)",
        _SQL_PATHS[name].read_text("utf-8").strip(),
    )
