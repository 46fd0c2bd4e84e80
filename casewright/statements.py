"""DuckDB reference SQL for the queries, used to validate a deployment against a second engine.

Each statement is a ``.sql`` file next to its query. ``${name}`` expands to the statement ``name``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_statement(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the named statement."""
    template = Template(sql)
    return template.safe_substitute(
        {name: load_statement(name) for name in template.get_identifiers()}
    )


def has_statement(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL statement."""
    return name in _FILES


def load_statement(name: str) -> str:
    """Load the expanded SQL for the query ``name``. It expects views named after the tables."""
    return expand_statement(_FILES[name].read_text(encoding="utf-8").strip())
