"""Plain DuckDB SQL for what the jobs return, written independently of how they compute it.

The statements lie in ``sql`` folders beside the code. A statement uses another as it would a
table, by its file name; ``sql_for`` puts those in front of it as common table expressions.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> frozenset[str]:
    """The names of all statements."""
    return frozenset(_load_statements())


def resolve_statements(name: str) -> dict[str, str]:
    """A statement and all that it uses, by name, each after those that it depends on."""
    statements = _load_statements()
    uses: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        uses[current] = [table for table in tables if table in statements]
        pending += [table for table in uses[current] if table not in uses]
    return {part: statements[part] for part in TopologicalSorter(uses).static_order()}


def build_query(name: str) -> str:
    """One self-contained query, to be run over views of the staged tables."""
    parts = [f"{part} AS (\n{sql})" for part, sql in resolve_statements(name).items()]
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"
