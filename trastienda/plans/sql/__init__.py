"""What the ready-made queries return, stated a second time in DuckDB's SQL.

The statements are written for clarity, not for scale, and the tests compare the queries with them.
A file in ``shared`` defines a view of its own name, which any statement may use.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_ROOT = Path(__file__).parent
_SHARED_DIR = "shared"


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    return [
        file.stem
        for file in sorted(_ROOT.glob("*/*.sql"))
        if file.parent.name != _SHARED_DIR
    ]


def equivalent_sql(query: str) -> str:
    """A query's statement over the input tables, together with the shared views that it uses."""
    texts = {
        file.stem: file.read_text("utf-8")
        for file in _ROOT.glob(f"{_SHARED_DIR}/*.sql")
    }
    uses: dict[str, list[str]] = {}
    shared, pending = set(texts), [query]
    texts[query] = next(_ROOT.glob(f"*/{query}.sql")).read_text("utf-8")
    while pending:
        name = pending.pop()
        uses[name] = sorted(
            shared.intersection(re.findall(r"(?:FROM|JOIN) (\w+)", texts[name]))
        )
        pending += uses[name]
    views = (
        f"{name} AS (\n{texts[name]})"
        for name in TopologicalSorter(uses).static_order()
    )
    return f"WITH {', '.join(views)}\nSELECT * FROM {query}"
