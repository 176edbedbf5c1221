"""DuckDB SQL that states what each query returns, used to test the Spark jobs.

Each ``<query>.sql`` file is one SELECT over the raw exports registered as
views under their own names.  The files share a few parsing snippets, named
``@NAME@`` in the text and defined in ``_snippets.sql``; the loader splices
them in.  The snippets spell out the same reading rules as
``paylake.functions.parse``: plain decimals in cents, the one time layout,
trimmed flags.
"""

from __future__ import annotations

import re
from importlib import resources

_TOKEN = re.compile(r"@([A-Z_]+)@")


def _snippets() -> dict[str, str]:
    text = resources.files(__package__).joinpath("_snippets.sql").read_text()
    parts = re.split(r"^-- snippet: ([A-Z_]+)\s*$", text, flags=re.M)
    return {parts[i]: parts[i + 1].strip() for i in range(1, len(parts), 2)}


def expand(sql: str, snippets: dict[str, str]) -> str:
    for _ in range(5):
        new = _TOKEN.sub(lambda m: snippets[m.group(1)], sql)
        if new == sql:
            break
        sql = new
    return sql


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    snippets = _snippets()
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = expand(entry.read_text(), snippets)
    return out
