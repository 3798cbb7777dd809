"""Reference SQL for the jobs whose result plain SQL can state, for DuckDB over the same tables.

Each ``sql/<job>.sql`` computes one published table from the raw tables
(``games_raw``, ``playback_messages`` ...), registered as views under their
names. Shared steps live in ``sql/<name>.cte.sql`` and are prefixed as
common table expressions wherever a query names them. Tests compare every
Spark job that has a file here with DuckDB's answer.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
        return f.read().strip().rstrip(";")


def _ctes() -> dict[str, str]:
    return {f[: -len(".cte.sql")]: _read(f) for f in os.listdir(SQL_DIR) if f.endswith(".cte.sql")}


def _needed(text: str, ctes: dict[str, str], seen: list[str]) -> None:
    for name, body in ctes.items():
        if name not in seen and re.search(rf"\b{name}\b", text):
            _needed(body, ctes, seen)
            if name not in seen:
                seen.append(name)


def compose(query: str) -> str:
    """The query with every shared step it uses, in dependency order, as a WITH clause."""
    ctes = _ctes()
    order: list[str] = []
    _needed(query, ctes, order)
    if not order:
        return query
    head = ",\n".join(f"{name} AS (\n{ctes[name]}\n)" for name in order)
    if re.match(r"(?is)\s*WITH\s", query):
        return f"WITH {head},\n{re.sub(r'(?is)^\s*WITH\s', '', query, count=1)}"
    return f"WITH {head}\n{query}"


def reference_sql() -> dict[str, str]:
    """Job name -> standalone DuckDB SQL."""
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql") and not f.endswith(".cte.sql"):
            out[f[: -len(".sql")]] = compose(_read(f))
    return out
