"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark jobs.

Each ``<query>.sql`` file is one SELECT over the raw tables, registered as views under their own
names (``price_feed``, ``weather_obs``, ...). A file may name another query's file as if it were a
table; ``reference_sql`` inlines those as common table expressions, in dependency order.
"""

from __future__ import annotations

import pathlib
import re

HERE = pathlib.Path(__file__).resolve().parent


def _all_names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def available() -> list[str]:
    """Names of all queries with reference SQL (files starting with ``_`` are shared helpers)."""
    return [n for n in _all_names() if not n.startswith("_")]


def _body(name: str) -> str:
    """The statement of one file, without its comment lines or a trailing semicolon."""
    text = (HERE / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _deps(name: str, names: set[str]) -> list[str]:
    text = re.sub(r"--[^\n]*", "", _body(name))
    return [n for n in sorted(names) if n != name and re.search(rf"(?<![A-Za-z0-9_]){n}\b", text)]


def reference_sql(name: str) -> str:
    """The self-contained SQL of ``name``, with every referenced query inlined as a CTE."""
    names = set(_all_names())
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(n, names):
            if d not in order:
                visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in order[:-1]]
    main = _body(name)
    if not ctes:
        return main
    if re.match(r"(?is)^\s*with\s", main):
        return "WITH " + ",\n".join(ctes) + ",\n" + re.sub(r"(?is)^\s*with\s", "", main, count=1)
    return "WITH " + ",\n".join(ctes) + "\n" + main
