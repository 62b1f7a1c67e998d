"""Reference SQL of the queries, for DuckDB over the input tables.

Each ``<name>.sql`` file states in plain SQL what query ``name`` returns,
written the long way (explode then regroup, cross-fill then average) so it
checks the shortcuts of the Spark plans.  A file may build on other files:
its leading ``-- uses: a, b`` comment names them, and :func:`reference_sql`
inlines them, in dependency order, as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent

# Building blocks that are not queries of their own.
HELPERS = frozenset({"renamed_catches", "rename_notes", "stocks_rows", "variables_rows", "major_stocks"})


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _uses(text: str) -> list[str]:
    deps: list[str] = []
    for line in text.splitlines():
        if not line.startswith("--"):
            break
        body = line[2:].strip()
        if body.startswith("uses:"):
            deps += [d.strip() for d in body[len("uses:"):].split(",") if d.strip()]
    return deps


def _order(name: str, seen: list[str], visiting: set[str]) -> None:
    if name in seen:
        return
    if name in visiting:
        raise ValueError(f"circular SQL dependency at {name}")
    visiting.add(name)
    for dep in _uses(_text(name)):
        _order(dep, seen, visiting)
    visiting.discard(name)
    seen.append(name)


def reference_sql(name: str) -> str:
    """Self-contained SQL of query ``name`` over the input tables."""
    order: list[str] = []
    _order(name, order, set())
    deps = order[:-1]
    own = _text(name)
    if not deps:
        return own
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{own}\n)"


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in HELPERS)
