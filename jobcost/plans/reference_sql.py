"""Reference SQL (DuckDB dialect) stating what the queries return, used to test them.

Each query with an exactly stated answer has a ``.sql`` file in ``plans/sql`` named after it.
Shared steps (the job table, the current rate card, the estimate rows) are ``.sql`` files
whose names start with ``_``; a query file names them in a first line
``-- uses: _jobs, _card`` and they are put in front of it as ``WITH`` clauses.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def compose(name: str) -> str:
    """The runnable SQL of query ``name``: shared steps first, then the query."""
    body = _text(name)
    first = body.splitlines()[0] if body else ""
    if not first.startswith("-- uses:"):
        return body
    parts = [p.strip() for p in first[len("-- uses:"):].split(",") if p.strip()]
    ctes = ",\n".join(f"{p.lstrip('_')} AS (\n{_text(p)}\n)" for p in parts)
    rest = "\n".join(body.splitlines()[1:]).strip()
    if rest.upper().startswith("WITH "):
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"


def reference_sql() -> dict[str, str]:
    """Query name -> runnable reference SQL, for every query that has one."""
    return {p.stem: compose(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
