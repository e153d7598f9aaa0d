"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file is the body of one query. By default it continues
the common table expressions of ``staging.sql``. A first line
``--marts: a b`` also defines ``mart_a`` and ``mart_b`` from the bodies
``a.sql`` and ``b.sql``; a first line ``--standalone`` marks a complete query
over the raw tables. Tests run the composed SQL on DuckDB over the same
Parquet tables and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(body: str) -> str:
    return "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).strip()


def _as_subquery(name: str) -> str:
    body = _strip_comments(_text(name))
    if body.startswith(","):
        return "with " + body[1:]
    return body


def reference_sql(name: str) -> str:
    """Complete DuckDB query for job ``name`` over the raw tables."""
    body = _text(name)
    first = body.lstrip().splitlines()[0] if body.strip() else ""
    if first.startswith("--standalone"):
        return body
    prefix = _text("staging")
    if first.startswith("--marts:"):
        for dep in first[len("--marts:"):].split():
            prefix += f",\nmart_{dep} as (\n{_as_subquery(dep)}\n)"
    return prefix + "\n" + body


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "staging.sql"
    )
