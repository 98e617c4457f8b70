"""Reference SQL (DuckDB dialect) stating what each report returns, used by the tests.

Each ``<name>.sql`` is a query over the clean tables; ``clean_tables.sql``
defines those clean tables over the raw landed tables.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "clean_tables")


def reference_sql(name: str) -> str:
    """The full statement for ``name``: the clean tables as CTEs, then the query."""
    clean = "\n".join(line for line in (HERE / "clean_tables.sql").read_text().splitlines() if not line.startswith("--"))
    query = "\n".join(line for line in (HERE / f"{name}.sql").read_text().splitlines() if not line.startswith("--"))
    head = query.lstrip()
    if head.upper().startswith("WITH RECURSIVE "):
        return "WITH RECURSIVE " + clean + ",\n" + head[len("WITH RECURSIVE ") :]
    if head.upper().startswith("WITH "):
        return "WITH " + clean + ",\n" + head[5:]
    return "WITH " + clean + "\n" + query
