"""DuckDB SQL that states what a job returns, one file per job in ``sql/``.

The files describe results independently of the Spark plans (rank-offset
joins instead of windows, plain joins instead of broadcasts) and are used to
check the jobs on small tables. ``({name})`` in a file stands for the statement of
another job, whose result it reads.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def query_sql(name: str) -> str:
    """The SQL statement for job ``name``, complete with those that it reads."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\(\{([a-z_]+)\}\)", lambda other: f"({query_sql(other[1])})", text)


def all_sql() -> dict[str, str]:
    """Every job that has a SQL statement of its result, by name."""
    return {p.stem: query_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
