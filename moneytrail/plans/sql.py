"""Build DuckDB queries from the SQL files stored alongside the jobs.

A statement can reference another by its file name, as if it were a table.
"""

import re
from pathlib import Path

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def get_sql_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql(name: str) -> str:
    """Combine a statement and its transitive dependencies as CTEs in one query over the dataset's tables."""
    sql_files = get_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for table in _TABLE_REF_PATTERN.findall(sql):
            if table in sql_files and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
