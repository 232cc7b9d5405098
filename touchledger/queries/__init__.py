"""Built-in queries. Each takes a SparkSession and the directory containing the raw tables.

Queries expressible in plain SQL have a DuckDB file of the same name alongside them. These files
are naive reference implementations, pairwise joins included, that the tests compare the Spark
results against. Queries that write tables take a `target_dir`, defaulting to a scratch directory.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_QUERIES_DIR = Path(__file__).parent
_TABLE_NAME_PATTERN = re.compile(r"(?<=FROM |JOIN )\w+")


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL files in this package and `extra_dirs`, keyed by file stem."""
    search_dirs = (_QUERIES_DIR, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }


def build_standalone_sql(name: str, *extra_dirs: Path) -> str:
    """Build one DuckDB statement over the raw tables from `name`, inlining dependencies as CTEs.

    A file may reference `rebuilt_x`, the result of fully rebuilding x with late-arriving data.
    If it has no file of its own, it uses the SQL for x, rewritten to read the rebuilt tables.
    """
    sql_by_name = {
        cte_name: path.read_text("utf-8")
        for cte_name, path in find_sql_files(*extra_dirs).items()
    }
    base_names = {cte_name.removeprefix("rebuilt_") for cte_name in sql_by_name}

    def add_rebuilt_prefix(match: re.Match) -> str:
        return f"rebuilt_{match[0]}" if match[0] in base_names else match[0]

    sql_by_name = {
        f"rebuilt_{cte_name}": _TABLE_NAME_PATTERN.sub(add_rebuilt_prefix, sql)
        for cte_name, sql in sql_by_name.items()
    } | sql_by_name
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for table in _TABLE_NAME_PATTERN.findall(sql_by_name[cte_name]):
            if table in sql_by_name and table not in ctes:
                add_cte(table)
        ctes[cte_name] = f"{cte_name} AS (\n{sql_by_name[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
