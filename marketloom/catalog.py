"""Registry of the library's named queries and their reference SQL.

A query is a public function taking ``(spark, data_dir)`` in a package's ``queries`` module. If it
can be expressed in plain SQL, ``sql/<name>.sql`` in the same package contains the equivalent DuckDB
statement over the raw tables. The tests check that the two results match. A line such as
``-- needs: fact_order_item`` declares dependencies: other SQL files the statement reads as tables.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "audit",
    "warehouse",
    "reports",
    "rfm",
    "shoppers",
    "models",
    "streaming",
    "plans",
)

_DEPENDENCY_PATTERN = re.compile(r"^-- needs:(.*)$", re.MULTILINE)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (
        importlib.import_module(f"marketloom.{package}.queries") for package in PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_definitions() -> dict[str, str]:
    """Return the reference SQL for each query that has it, with dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = re.findall(
            r"\w+", " ".join(_DEPENDENCY_PATTERN.findall(sql_by_name[name]))
        )
        return [
            table for dep in direct_deps for table in (*resolve_dependencies(dep), dep)
        ]

    def build_statement(name: str) -> str:
        ordered_deps = dict.fromkeys(resolve_dependencies(name))
        ctes = ",\n".join(
            f"{table} AS (\n{sql_by_name[table]})" for table in ordered_deps
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {name: build_statement(name) for name in queries() if name in sql_by_name}
