"""Discovery of named queries and their reference SQL.

A named query is a public function that takes ``(spark, data_dir)``. If its result can be expressed
in SQL, a file of the same name in its package's ``sql`` directory holds a reference implementation,
written in DuckDB's dialect and not optimized for scale. The tests compare each query against it.
The SQL files are not installed with the package.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from hazelake.functions.health import DISEASES

Query = Callable[..., DataFrame]

_PACKAGES = ("plans", "streaming", "quality", "reports", "models")


def named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name and ordered by package and module."""
    queries = {}
    for package in (import_module(f"hazelake.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    func.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and inspect.getfullargspec(func).args[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = func
    return queries


def with_shared_relations(statement: str) -> str:
    """Wrap a SQL statement so that it can reference the CTEs in ``shared_relations.sql``."""
    effect_literals = ", ".join(f"$${label}$$" for label in DISEASES.labels)
    shared_sql = (
        Path(__file__).with_name("shared_relations.sql").read_text(encoding="utf-8")
    )
    return f"{shared_sql.replace('{health_effects}', effect_literals)}SELECT * FROM (\n{statement})"


def sql_definition(query: Query) -> str | None:
    """Return a query's reference SQL over the input tables, or ``None`` if it has no SQL file."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return (
        with_shared_relations(path.read_text(encoding="utf-8"))
        if path.is_file()
        else None
    )
