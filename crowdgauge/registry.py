"""Discovery of the built-in queries and their DuckDB reference SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from crowdgauge import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_public_functions(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module`, keyed by name. Imports are excluded."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all `queries` and `steps` modules, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name.endswith((".queries", ".steps")):
                queries |= get_public_functions(import_module(module_info.name))
    return queries


def load_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for `query`, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
