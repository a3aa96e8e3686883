"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also take
``output``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a
``<module>_sql`` counterpart with equivalent DuckDB SQL, and the tests compare their results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "loading",
    "reports",
    "report_steps",
    "audits",
    "availability",
    "outages",
    "students",
    "weather",
    "streams",
    "estimates",
    "predictions",
)


def catalog(*areas: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions in the given areas (all by default), keyed by name."""
    modules = (import_module(f"{__name__}.{area}") for area in areas or AREAS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
