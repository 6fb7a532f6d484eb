"""Predefined queries over a snapshot folder. Each takes `(spark, folder)` and returns a DataFrame.

Snapshots are read-only: a query for a job that writes runs the job against a trial store and returns the
stored output. Each module has a companion `<module>_sql.py` with independent DuckDB SQL reference
implementations that the tests compare against.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from ticketmill.errors import Refused

type Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "intake",
    "upkeep",
    "prompting",
    "experiments",
    "reporting",
    "analysis",
    "oversight",
    "learned",
    "streams",
)


def get_query_catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find(name: str) -> Query:
    catalog = get_query_catalog()
    if name not in catalog:
        raise Refused(
            f"Unknown query {name!r}; choose from {', '.join(sorted(catalog))}."
        )
    return catalog[name]
