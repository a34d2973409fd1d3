"""Catalog of built-in queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "deliveries",
    "cleaning",
    "plans",
    "jobs",
    "quality",
    "dashboard",
    "analytics",
    "matching",
    "learning",
    "streaming",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in an area's `queries` module, keyed by name."""
    module = import_module(f"tenderloom.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
