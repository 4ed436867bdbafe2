"""Look up predefined queries by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "articles",
    "dating",
    "labels",
    "accuracy",
    "tuning",
    "patterns",
    "operations",
    "timeline",
    "graph",
    "exports",
    "streams",
    "learning",
    "steps",
)


def find_queries() -> dict[str, Query]:
    """Return every public function defined in the ``AREAS`` modules, keyed by name."""
    modules = (importlib.import_module(f"whenabouts.plans.{area}") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
