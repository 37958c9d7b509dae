"""Plan discovery by name, for the CLI and the tests."""

import importlib
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "warehouse",
    "lake",
    "dimensions",
    "kpis",
    "anomalies",
    "dashboard",
    "quality",
    "feed",
    "drop_reports",
    "sellers",
    "customers",
    "shop",
    "streams",
    "models",
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (importlib.import_module(f"{__package__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(plan: Plan) -> str | None:
    """Return the plan's reference SQL query, or None if it has none."""
    return getattr(sys.modules[plan.__module__], f"{plan.__name__.upper()}_SQL", None)
