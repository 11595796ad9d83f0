"""Predefined queries and jobs over a directory of input tables.

Each plan is a function of `(spark, data_dir)` that returns a DataFrame. Plans that write take an
`output` directory, which defaults to a new one in shared scratch storage; rerunning with the same
`output` resumes instead of starting over. A `<NAME>_SQL` constant holds the equivalent DuckDB query,
and the tests check that both return the same result.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return every plan in this package, keyed by name."""
    plans = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            in_plan_module = (
                function.__module__ == module.__name__ and module_info.name != "inputs"
            )
            leading_params = list(inspect.signature(function).parameters)[:2]
            if (
                in_plan_module
                and leading_params == ["spark", "data_dir"]
                and not name.startswith("_")
            ):
                plans[name] = function
    return dict(sorted(plans.items()))


def get_reference_sql(plan: Callable[..., DataFrame]) -> str | None:
    """Return the plan's DuckDB reference query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
