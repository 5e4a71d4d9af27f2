"""Query discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import plans


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in this package that takes ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            parameters = list(inspect.signature(function).parameters)
            if (
                function.__module__ == module_info.name
                and not name.startswith("_")
                and parameters[:2] == ["spark", "data_dir"]
            ):
                queries[name] = function
    return queries
