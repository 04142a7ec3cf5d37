"""End-to-end runs of the library's jobs over a folder of Parquet tables.

Every public function takes ``(spark, data_dir)``, runs in an isolated workspace and returns its
output as a DataFrame. Where the result can be expressed in plain SQL, a constant named after the
function holds the equivalent DuckDB query, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_SHARED_MODULES = ("layouts", "workspace")


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    module_names = (module_info.name for module_info in pkgutil.iter_modules(__path__))
    modules = (
        importlib.import_module(f".{name}", __name__)
        for name in module_names
        if name not in _SHARED_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
