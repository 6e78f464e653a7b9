"""Discovery of built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.util import find_spec

from pyspark.sql import DataFrame

import tillbook


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name.

    Each function takes ``(spark, data_dir)``.
    """
    queries = {}
    for package in pkgutil.iter_modules(tillbook.__path__, "tillbook."):
        module_name = f"{package.name}.queries"
        if package.ispkg and find_spec(module_name):
            functions = inspect.getmembers(
                importlib.import_module(module_name), inspect.isfunction
            )
            for name, function in functions:
                if function.__module__ == module_name and not name.startswith("_"):
                    queries[name] = function
    return queries
