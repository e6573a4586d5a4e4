"""The library's jobs, configured for a parcel carrier's data warehouse.

Every job takes ``(spark, data_dir)``, where ``data_dir`` contains one
``<table>.parquet`` per table, and returns a DataFrame. Any output is written to a new directory under
``spark.checkpoint.dir``. A ``*_SQL`` constant next to a function is its DuckDB reference
query; the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_freight_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions in this package's modules with the signature ``(spark, data_dir)``, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
