"""Prebuilt pipelines that run the library on the tables in a data directory.

Every public function in these modules takes `(spark, data_dir)` and returns a DataFrame. Any output
is written to a new directory under `spark.checkpoint.dir`. Each module has a companion `*_sql` module
that defines the expected results in DuckDB SQL; the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "capture",
    "maintenance",
    "tables",
    "audits",
    "traffic",
    "health",
    "streams",
)


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
