"""Ready-to-run jobs over a data directory. Each is a function of `(spark, data_dir)`.

The directory contains these Parquet datasets:

    shop_events      the main export, with the nine event columns
    reload_events    a second export, to be loaded over the first
    feed_events      messages captured from the live feed
    event_csv_lines  CSV exports, archived one row per line
    delivery_events  daily deliveries, by `input_path`
    load_requests    requests to load some of those deliveries
    events           another application's event log, with `user_id` and `ts`

Jobs that write output use a new directory under `spark.checkpoint.dir` and return the data read
back from it. Each module has a companion `_sql` module that defines the expected results in DuckDB
SQL, under the uppercased job names. The tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

FAMILIES = (
    "loads",
    "recovery",
    "upkeep",
    "weekly",
    "audits",
    "sessions",
    "audience",
    "journeys",
    "products",
    "streams",
    "estimates",
    "learning",
)


def available_plans() -> dict[str, Plan]:
    """Return all plans by name: the public functions of the modules in `FAMILIES`."""
    modules = [import_module(f"{__name__}.{module_name}") for module_name in FAMILIES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
