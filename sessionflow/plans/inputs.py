"""Input and table setup helpers shared across plans."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators.timing import timed
from sessionflow.runtime import get_shared_root, new_work_path
from sessionflow.sources.datasets import read_dataset
from sessionflow.sources.event_csv import unpack_archive
from sessionflow.table import catalog
from sessionflow.table.errors import EmptyBatchError
from sessionflow.table.load import load_events
from sessionflow.table.runs import RunRecord
from sessionflow.table.session_table import SessionTable

DATABASE = "sessionflow_plans"
SHOP, RELOAD = "shop_events", "reload_events"


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main export as timestamped events, dropping rows without a valid `event_time`."""
    return timed(read_dataset(spark, data_dir, SHOP))


def prepare_csv_exports(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived CSV exports and return their directory."""
    csv_dir = new_work_path(spark, "csv")
    unpack_archive(read_dataset(spark, data_dir, "event_csv_lines"), csv_dir)
    return csv_dir


def create_session_table(spark: SparkSession) -> SessionTable:
    return SessionTable(spark, new_work_path(spark, "sessions"))


def load_export(table: SessionTable, data_dir: str, export: str) -> RunRecord | None:
    """Load an export using its name as the run id. This is a no-op if it has no valid rows."""
    with suppress(EmptyBatchError):
        return load_events(table, read_dataset(table.spark, data_dir, export), export)
    return None


def create_shop_table(spark: SparkSession, data_dir: str) -> SessionTable:
    """Create a session table and load the main export into it."""
    table = create_session_table(spark)
    load_export(table, data_dir, SHOP)
    return table


def unique_table_name(table: SessionTable) -> str:
    """Derive a catalog name from the table's directory, so plans never share a catalog entry."""
    catalog.create_database(
        table.spark, DATABASE, f"{get_shared_root(table.spark)}/{DATABASE}"
    )
    dir_name = table.path.rpartition("/")[2]
    return f"{DATABASE}.{dir_name.replace('-', '_')}"


def register_with_unique_name(table: SessionTable) -> SessionTable:
    return catalog.register(table, unique_table_name(table))
