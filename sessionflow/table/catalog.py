"""Manage the session table's Spark catalog entry, regardless of the underlying metastore."""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sessionflow.schema import DAY
from sessionflow.table.errors import LoadRefused
from sessionflow.table.session_table import SessionTable

# Qualified name that reports use to look up the table.
DEFAULT_TABLE_NAME = "ecommerce.user_activity_sessions"


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the warehouse directory."""
    location_clause = f" LOCATION {quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}{location_clause}"
    )


def register(table: SessionTable, name: str = DEFAULT_TABLE_NAME) -> SessionTable:
    """Register the table as the external table `name` and sync its partitions.

    The database is created if needed. An existing entry is kept if it points to this location and
    replaced otherwise. Loads into the returned table update the catalog automatically.
    """
    if get_table_location(table.spark, name) != table.location:
        _create_catalog_table(table, name)
    registered_table = replace(table, name=name)
    sync_partitions(registered_table)
    return registered_table


def register_if_absent(table: SessionTable, name: str) -> SessionTable:
    """Like `register`, but an existing entry is left unchanged and must point to this location."""
    location = get_table_location(table.spark, name)
    if location not in (None, table.location):
        raise LoadRefused(
            f"{name} is the table at {location}; register it anew to move it"
        )
    return replace(table, name=name) if location else register(table, name)


def open_by_name(spark: SparkSession, name: str) -> SessionTable:
    """Open the session table registered in the catalog as `name`."""
    location = get_table_location(spark, name)
    if location is None:
        raise FileNotFoundError(f"there is no table named {name}")
    return replace(SessionTable.open(spark, location), name=name)


def get_table_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(quote_identifier(name)):
        return None
    (description,) = spark.sql(
        f"DESCRIBE EXTENDED {quote_identifier(name)} AS JSON"
    ).first()
    return json.loads(description).get("location", "")


def _create_catalog_table(table: SessionTable, name: str) -> None:
    spark = table.spark
    database, _, _ = name.rpartition(".")
    if database:
        create_database(spark, database)
    unregister(spark, name)
    table.files.make_folder(table.path)
    spark.sql(f"""CREATE TABLE {quote_identifier(name)} ({table.schema.toDDL()})
        USING parquet OPTIONS (compression 'snappy')
        PARTITIONED BY ({DAY})
        COMMENT 'Shop events with their sessions, partitioned by local day'
        LOCATION {quote_literal(table.location)}""")


def unregister(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog, if it exists, and keep its data files."""
    if not spark.catalog.tableExists(quote_identifier(name)):
        return
    if spark.catalog.getTable(quote_identifier(name)).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table; dropping it could delete its data"
        )
    spark.sql(f"DROP TABLE {quote_identifier(name)}")


def sync_partitions(table: SessionTable, days: Collection[str] | None = None) -> None:
    """Sync catalog partitions with storage for `days` (default: all) and refresh the file cache."""
    if not table.name:
        return
    spark = table.spark
    name = quote_identifier(table.name)
    if days is None:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    else:
        specs_to_add, specs_to_drop = [], []
        for day in days:
            specs = (
                specs_to_add if table.files.exists(table.folder(day)) else specs_to_drop
            )
            specs.append(f"PARTITION ({DAY} = {quote_literal(day)})")
        if specs_to_add:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs_to_add)}")
        if specs_to_drop:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs_to_drop)}")
    spark.catalog.refreshTable(name)


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Return the `partition_name` and date of each partition registered in the catalog."""
    return spark.sql(f"SHOW PARTITIONS {quote_identifier(name)}").selectExpr(
        "partition AS partition_name", f"substring_index(partition, '=', -1) AS {DAY}"
    )


def quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
        raise ValueError(f"{name!r} is not a table or database name")
    return ".".join(f"`{part}`" for part in name.split("."))


def quote_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
