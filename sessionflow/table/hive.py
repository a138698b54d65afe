"""Hive schema and DDL for session tables written with `hive_timestamps`.

Hive has no `TIMESTAMP_NTZ` type. These tables store wall-clock times as if they were UTC
instants, so readers must use the UTC time zone. This module does not access a metastore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from sessionflow.schema import DAY, SESSION_SCHEMA
from sessionflow.sources.partitioned import PartitionedTable
from sessionflow.table.catalog import (
    DEFAULT_TABLE_NAME,
    quote_identifier,
    quote_literal,
)
from sessionflow.table.errors import CheckFailed
from sessionflow.table.session_table import SessionTable

HIVE_SCHEMA = StructType(
    [
        (
            StructField(field.name, TimestampType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in SESSION_SCHEMA
    ]
)
_DECLARED_COLUMNS = [
    (field.name, field.dataType.simpleString()) for field in HIVE_SCHEMA[:-1]
]


def build_hive_ddl(location: str, name: str = DEFAULT_TABLE_NAME) -> str:
    """Build HiveQL that creates the database and external table if needed and adds all partitions."""
    database = name.rpartition(".")[0] or "default"
    quoted_name = quote_identifier(name)
    columns_ddl = ",\n".join(
        f"  `{column}` {data_type.upper()}" for column, data_type in _DECLARED_COLUMNS
    )
    return (
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)};\n"
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {quoted_name} (\n{columns_ddl}\n)\n"
        f"PARTITIONED BY (`{DAY}` STRING)\n"
        "STORED AS PARQUET\n"
        f"LOCATION {quote_literal(location)}\n"
        "TBLPROPERTIES ('parquet.compression' = 'SNAPPY');\n"
        f"MSCK REPAIR TABLE {quoted_name};\n"
    )


def validate_file_schema(table: SessionTable) -> None:
    """Raise unless the Parquet footers match the declared column names, order and types."""
    if not table.partitions():
        return
    df = table.spark.read.option("mergeSchema", True).parquet(table.path)
    actual_columns = df.drop(DAY, "message_id").dtypes
    if actual_columns != _DECLARED_COLUMNS:
        raise CheckFailed(
            f"the files hold {actual_columns}, but Hive is told {_DECLARED_COLUMNS}"
        )


def read_with_hive_schema(table: SessionTable) -> DataFrame:
    """Read the table using the column types declared to Hive."""
    return PartitionedTable(table.spark, table.path, HIVE_SCHEMA).read()
