"""Read named Parquet datasets from a directory and build small DataFrames from Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from sessionflow.schema import EVENT_SCHEMA, FEED_SCHEMA, build_schema

DECLARED_SCHEMAS = {
    "shop_events": EVENT_SCHEMA,
    "reload_events": EVENT_SCHEMA,
    "feed_events": FEED_SCHEMA,
    "delivery_events": build_schema(
        build_schema(input_path=StringType()), EVENT_SCHEMA
    ),
    "event_csv_lines": build_schema(
        file_name=StringType(), line_no=LongType(), line_text=StringType()
    ),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) with its declared schema, if any."""
    reader = spark.read
    if name in DECLARED_SCHEMAS:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, typed by `schema_ddl`, with `rows` as a literal in the query plan.

    Unlike `createDataFrame` on a list, this does not start Python workers.
    """
    parsed_rows = F.from_json(
        F.lit(json.dumps(list(rows))), f"array<struct<{schema_ddl}>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed_rows))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)
