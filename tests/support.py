"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import shutil
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionflow import SessionTable, timed
from sessionflow.schema import EVENT_SCHEMA, FEED_SCHEMA


def at(start: str, seconds: int = 0) -> str:
    """Return the UTC timestamp `seconds` after `start` as a string in the export format."""
    return f"{datetime.fromisoformat(start) + timedelta(seconds=seconds)} UTC"


def event(
    user: int | None, time: str | None, event_type: str | None = "view", **fields
) -> dict:
    return {"user_id": user, "event_time": time, "event_type": event_type, **fields}


def make_message(message_id: int, row: dict, delay_seconds: float = 1) -> dict:
    sent_at = datetime.fromisoformat(row["event_time"][:19])
    return {
        "message_id": message_id,
        "received_at": sent_at + timedelta(seconds=delay_seconds),
        **row,
    }


def make_arrow_table(
    rows: Iterable[dict], schema: StructType = EVENT_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_raw_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows), EVENT_SCHEMA)


def make_timestamped_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return timed(make_raw_events_df(spark, rows))


def make_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, FEED_SCHEMA), FEED_SCHEMA)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet dataset in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float values first to tolerate rounding errors."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: ([_sort_key(v) for v in row], repr(row)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float summation error."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def copy_table(table: SessionTable, target_dir: Path) -> SessionTable:
    """Create an isolated copy of the table for one test, which is much faster than reloading it."""
    return SessionTable(table.spark, str(shutil.copytree(table.path, target_dir)))


def list_data_files(table: SessionTable) -> dict[str, set[str]]:
    """Return the file names in each daily partition. Rewrites never reuse a file name."""
    return {
        day: {path.name for path in Path(table.folder(day)).glob("*.parquet")}
        for day in table.partitions()
    }


def get_session_ids(table: SessionTable) -> list[str]:
    return [
        session_id
        for (session_id,) in collect_sorted_rows(
            table.read().select("generated_session_id")
        )
    ]


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def _sort_key(value: object) -> tuple:
    return (0,) if value is None or isinstance(value, float) else (1, value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
