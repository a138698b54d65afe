"""Validate queued load requests and run them in submission order.

A request has `request_id`, `submitted_at`, `run_id` and `input_paths`. Its batch consists of the
delivered events whose `input_path` is in `input_paths`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import sum_columns
from sessionflow.functions.times import epoch_micros, floor_div, parse_event_second
from sessionflow.table.errors import LoadRefused
from sessionflow.table.load import load_events
from sessionflow.table.runs import RUN_ID_PATTERN, RunRecord, resolve_run_id
from sessionflow.table.session_table import SessionTable

log = logging.getLogger(__name__)


def validate_requests(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return row counts for each request's batch and whether the load job would reject it.

    Deliveries are scanned once and aggregated per input path, even when requests share paths.
    """
    count_columns = ("row_count", "bad_time_rows", "null_user_rows")
    counts_by_path = deliveries.groupBy("input_path").agg(
        F.count("*").alias("row_count"),
        F.count_if(parse_event_second().isNull()).alias("bad_time_rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_rows"),
    )
    validation_status = (
        F.when(~F.col("run_id").rlike(rf"\A{RUN_ID_PATTERN}\z"), "bad_run_id")
        .when(F.col("row_count") == 0, "empty")
        .when(F.col("bad_time_rows") > 0, "bad_time")
        .otherwise("ok")
    )
    return (
        requests.withColumn(
            "input_path", F.explode_outer(F.array_distinct("input_paths"))
        )
        .join(counts_by_path, "input_path", "left")
        .groupBy("request_id", "run_id")
        .agg(*sum_columns(*count_columns))
        .fillna(0, count_columns)
        .select("request_id", *count_columns, validation_status.alias("verdict"))
    )


def run_requests(
    table: SessionTable, requests: DataFrame, deliveries: DataFrame
) -> list[RunRecord]:
    """Run a strict load per request, oldest first, and return the records of successful runs.

    Rejected requests are logged and skipped without modifying the table or blocking later ones.
    """
    submitted_millis = floor_div(epoch_micros("submitted_at"), 1000).alias(
        "submitted_millis"
    )
    queue = requests.orderBy("submitted_at", "request_id").select(
        "request_id", "run_id", "input_paths", submitted_millis
    )
    records = []
    for request in queue.toLocalIterator():
        batch = deliveries.filter(F.col("input_path").isin(request.input_paths or []))
        try:
            run_id = resolve_run_id(request.run_id, request.submitted_millis)
            record = load_events(
                table, batch, run_id, strict=True, request_id=request.request_id
            )
        except LoadRefused as error:
            log.warning("request %s refused: %s", request.request_id, error)
        else:
            records.append(record)
    return records
