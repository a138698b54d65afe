"""Read-only inspection of a session table by its catalog name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.reports.checks import count_rows_per_day
from sessionflow.reports.previews import get_first_events
from sessionflow.reports.weekly import WEEK, weekly_report
from sessionflow.schema import DAY
from sessionflow.sources.datasets import create_literal_df
from sessionflow.table import catalog


class InspectionResult(NamedTuple):
    """The data a new reader sees through the catalog, reconciled against storage in `days`.

    A day's `status` is 'unlisted' if its partition exists only in storage, 'dangling' if it exists
    only in the catalog, and 'ok' otherwise. Each day also has `stored_rows` and `visible_rows`.
    """

    days: DataFrame
    first_events: DataFrame
    weekly_report: DataFrame


def inspect_table(spark: SparkSession, name: str) -> InspectionResult:
    table = catalog.open_by_name(spark, name)
    spark.catalog.refreshTable(catalog.quote_identifier(name))
    catalog_rows = spark.table(catalog.quote_identifier(name))
    stored_days = ({DAY: day, "is_stored": True} for day in table.partitions())
    status = (
        F.when(F.isnull("partition_name"), "unlisted")
        .when(F.isnull("is_stored"), "dangling")
        .otherwise("ok")
    )
    day_statuses = (
        catalog.list_partitions(spark, name)
        .join(
            create_literal_df(spark, stored_days, f"{DAY} string, is_stored boolean"),
            DAY,
            "full",
        )
        .join(count_rows_per_day(table.read(), "stored_rows"), DAY, "left")
        .join(count_rows_per_day(catalog_rows, "visible_rows"), DAY, "left")
        .select(DAY, status.alias("status"), "stored_rows", "visible_rows")
        .fillna(0)
        .orderBy(DAY)
    )
    return InspectionResult(
        day_statuses,
        get_first_events(catalog_rows),
        weekly_report(catalog_rows).orderBy(WEEK),
    )
