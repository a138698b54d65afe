"""Aggregation and window frame helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def sum_columns(*column_names: str) -> list[Column]:
    """Sum each column, keeping its name, to roll up partial totals to a coarser grouping."""
    return [F.sum(name).alias(name) for name in column_names]


def sum_if(condition: Column, column_name: str) -> Column:
    """Sum a column over the rows that match `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(column_name)).otherwise(0))


def so_far(window: WindowSpec) -> WindowSpec:
    """Return a cumulative window frame that includes the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)
