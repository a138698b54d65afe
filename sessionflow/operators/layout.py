"""Repartition rows into daily output files, with one task per file."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.joins import null_safe_join
from sessionflow.sources.datasets import create_literal_df

# The number of files for each `yyyy-MM-dd` day; None is the key for rows with a null date.
Layout = Mapping[str | None, int]


def plan_files(day_sizes: Mapping[str | None, int], max_file_size: int) -> Layout:
    """Return the number of files each day needs to stay within `max_file_size`, largest files first.

    Spark starts tasks in order, so the short ones run last and fill idle executor slots.
    """
    file_counts = {
        day: math.ceil(size / max_file_size) for day, size in day_sizes.items()
    }
    return {
        day: file_counts[day]
        for day in sorted(
            file_counts, key=lambda day: -day_sizes[day] / file_counts[day]
        )
    }


def repartition_by_layout(
    df: DataFrame, layout: Layout, day: Column, salt: Column
) -> DataFrame:
    """Repartition to one partition per `file`, using the integer `salt` to pick a file for `day`.

    Hash partitioning would leave a third of the tasks idle and give others several files. The
    broadcast table has one row per day.
    """
    offsets = accumulate(layout.values(), initial=0)
    layout_rows = [
        {"file_day": file_day, "first_file": offset, "files": num_files}
        for (file_day, num_files), offset in zip(layout.items(), offsets, strict=False)
    ]
    layout_df = create_literal_df(
        df.sparkSession, layout_rows, "file_day date, first_file int, files int"
    )
    file_id = (F.col("first_file") + F.pmod(salt, "files")).cast("int").alias("file")
    return (
        null_safe_join(
            df.withColumn("file_day", day), F.broadcast(layout_df), ["file_day"]
        )
        .select(*df.columns, file_id)
        .repartitionById(sum(layout.values()), "file")
    )
