"""Read and validate raw CSV event exports, stored as files or as archives with one row per line."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from sessionflow.functions.times import floor_div, parse_event_second
from sessionflow.schema import EVENT_COLUMNS, EVENT_SCHEMA

# Fields are matched by position. Missing, empty or unparsable fields become null; the row is kept.
CSV_OPTIONS = {"mode": "PERMISSIVE", "quote": '"', "escape": '"'}
LINES_PER_PART = 1_000_000

# Read numbers as strings first, because Spark would also accept Java literals and non-ASCII digits.
_TEXT_SCHEMA = ", ".join(f"{name} string" for name in EVENT_COLUMNS)
_NUMERIC_PATTERNS = {
    LongType(): r"\A[+-]?[0-9]+\z",
    DoubleType(): r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}


def read_event_csv(
    spark: SparkSession,
    paths: Sequence[str],
    header: bool = True,
    with_file_name: bool = False,
) -> DataFrame:
    """Read files, directories or globs as one event log, so that sessions can span files.

    `with_file_name` adds each row's source file name. Part files under a `file_name=` partition
    directory use the partition value as their name.
    """
    if isinstance(paths, str) or not paths:
        raise ValueError("give a list with at least one input path")
    reader = spark.read.schema(_TEXT_SCHEMA).options(header=header, **CSV_OPTIONS)
    raw_events = reader.csv(list(paths), recursiveFileLookup=True)
    source_columns = [_file_name().alias("file_name")] if with_file_name else []
    return raw_events.select(*source_columns, *_cast_event_fields(raw_events))


def stream_event_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream events from new CSV files in a directory and its subdirectories."""
    reader = spark.readStream.schema(_TEXT_SCHEMA).options(header=header, **CSV_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw_events = reader.csv(path, recursiveFileLookup=True)
    return raw_events.select(_cast_event_fields(raw_events))


def _cast_event_fields(raw_fields: DataFrame | Column) -> list[Column]:
    """Cast string fields to the event schema. Numbers in a nonstandard format become null."""
    columns = []
    for field in EVENT_SCHEMA:
        value = raw_fields[field.name]
        if pattern := _NUMERIC_PATTERNS.get(field.dataType):
            value = F.when(value.rlike(pattern), value.try_cast(field.dataType))
        columns.append(value.alias(field.name))
    return columns


def _file_name() -> Column:
    def url_decode(text: Column) -> Column:
        return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # The path is a URI, so partition directory names are percent-encoded twice.
    partition = F.regexp_extract("_metadata.file_path", "/file_name=([^/]+)/", 1)
    base_name = url_decode(F.col("_metadata.file_name"))
    return F.when(partition != "", url_decode(url_decode(partition))).otherwise(
        base_name
    )


def filter_data_lines(archive: DataFrame) -> DataFrame:
    """Drop header (first) and blank lines from an archive (file_name, line_no, line_text)."""
    return archive.filter(
        (F.col("line_no") > 1) & F.col("line_text").rlike(r"[^\x00-\x20]")
    )


def unpack_archive(
    archive: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write an archive as CSV, with one `file_name=` partition directory per source file.

    Large files are split into parts written by separate tasks. Each part starts with a header.
    """
    lines = archive.select(
        "file_name",
        floor_div("line_no", lines_per_part).alias("part"),
        "line_no",
        "line_text",
    )
    header = {"line_no": F.lit(1), "line_text": F.lit(",".join(EVENT_COLUMNS))}
    header_rows = lines.select("file_name", "part").distinct().withColumns(header)
    (
        header_rows.union(lines.filter(F.col("line_no") > 1))
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .text(output_dir)
    )


def line_rejection_reason(line: Column) -> Column:
    """Return the first reason a line would parse incorrectly or fail a load, or null if valid."""
    unquoted_text = F.regexp_replace(line, '"[^"]*"', "")
    field_count_diff = F.regexp_count(unquoted_text, F.lit(",")) + 1 - len(EVENT_SCHEMA)

    def validate_fields(fields: Column) -> Column:
        cast_fields = zip(EVENT_COLUMNS, _cast_event_fields(fields), strict=True)
        cast_failures = [
            fields[name].isNotNull() & value.isNull() for name, value in cast_fields
        ]
        is_invalid_time = parse_event_second(fields["event_time"]).isNull()
        return F.when(is_invalid_time, "bad_time").when(
            F.greatest(*cast_failures), "bad_number"
        )

    # Pass the parsed line as a lambda argument so it is parsed only once for all checks.
    field_error = F.transform(
        F.array(F.from_csv(line, _TEXT_SCHEMA, CSV_OPTIONS)), validate_fields
    )[0]
    return (
        F.when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .otherwise(field_error)
    )


class LineValidationResult(NamedTuple):
    """The quarantined lines of an archive, with counts of invalid and valid lines."""

    quarantined: DataFrame
    faulty_lines: int
    sound_lines: int


def quarantine_lines(archive: DataFrame, path: str) -> LineValidationResult:
    """Write an archive's invalid lines and their rejection `reason` to a new table in one pass."""
    reason = F.col("reason")
    observation = Observation()
    invalid_lines = (
        filter_data_lines(archive)
        .withColumn("reason", line_rejection_reason(F.col("line_text")))
        .observe(
            observation,
            F.count("*").alias("checked"),
            F.count_if(reason.isNull()).alias("sound"),
        )
        .filter(reason.isNotNull())
    )
    invalid_lines.write.parquet(path)
    quarantined = archive.sparkSession.read.schema(invalid_lines.schema).parquet(path)
    result = LineValidationResult(
        quarantined, quarantined.count(), observation.get["sound"]
    )
    if result.faulty_lines + result.sound_lines != observation.get["checked"]:
        raise OSError(
            f"the lines in {path} and the sound lines do not add up to those checked"
        )
    return result
