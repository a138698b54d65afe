"""A Snappy-compressed Parquet table partitioned by its last column."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionflow.functions.times import epoch_micros
from sessionflow.runtime import settings
from sessionflow.sources.datasets import create_empty_df
from sessionflow.sources.files import FileSystem

# The partition name Spark uses for rows with a null partition key.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by low-cardinality, path-safe values: days, weeks or run ids.

    With `hive_timestamps`, TIMESTAMP_NTZ values are interpreted as UTC and written as INT96
    timestamps. Both encodings read back as the same values.
    """

    spark: SparkSession
    path: str
    schema: StructType
    hive_timestamps: bool = False

    @property
    def key(self) -> str:
        return self.schema.names[-1]

    @cached_property
    def files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def folder(self, value: str | None) -> str:
        return f"{self.path}/{self.key}={NULL_PARTITION if value is None else value}"

    def partitions(self) -> list[str]:
        """Return the existing partition values in ascending order."""
        prefix = f"{self.key}="
        names = self.files.names(self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self, partition_values: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others.

        The declared schema prevents partition column type inference. A missing table reads as empty.
        """
        if partition_values is None:
            paths = [self.path] if self.files.exists(self.path) else []
        else:
            requested_values = {str(value) for value in partition_values}
            paths = [
                self.folder(value)
                for value in self.partitions()
                if value in requested_values
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition key to avoid small files; AQE splits large partitions."""
        return rows.hint("rebalance", self.key)

    def append(self, rows: DataFrame, compression: str = "snappy") -> None:
        self._write(rows, "append", compression)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        self._write(rows, "overwrite")

    def _write(self, rows: DataFrame, mode: str, compression: str = "snappy") -> None:
        write_conf = {}
        if self.hive_timestamps:
            ntz_columns = [
                name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"
            ]
            utc_timestamps = {
                name: F.timestamp_micros(epoch_micros(name)) for name in ntz_columns
            }
            rows = rows.withColumns(utc_timestamps)
            write_conf = {"spark.sql.parquet.outputTimestampType": "INT96"}
        with settings(rows.sparkSession, write_conf):
            writer = rows.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, mode, self.key, compression=compression)
