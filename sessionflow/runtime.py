"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import io
import logging
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sessionflow.sources.files import FileSystem

log = logging.getLogger(__name__)

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def session_builder(app_name: str = "sessionflow") -> SparkSession.Builder:
    """Return a builder with adaptive query execution (AQE) to size files and split skewed joins.

    Loads and iterative jobs run many similar queries, so the codegen cache is enlarged and
    PySpark's per-column call site capture is disabled.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
    )


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="sessionflow-"))
    return context.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without having it installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    path = f"{new_work_path(spark, package_dir.name)}.zip"
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    fs = FileSystem(spark, path)
    fs.create(path, buffer.getvalue())
    context.addPyFile(fs.qualify(path))
    _contexts_with_package.add(context)


class Scratch:
    """A new directory for intermediate tables, which truncate lineage and survive executor loss.

    When used as a context manager, it deletes the directory on exit. Otherwise the tables are
    retained, which is required when a returned DataFrame still reads from them.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, parent: str | None = None
    ) -> None:
        self.spark = spark
        self.path = f"{parent or get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
        self._saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and return a DataFrame that reads it back."""
        self._saved += 1
        step_dir = f"{self.path}/step-{self._saved}"
        df.write.parquet(step_dir)
        return self.spark.read.schema(df.schema).parquet(step_dir)

    def save_measured(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Like `save`, but also return aggregate metrics observed during the write."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return self.save(df.observe(observation, *metric_columns)), observation.get

    def remove(self) -> None:
        """Delete the directory. Leftover files only use space, so failures are logged, not raised."""
        try:
            FileSystem(self.spark, self.path).remove_tree(self.path)
        except (OSError, Py4JError):
            log.warning("could not remove %s", self.path, exc_info=True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to shared storage so that several jobs can read it without recomputing it."""
    return Scratch(df.sparkSession, prefix).save(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Steps that fan out rows request this count explicitly, because AQE would otherwise coalesce
    their small input partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
