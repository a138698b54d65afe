"""Replay recorded input through a streaming job for backfills or restart testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.functions.times import epoch_second
from sessionflow.runtime import settings, new_work_path
from sessionflow.sources.event_csv import unpack_archive
from sessionflow.sources.files import FileSystem
from sessionflow.streaming.feed import close_feed

NUM_DELIVERIES = 3


class Replay:
    """A staged copy of recorded input, split into deliveries that are moved to `inbox` in order."""

    def __init__(self, spark: SparkSession) -> None:
        work_dir = new_work_path(spark, "replay")
        self.spark = spark
        self.inbox = f"{work_dir}/inbox"
        self.checkpoint = f"{work_dir}/checkpoint"
        self._waiting = f"{work_dir}/waiting"

    @classmethod
    def of_feed(
        cls, messages_df: DataFrame, num_deliveries: int = NUM_DELIVERIES
    ) -> Replay:
        """Split messages into similar-sized deliveries by arrival time. The last closes the feed."""
        replay = cls(messages_df.sparkSession)
        received_df = messages_df.withColumn("received", epoch_second("received_at"))
        probabilities = [n / num_deliveries for n in range(1, num_deliveries)]
        bounds = received_df.approxQuantile("received", probabilities, 0.01)
        delivery_id = sum(
            ((F.col("received") > bound).cast("int") for bound in bounds), F.lit(0)
        )
        deliveries_df = received_df.withColumn(
            "delivery", F.lpad(delivery_id.cast("string"), 6, "0")
        )
        deliveries_df.drop("received").write.partitionBy("delivery").parquet(
            replay._waiting
        )
        close_feed(replay.spark, f"{replay._waiting}/delivery={num_deliveries - 1:06d}")
        return replay

    @classmethod
    def of_csv_archive(
        cls, archive_df: DataFrame, num_deliveries: int = NUM_DELIVERIES
    ) -> Replay:
        """Split archived files roughly evenly across deliveries, ordered by file name.

        Each micro-batch has a fixed overhead and a single file offers little parallelism, so
        additional files increase the size of the deliveries rather than their number.
        """
        replay = cls(archive_df.sparkSession)
        unpacked_dir = f"{replay._waiting}/_unpacked"
        unpack_archive(archive_df, unpacked_dir)
        fs = FileSystem(replay.spark, unpacked_dir)
        names = [
            name for name in fs.names(unpacked_dir) if name.startswith("file_name=")
        ]
        for index, name in enumerate(names):
            delivery_dir = (
                f"{replay._waiting}/delivery={index * num_deliveries // len(names):06d}"
            )
            fs.move(f"{unpacked_dir}/{name}", f"{delivery_dir}/{name}")
        return replay

    def run(
        self,
        start_queries: Callable[[], Sequence[StreamingQuery]],
        state_partitions: int | None = None,
    ) -> None:
        """Process each delivery as a micro-batch. `start_queries` starts the queries on `inbox`.

        The queries are restarted halfway through, so every replay also exercises checkpoint
        recovery. Spark never coalesces state store partitions, so the default is one partition
        per cluster core.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        shuffle_conf = {"spark.sql.shuffle.partitions": state_partitions or num_cores}
        fs = FileSystem(self.spark, self.inbox)
        fs.make_folder(self.inbox)
        names = [
            name for name in fs.names(self._waiting) if not name.startswith(("_", "."))
        ]
        midpoint = (len(names) + 1) // 2
        for chunk in (names[:midpoint], names[midpoint:]):
            # No-data micro-batches only flush state, which the next delivery would do anyway.
            flush_conf = {
                "spark.sql.streaming.noDataMicroBatches.enabled": chunk[-1:]
                == names[-1:]
            }
            with settings(self.spark, flush_conf | shuffle_conf):
                queries = start_queries()
            try:
                for name in chunk:
                    fs.move(f"{self._waiting}/{name}", f"{self.inbox}/{name}")
                    for query in queries:
                        query.processAllAvailable()
            finally:
                for query in queries:
                    query.stop()
