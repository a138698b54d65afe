"""Run pipeline stages with checkpoints, so a failed job resumes after the last completed stage.

<output>/_run.json      run manifest with the input directory and the stage names
<output>/<n>_<stage>/   Parquet output of a stage, moved here once it is complete
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionflow.runtime import Scratch
from sessionflow.sources.datasets import create_literal_df, read_dataset
from sessionflow.sources.files import FileSystem

log = logging.getLogger(__name__)

# Takes the Spark session, the previous stage's output documents and the data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_STAGE_METADATA_FILE = "_stage.json"


class StagedRun:
    """A resumable run of the named `stages` over the `documents` dataset in `data_dir`.

    Assumes a single writer at a time and never overwrites anything in `output`. Use a new output
    directory when the data or the configuration changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        stages: Sequence[tuple[str, Stage]],
        data_dir: str,
        output: str,
    ) -> None:
        self.spark = spark
        self.stages = stages
        self.data_dir = data_dir
        self.output = output
        self._files = FileSystem(spark, output)

    def finish(self) -> DataFrame:
        """Run the stages after the last completed one and return the final result."""
        self._claim_output()
        last_completed = max(self._finished(), default=0)
        df = self._result(last_completed)
        for stage_num, (name, stage) in enumerate(
            self.stages[last_completed:], last_completed + 1
        ):
            with Scratch(self.spark, "unfinished", self.output) as staging:
                stage(self.spark, df, self.data_dir).write.parquet(staging.path)
                rows_out = self.spark.read.parquet(staging.path).count()
                metadata = {"stage": name, "rows_in": df.count(), "rows_out": rows_out}
                self._files.move(staging.path, self._folder(stage_num))
            # Write the metadata last, because directory moves are not atomic on object stores.
            self._files.create_text(self._record(stage_num), json.dumps(metadata))
            log.info("finished %s", metadata)
            df = self._result(stage_num)
        return df

    def report(self) -> DataFrame:
        """Return `stage`, `rows_in` and `rows_out` for each completed stage, in order."""
        records = (
            json.loads(self._files.read_text(self._record(n))) for n in self._finished()
        )
        return create_literal_df(
            self.spark, records, "stage string, rows_in long, rows_out long"
        )

    def _claim_output(self) -> None:
        data_dir = FileSystem(self.spark, self.data_dir).qualify(self.data_dir)
        manifest = {"data": data_dir, "stages": [name for name, _ in self.stages]}
        manifest_path = f"{self.output}/_run.json"
        if not self._files.exists(manifest_path):
            self._files.create_text(manifest_path, json.dumps(manifest))
        elif (
            existing_manifest := json.loads(self._files.read_text(manifest_path))
        ) != manifest:
            raise ValueError(
                f"{self.output} holds the results of another run: {existing_manifest}"
            )
        for stage_num in set(self._numbers).difference(self._finished()):
            if self._files.exists(stage_dir := self._folder(stage_num)):
                raise FileExistsError(
                    f"{stage_dir} may be incomplete; remove it and run again"
                )

    @property
    def _numbers(self) -> range:
        return range(1, len(self.stages) + 1)

    def _finished(self) -> list[int]:
        return [n for n in self._numbers if self._files.exists(self._record(n))]

    def _result(self, stage_num: int) -> DataFrame:
        if not stage_num:
            return read_dataset(self.spark, self.data_dir, "documents")
        return self.spark.read.parquet(self._folder(stage_num))

    def _folder(self, stage_num: int) -> str:
        return f"{self.output}/{stage_num}_{self.stages[stage_num - 1][0]}"

    def _record(self, stage_num: int) -> str:
        return f"{self._folder(stage_num)}/{_STAGE_METADATA_FILE}"
