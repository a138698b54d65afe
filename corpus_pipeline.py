"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory,
which contains `documents`, `labels` and `benchmark`. This script is part of `sessionflow.llm`.

    spark-submit corpus_pipeline.py --data /data/corpus --output /data/prepared
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from sessionflow.llm.decontamination import drop_contaminated
from sessionflow.llm.jaccard_join import drop_near_duplicates
from sessionflow.llm.plans import packed_pieces
from sessionflow.llm.quality_rules import drop_low_quality
from sessionflow.llm.shingles import JaccardRule
from sessionflow.llm.stages import StagedRun
from sessionflow.llm.toxicity import drop_toxic, train_toxicity
from sessionflow.runtime import Scratch, materialize, session_builder
from sessionflow.sources.datasets import read_dataset


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents it flags."""
    return drop_toxic(docs, train_toxicity(docs, read_dataset(spark, sf_dir, "labels")))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers by language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one per group of exact and near duplicates."""
    return drop_near_duplicates(docs, JaccardRule(shingle_words=5, threshold=0.8))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item, verbatim or edited."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in the packed sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet and read by the next."""
    docs = read_dataset(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with Scratch(spark, "corpus-pipeline") as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def main(argv: list[str] | None = None) -> None:
    """Keep every stage's result in an output folder. Run again, it resumes where it stopped."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args(argv)
    spark = session_builder("corpus-pipeline").getOrCreate()
    staged_run = StagedRun(spark, STAGES, args.data, args.output)
    staged_run.finish()
    staged_run.report().show(truncate=False)


if __name__ == "__main__":
    main()
