"""Plans that run each operator with production settings on the full tables in a data directory.

The directory contains `documents`, `labels`, `benchmark` and `pages` as Parquet. Tokenizer files
are loaded from the directory set by TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.decontamination import contamination_report
from sessionflow.llm.jaccard_join import similarity_components
from sessionflow.llm.labels import in_fold
from sessionflow.llm.language_model import backoff_scores
from sessionflow.llm.packing import Capacity, pack_documents
from sessionflow.llm.quality_classifier import quality_scores
from sessionflow.llm.quality_rules import evaluate_quality
from sessionflow.llm.shingles import JaccardRule
from sessionflow.llm.token_counts import count_tokens
from sessionflow.llm.tokenizing import tokenizer_path
from sessionflow.llm.toxicity import toxicity_scores, train_toxicity
from sessionflow.llm.url_filters import (
    compile_host_word_rules,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from sessionflow.llm.warc_reader import read_archives, resolve_revisits
from sessionflow.llm.warc_writer import write_archives
from sessionflow.runtime import Scratch
from sessionflow.sources.datasets import create_literal_df, read_dataset

TOKEN_LIMIT = 4096
END_OF_DOCUMENT = 2

SITES = [
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
]

# Pages with no original text: admin pages, forms, downloads and per-session duplicates.
BLOCKED_PATTERNS = [
    "/wp-admin/",
    "/login^",
    "/checkout^",
    "/search?*=",
    ".exe|",
    ".zip|",
    "^sessionid=",
    "||ads.",
]

# Site categories that are blocked entirely, matched by a keyword in the hostname.
BLOCKED_HOST_WORDS = {
    "gambling": "bet bets betting casino casinos gambling jackpot poker roulette sportsbook",
    "adult": "adult-cams adult-dating adult-video adult-x escorts hentai porn porno xxx",
    "pharmacy": "cialis levitra no-prescription online-pharmacy pills viagra",
    "advertising": "ads adserver adservice adverts doubleclick popunder",
    "tracking": "adtrack clicktrack tracker tracking",
    "spam": "link-farm linkfarm spam",
}


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier with 25% of the labels held out, and score every document."""
    held_out = in_fold(2, folds=4)
    labels = read_dataset(spark, data_dir, "labels").filter(~held_out)
    return _to_predictions(
        quality_scores(_read_documents(spark, data_dir), labels),
        held_out,
        threshold=0.7,
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the 1,024-token sequences and a checksum of its token ids."""
    pieces = packed_pieces(_read_documents(spark, data_dir))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of four-word shingles, with a threshold of 0.85."""
    rule = JaccardRule(shingle_words=4, threshold=0.85)
    return similarity_components(_read_documents(spark, data_dir), rule)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text counts and flag outliers for its language and source."""
    return evaluate_quality(_read_documents(spark, data_dir)).drop("row_key")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 4,096-token context limit."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path("piece_bpe_32k.model")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and if so which."""
    benchmark = read_dataset(spark, data_dir, "benchmark")
    return contamination_report(_read_documents(spark, data_dir), benchmark)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return backoff_scores(_read_documents(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record metadata."""
    with Scratch(spark, "archives") as scratch:
        write_archives(read_dataset(spark, data_dir, "pages"), scratch.path)
        records = resolve_revisits(read_archives(spark, scratch.path))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier with 20% of the labels held out, and score every document."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(0, folds=5)
    model = train_toxicity(
        documents, read_dataset(spark, data_dir, "labels").filter(~held_out)
    )
    return _to_predictions(toxicity_scores(documents, model), held_out, threshold=0.5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL. A site `rule` overrides a `pattern`, and the default is allow."""
    sites = create_literal_df(spark, SITES, "verdict string, host string, path string")
    pattern_rows = (
        {"verdict": "block", "pattern": pattern} for pattern in BLOCKED_PATTERNS
    )
    patterns = create_literal_df(spark, pattern_rows, "verdict string, pattern string")
    blocked_words = " ".join(BLOCKED_HOST_WORDS.values()).split()
    word_rows = ({"verdict": "block", "word": word} for word in blocked_words)
    words = create_literal_df(spark, word_rows, "verdict string, word string")
    rules = (
        compile_site_rules(sites)
        .union(compile_pattern_rules(patterns))
        .union(compile_host_word_rules(words))
    )
    site, pattern = (
        F.when(F.col("rule_kind") == k, F.col("rule")) for k in ("site", "pattern")
    )
    return classify_urls(read_dataset(spark, data_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        site.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack `documents` into 1,024-token sequences and return the pieces with their token ids."""
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    return pack_documents(
        documents, tokenizer_file, END_OF_DOCUMENT, Capacity(tokens=1024)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents")


def _to_predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
