"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "two\u00a0WORDS\u2003joined by\x1cother spaces",
    "  leading and trailing  \n\n",
    "ÉCOLE école Straße 日本語のテキスト 😀 привет мир",
    "a <|endoftext|> b \u00a0 <|endoftext|><s> c</s> ▁ d▁ e",
    "nul\x00byte, it's 1234 & # $ % * | < >",
    "\U0010ffff \ufffd",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block count digest group kept label node row_key score token words".split()
)


def generate_words(seed: object, num_words: int, vocabulary: int = 2000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{int(vocabulary * rng.random() ** 2):04d}" for _ in range(num_words)]


def edited(words: list[str], num_edits: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    edited_words = list(words)
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = f"x{rng.randrange(10**9)}"
    return edited_words


def tokenize_lowercase(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def enumerate_texts(
    texts: Iterable[str | list[str] | None], first: int = 0
) -> list[tuple]:
    joined_texts = (
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return list(enumerate(joined_texts, first))


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns to expose collisions."""
    documents_df = make_df(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).repartition(3)
    return documents_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
