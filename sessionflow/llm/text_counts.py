"""Exact counts of words, symbols and repetition, by array functions within each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.corpus import clean_text

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]+"
_WINDOW = ["first", "second", "third"]


def text_counts(documents: DataFrame, *kept: Column | str) -> DataFrame:
    """The `kept` columns and `COUNTS`, without a shuffle. A null text counts 0 throughout.

    n_words         runs of anything but ASCII white space
    word_chars      the code points in them
    n_symbols       the characters among # * $ % & | < >
    n_dup_lines     lines with a word that equal an earlier line
    n_repeat_words  words in a three-word window that the text has twice or more
    """
    split = documents.select(
        F.struct(*kept).alias("kept"), clean_text().alias("text")
    ).select(
        "kept",
        (
            F.octet_length("text")
            - F.octet_length(F.regexp_replace("text", _SYMBOLS, ""))
        ).alias("n_symbols"),
        F.regexp_extract_all("text", F.lit(_WORD), 0).alias("words"),
        _non_blank_lines(F.col("text")).alias("lines"),
    )
    counted = split.select(
        "kept",
        "n_symbols",
        F.size("words").alias("n_words"),
        F.length(F.concat_ws("", "words")).alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _sorted_windows(F.col("words")).alias("windows"),
    )
    complete = counted.withColumn(
        "n_repeat_words", _count_repeated_words(F.col("windows"))
    )
    return complete.select("kept.*", *(F.col(name).cast("long") for name in COUNTS))


def line_count() -> Column:
    """The number of lines of `text` that have a word, of which `n_dup_lines` are repeats."""
    return F.size(_non_blank_lines(clean_text()))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))


def _sorted_windows(words: Column) -> Column:
    """Every window with its place, sorted so that equal windows are neighbours."""
    count = F.greatest(F.size(words) - (len(_WINDOW) - 1), F.lit(0))
    shifted = [
        F.slice(words, start, count).alias(name)
        for start, name in enumerate(_WINDOW, 1)
    ]
    places = F.slice(F.sequence(F.lit(0), count), 1, count).alias("place")
    return F.sort_array(F.arrays_zip(*shifted, places))


def _count_repeated_words(windows: Column) -> Column:
    def equals_previous(rank: Column) -> Column:
        first, second, third = (
            windows[rank][name] == windows[rank - 1][name] for name in _WINDOW
        )
        return third & second & first

    def words_of_both(rank: Column) -> Column:
        starts = (windows[rank]["place"], windows[rank - 1]["place"])
        return F.array(
            *(start + step for start in starts for step in range(len(_WINDOW)))
        )

    repeats = F.filter(F.sequence(F.lit(1), F.size(windows) - 1), equals_previous)
    covered = F.array_distinct(F.flatten(F.transform(repeats, words_of_both)))
    return F.when(F.size(windows) > 1, F.size(covered)).otherwise(0)
