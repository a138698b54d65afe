"""Event-level column expressions used by the reports. Event types are matched exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def has_type(*event_types: str) -> Column:
    """Return whether the event type is in `event_types`. A null type gives false, not null."""
    return F.col("event_type").isNotNull() & F.col("event_type").isin(*event_types)


def event_type_indicator(event_type: str) -> Column:
    """Return 1 for an event of the given type, otherwise 0."""
    return has_type(event_type).cast("long")


def time_form() -> Column:
    """Return a numeric sort key that matches `event_time` string order within one second.

    The strings differ only in the optional " UTC" suffix, and their length is cheaper to shuffle.
    """
    return F.octet_length("event_time")


def finite_price() -> Column:
    """Return the price, or null if it is NaN or infinite."""
    return F.when(F.abs("price") < float("inf"), F.col("price"))


def revenue() -> Column:
    """Return the price of a purchase if it is finite, otherwise 0."""
    return F.coalesce(F.when(has_type("purchase"), finite_price()), F.lit(0.0))


def source_token() -> Column:
    """Return the source system's session token, or null if it is missing or empty."""
    return F.when(F.col("user_session") != "", F.col("user_session"))


def or_unknown(text: Column) -> Column:
    """Return `text`, or 'unknown' if it is null or empty."""
    return F.when(text != "", text).otherwise(UNKNOWN)


def top_category() -> Column:
    """Return the top level of the dot-separated category code, in lower case."""
    return or_unknown(F.lower(F.substring_index("category_code", ".", 1)))


def category_paths() -> Column:
    """Return all path prefixes of the category code, shortest first: 'A..b' gives ['a', 'a.b']."""
    levels = F.array_remove(F.split(F.lower("category_code"), r"\."), "")
    paths = F.transform(
        levels, lambda _, index: F.array_join(F.slice(levels, 1, index + 1), ".")
    )
    return F.when(F.array_size(levels) > 0, paths).otherwise(F.array(F.lit(UNKNOWN)))
