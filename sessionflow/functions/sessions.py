"""Column expressions for session boundaries and session ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionflow.functions.times import format_compact_timestamp

SEQUENCE_DIGITS = 6


def opens_session(idle_seconds: Column, gap_seconds: Column | int) -> Column:
    """Return whether an event starts a session. `idle_seconds` is null for a user's first event."""
    return idle_seconds.isNull() | (idle_seconds >= gap_seconds)


def session_id() -> Column:
    """Build `<user>_<start as yyyyMMddHHmmss>_<six-digit sequence>`, omitting a null user."""
    user_id = F.col("user_id").cast("string")
    start_time = format_compact_timestamp("session_start_time_kst")
    padded_seq = F.lpad(F.col("session_seq").cast("string"), SEQUENCE_DIGITS, "0")
    return F.concat_ws("_", user_id, start_time, padded_seq)
