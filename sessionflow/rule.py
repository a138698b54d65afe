"""Sessionization settings: the inactivity gap and the reporting time zone."""

from __future__ import annotations

from dataclasses import dataclass

QUARTER_HOUR_SECONDS = 900


@dataclass(frozen=True)
class SessionRule:
    """Inactivity of `gap_seconds` or more starts a new session; days and weeks use `zone`.

    Local-time columns keep their `_kst` suffix in every time zone, so the table schema is stable.
    """

    gap_seconds: int = 300
    zone: str = "Asia/Seoul"

    def __post_init__(self) -> None:
        if self.gap_seconds < 1:
            raise ValueError(f"gap_seconds must be at least 1, not {self.gap_seconds}")

    @property
    def slot_seconds(self) -> int:
        """Width of the time slots used to bucket a user's events.

        A slot is no wider than the gap, so its events belong to one session. The width also evenly
        divides 15 minutes, and every UTC offset in use is a multiple of 15 minutes, so a slot's
        events share the same local hour, day and week.
        """
        max_width = min(self.gap_seconds, QUARTER_HOUR_SECONDS)
        return next(
            width
            for width in range(max_width, 0, -1)
            if QUARTER_HOUR_SECONDS % width == 0
        )


DEFAULT_RULE = SessionRule()
