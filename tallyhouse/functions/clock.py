"""Local time helpers that take and return SQL expressions.

Event times are epoch milliseconds. Dates and formatted timestamps use the shop's time zone, not the session's.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
DAY_SECONDS = DAY_MS // 1000

_DATE_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\z"


def period_start(millis: str, period_ms: int) -> str:
    """Round a timestamp down to the start of its epoch-aligned period."""
    return f"(({millis}) - pmod({millis}, {period_ms}))"


@dataclass(frozen=True)
class Clock:
    """Converts between epoch time and local time at a fixed UTC offset."""

    utc_offset_minutes: int

    @property
    def offset_ms(self) -> int:
        return self.utc_offset_minutes * MINUTE_MS

    def day(self, millis: str) -> str:
        """Convert epoch milliseconds to a local date."""
        return f"date_from_unix_date(int({period_start(f'({millis}) + {self.offset_ms}', DAY_MS)} div {DAY_MS}))"

    def midnight(self, day: str) -> str:
        """Return the start of a local date in epoch milliseconds."""
        return f"(unix_date({day}) * {DAY_MS}L - ({self.offset_ms}))"

    def text(self, millis: str) -> str:
        """Format a whole-second timestamp as local ``yyyy-MM-dd HH:mm:ss``."""
        seconds = f"(({millis}) + {self.offset_ms}) div 1000"
        return f"string(timestamp_ntz '1970-01-01 00:00:00' + ({seconds}) * interval '1' second)"

    def parse(self, text: str) -> str:
        """Parse a local time in strict ``yyyy-MM-dd HH:mm:ss`` format to epoch milliseconds, or null if invalid."""
        as_utc = f"unix_millis(try_cast(concat({text}, 'Z') as timestamp))"
        return f"if({text} rlike r'{_DATE_TIME_PATTERN}', {as_utc} - ({self.offset_ms}), null)"

    def millis_at(self, local_time: str) -> int:
        """Convert a local time passed as a job parameter to epoch milliseconds, as an int rather than SQL."""
        zone = timezone(timedelta(minutes=self.utc_offset_minutes))
        return (
            int(datetime.fromisoformat(local_time).replace(tzinfo=zone).timestamp())
            * 1000
        )
