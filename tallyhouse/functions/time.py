"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from tallyhouse.functions.sql import literal

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"

# ISO 8601 timestamps: the common UTC format, and the general format with at least minute
# precision (eight capture groups).
COMMON_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?Z?\z"
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(?:Z|([+-]\d\d(?::?\d\d)?))?\z"
)


@dataclass(frozen=True)
class TimeRange:
    """The half-open interval ``[start, end)``. Either bound may be omitted."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def parse(cls, text: str) -> TimeRange:
        """Parse a range like ``2016-01-01..2016-02-01``. Either bound may be empty."""
        start, end = (
            datetime.fromisoformat(bound) if bound else None
            for bound in text.split("..")
        )
        return cls(start, end)

    def holds(self, timestamp: str) -> str:
        """Build a pushdown-friendly predicate that ``timestamp`` is non-null and in the range."""
        predicates = [f"{timestamp} IS NOT NULL"]
        if self.start is not None:
            predicates.append(f"{timestamp} >= {literal(self.start)}")
        if self.end is not None:
            predicates.append(f"{timestamp} < {literal(self.end)}")
        return f"({' AND '.join(predicates)})"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return f"(({timestamp} - {EPOCH}) DIV {MICROSECOND})"


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return f"({EPOCH} + {MICROSECOND} * ({micros}))"


def floor_epoch(timestamp: str, step_seconds: int = 1) -> str:
    """Convert ``timestamp`` to epoch seconds, rounded down to a multiple of ``step_seconds``."""
    micros = epoch_micros(timestamp)
    return f"(({micros} - pmod({micros}, {step_seconds * 1_000_000})) DIV 1000000)"


def ceil_epoch(timestamp: str, step_seconds: int) -> str:
    """Convert ``timestamp`` to epoch seconds, rounded up to a multiple of ``step_seconds``."""
    micros = epoch_micros(timestamp)
    return f"(({micros} + pmod(-{micros}, {step_seconds * 1_000_000})) DIV 1000000)"


def from_epoch(seconds: str) -> str:
    """Convert epoch seconds to a timestamp."""
    return from_epoch_micros(f"bigint({seconds}) * 1000000")


def truncate_to_second(timestamp: str) -> str:
    """Drop the fractional seconds from ``timestamp``."""
    return from_epoch(floor_epoch(timestamp))


def parse_iso_time(text: str) -> str:
    """Parse an ISO 8601 string to a UTC timestamp, or null if invalid. No offset means UTC."""
    # Normalize to include all separators, a non-empty fraction, and "UTC" before the offset.
    normalized = f"regexp_replace({text}, {literal(ISO_TIMESTAMP_PATTERN)}, '$1-$2-$3 $4:$5:$6.$70UTC$8')"
    instant = f"try_cast(replace({normalized}, ':.', ':00.') AS timestamp_ltz)"
    return f"""CASE
        WHEN {text} RLIKE {literal(COMMON_TIMESTAMP_PATTERN)} THEN try_cast(btrim({text}, 'Z') AS timestamp_ntz)
        WHEN {text} RLIKE {literal(ISO_TIMESTAMP_PATTERN)} THEN {from_epoch_micros(f"unix_micros({instant})")}
    END"""


def month_number(date: str) -> str:
    """Return a date's year and month as an integer like 202101."""
    return f"(year({date}) * 100 + month({date}))"


def month_text(timestamp: str) -> str:
    """Format a timestamp's year and month as a string like ``2021-01``."""
    return f"date_format(date({timestamp}), 'yyyy-MM')"


def is_weekend(timestamp: str, time_zone: str | None = None) -> str:
    """Check if a date, or a UTC timestamp converted to ``time_zone``, is a Saturday or Sunday."""
    local_time = (
        f"convert_timezone('UTC', {literal(time_zone)}, {timestamp})"
        if time_zone
        else timestamp
    )
    return f"(weekday({local_time}) >= 5)"
