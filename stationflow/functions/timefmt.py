"""Event times, report ticks and the time formats of the outputs.

A report *tick* is an instant t that is a whole multiple of the report
interval I since 1970-01-01 UTC. A reading at time s belongs to the smallest
tick t >= s, so each tick summarises the half-open interval (t - I, t]. Ticks
are computed in integer epoch seconds, exact for every whole-second time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 local date-time with optional fraction and optional Z or +-hh:mm
# offset, as receivers print message times.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"

UTC_OFFSET = r"(Z|[+-]\d{2}:?\d{2})$"


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC of a timestamp (fractions dropped)."""
    return F.unix_seconds(ts.cast("timestamp"))


def from_epoch(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds.cast("long"))


def tick_seconds(seconds: Column, interval_s: int | Column) -> Column:
    """Epoch second of the tick closing the interval that holds ``seconds``."""
    i = interval_s if isinstance(interval_s, Column) else F.lit(int(interval_s))
    s = seconds.cast("long")
    return s + F.pmod(-s, i.cast("long"))


def tick_of(ts: Column, interval_s: int | Column) -> Column:
    """Report tick (timestamp) of a timestamp, for interval ``interval_s`` seconds."""
    return from_epoch(tick_seconds(epoch_seconds(ts), interval_s))


def parse_event_time(text: Column, source_tz: str = "UTC") -> Column:
    """ISO date-time text to a whole-second UTC timestamp.

    An explicit ``Z`` or offset is honoured; text without one is local time in
    ``source_tz``. When clocks change, a time that occurs twice means the first
    and a skipped one counts with the offset before the change. Fractions are
    truncated to the second. Text that is not an ISO date-time gives NULL.
    """
    iso = text.rlike(ISO_DATETIME)
    parsed = F.call_function("try_to_timestamp", text)  # without an offset: in UTC, the session's time zone
    if source_tz != "UTC":
        parsed = F.when(text.rlike(UTC_OFFSET), parsed).otherwise(F.to_utc_timestamp(parsed, source_tz))
    whole = F.timestamp_seconds(F.floor(F.unix_micros(parsed) / F.lit(1_000_000)))
    return F.when(iso, whole)


def text_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def iso_time_micros(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC, always six fraction digits."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def log_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff`` in UTC, fraction and dot left out when zero."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(frac == F.lit("000000"), whole).otherwise(F.concat(whole, F.lit("."), frac))


def report_day_start(tick: Column, midnight_closes_previous_day: bool = True) -> Column:
    """Start D of the UTC day a tick reports on.

    By default a tick exactly at midnight closes the previous day, so D is
    t minus 24 h there; otherwise D is midnight of t's date.
    """
    day = F.date_trunc("day", tick)
    if not midnight_closes_previous_day:
        return day
    return F.when(day == tick, tick - F.expr("INTERVAL 1 DAY")).otherwise(day)
