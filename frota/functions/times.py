"""Time parsing and rendering for feed texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from frota.schemas import TIME_FORMAT

# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def parse_time_lenient(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp; anything else gives NULL."""
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT))


def fail_unparsed(text: Column, parsed: Column, what: str) -> Column:
    """``parsed``, failing the query where non-NULL ``text`` did not parse."""
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{what}: not a {TIME_FORMAT} time: "), text)),
    ).otherwise(parsed)


def render_time(ts: Column) -> Column:
    """Timestamp as UTC ``yyyy-MM-dd HH:mm:ss`` text, fraction dropped."""
    return F.date_format(ts, TIME_FORMAT)


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds (long) as a timestamp; NULL outside years 1 to 9999."""
    in_range = (ms >= F.lit(MIN_EPOCH_MS)) & (ms <= F.lit(MAX_EPOCH_MS))
    return F.when(in_range, F.timestamp_millis(ms))


def epoch_ms_to_text(ms: Column) -> Column:
    """Epoch milliseconds as UTC ``yyyy-MM-dd HH:mm:ss`` text; NULL when out of range."""
    return render_time(epoch_ms_to_timestamp(ms))


def to_local(ts: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` of an instant, by the zone's rules for that
    instant (UTC session)."""
    return F.from_utc_timestamp(ts, zone)


def trailing_window(ts: Column, end: Column, minutes: int) -> Column:
    """True for times in (end - minutes, end]."""
    start = end - F.make_interval(mins=F.lit(minutes))
    return (ts > start) & (ts <= end)
