"""Numeric helpers: rounding, guarded ratios and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero.

    The value is scaled, rounded to a whole number and scaled back, which is
    what SQL engines' ``round`` on doubles computes.  The whole-number step
    is ``floor(|y| + 0.5)``, corrected by one when the addition itself rounded
    up (``|y|`` just below a half), so it is exact and stays in plain double
    arithmetic inside generated code instead of going through a decimal per
    value.  NaN and infinities pass through.
    """
    scale = F.lit(float(10 ** places))
    scaled = col * scale
    size = F.abs(scaled)
    whole = F.floor(size + F.lit(0.5)).cast("double")
    whole = F.when(whole - size > F.lit(0.5), whole - F.lit(1.0)).otherwise(whole)
    special = F.isnan(scaled) | (size == F.lit(float("inf")))
    return F.when(special, scaled).otherwise(F.signum(scaled) * whole) / scale


def safe_percent(part: Column, whole: Column) -> Column:
    """part / whole * 100, NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part, whole) * F.lit(100.0)


def guarded_rate(numerator: Column, divisor: Column, factor: float = 1.0) -> Column:
    """numerator / divisor * factor when divisor > 0, else 0.0."""
    return F.when(divisor > 0, numerator / divisor * F.lit(factor)).otherwise(F.lit(0.0))


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, truncated (59 seconds give 0)."""
    return F.timestamp_diff("MINUTE", start, end)


def day_span(first: Column, last: Column) -> Column:
    """Days from the first to the last date; 0 for a single day."""
    return F.datediff(last, first).cast("long")
