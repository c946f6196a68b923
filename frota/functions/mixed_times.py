"""Capture-time text written in several formats, read into UTC timestamps.

Formats, tried in order (all fields zero-padded, no surrounding spaces):

* ``iso``          ``yyyy-MM-dd`` + ``T`` or one space + ``HH:mm:ss``, an optional
                   fraction of 1-6 digits, an optional ``Z`` or ``+HH:MM``/``-HH:MM``
                   offset (no offset means UTC)
* ``compacto``     ``yyyyMMdd_HHmmss``
* ``dia_mes_ano``  ``dd/MM/yyyy HH:mm:ss``

A shape test by regular expression picks the fields and ``try_make_timestamp``
rejects dates that do not exist (30 February, year 0) and out-of-range times
or offsets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
COMPACT_PATTERN = r"^(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})\z"
DAY_FIRST_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"

FORMAT_NAMES = ("iso", "compacto", "dia_mes_ano")


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _build(text: Column, pattern: str, order: tuple[int, int, int, int, int, int],
           fraction: int | None = None, offset: int | None = None) -> Column:
    y, mo, d, h, mi, s = (_group(text, pattern, i).cast("int") for i in order)
    seconds = _group(text, pattern, order[5]).cast("decimal(8,6)")
    if fraction is not None:
        frac = _group(text, pattern, fraction)
        seconds = F.concat(_group(text, pattern, order[5]), frac).cast("decimal(8,6)")
    zone = F.lit("UTC")
    if offset is not None:
        off = _group(text, pattern, offset)
        zone = F.when(off.isin("", "Z"), F.lit("UTC")).otherwise(off)
    ts = F.try_make_timestamp(y, mo, d, h, mi, seconds, zone)
    ok = text.rlike(pattern) & (s < 60) & (y >= 1)
    return F.when(ok, ts)


def iso_time(text: Column) -> Column:
    return _build(text, ISO_PATTERN, (1, 2, 3, 4, 5, 6), fraction=7, offset=8)


def compact_time(text: Column) -> Column:
    return _build(text, COMPACT_PATTERN, (1, 2, 3, 4, 5, 6))


def day_first_time(text: Column) -> Column:
    return _build(text, DAY_FIRST_PATTERN, (3, 2, 1, 4, 5, 6))


def parse_mixed(text: Column) -> Column:
    """The instant the text names, by the first format that reads it; NULL if none."""
    return F.coalesce(iso_time(text), compact_time(text), day_first_time(text))


def mixed_format(text: Column) -> Column:
    """Name of the first format that reads the text; NULL if none."""
    return (F.when(iso_time(text).isNotNull(), F.lit(FORMAT_NAMES[0]))
            .when(compact_time(text).isNotNull(), F.lit(FORMAT_NAMES[1]))
            .when(day_first_time(text).isNotNull(), F.lit(FORMAT_NAMES[2])))
