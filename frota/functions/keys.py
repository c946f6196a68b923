"""Row keys: hashed identifiers for pings, trips, lines, vehicles and hours.

Two kinds exist.  ``surrogate_key`` is injective over its inputs: every part is
rendered in a self-delimiting way (strings are length-prefixed, NULL has its own
token), so two keys are equal exactly when all inputs are equal, NULL equal to
NULL.  ``plain_key`` is the compact tables' key: the MD5 of the inputs glued
together with no separator, NULL when any input is NULL, so different inputs
can share a key (``A1``+``22`` equals ``A12``+``2``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "~"
SEPARATOR = "|"


def key_part(col: Column, kind: str) -> Column:
    """Render one key input as text that can be split back unambiguously.

    Strings are length-prefixed; timestamps are epoch microseconds; doubles
    are whole millionths (``floor(x * 1e6 + 0.5)``), which tells apart any two
    values rounded to 6 places or fewer.  All of it is integer or plain
    double arithmetic, cheap inside generated code.
    """
    if kind == "string":
        text = F.concat(F.length(col).cast("string"), F.lit(":"), col)
    elif kind == "timestamp":
        text = F.unix_micros(col).cast("string")
    elif kind == "double":
        text = F.floor(col * F.lit(1e6) + F.lit(0.5)).cast("string")
    elif kind in ("date", "long"):
        text = col.cast("string")
    else:
        raise ValueError(f"unknown key part kind: {kind}")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def surrogate_key(*parts: tuple[Column | str, str]) -> Column:
    """32-hex MD5 over typed parts; equal exactly when every part is equal."""
    rendered = [key_part(F.col(c) if isinstance(c, str) else c, kind) for c, kind in parts]
    return F.md5(F.concat_ws(SEPARATOR, *rendered))


def plain_key(*cols: Column | str) -> Column:
    """32-hex MD5 of the plain concatenation; NULL if any input is NULL."""
    return F.md5(F.concat(*[F.col(c) if isinstance(c, str) else c for c in cols]))
