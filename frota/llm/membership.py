"""A filter of fixed size that tells which rows may be in a set of ids, so that only these are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 256 bitmaps of 4 kB, whatever the number of ids.  A full filter only saves no work.
_BITS = 1 << 23


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_BITS))


def split_by_membership(rows: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose key may be in the only column of `ids`, rows whose key is not); NULL keys are not."""
    place = _place(F.col(ids.columns[0]))
    maps = (ids.select(F.bitmap_bucket_number(place).alias("__map"), F.bitmap_bit_position(place).alias("__bit"))
            .groupBy("__map").agg(F.bitmap_construct_agg("__bit").alias("__bits")))
    joined = (rows.withColumn("__place", F.when(F.col(key).isNotNull(), _place(F.col(key))))
              .join(F.broadcast(maps), F.bitmap_bucket_number("__place") == F.col("__map"), "left"))
    bit = F.bitmap_bit_position("__place")
    byte = F.conv(F.hex(F.substring("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return (joined.where(found).select(*[F.col(f"`{name}`") for name in rows.columns]),
            joined.where(~found).select(*[F.col(f"`{name}`") for name in rows.columns]))
