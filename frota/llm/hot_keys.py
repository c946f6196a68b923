"""A join of many rows with the one row of their group that also holds where a few groups have most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this part of all rows is dealt over several tasks, so fewer groups than this are.
_PARTS = 1000


def join_group(rows: DataFrame, groups: DataFrame, key: str, copies: str, spread: str) -> DataFrame:
    """Adds to each row the columns of the group with its `key`.

    `groups` has one row per key, with the number of its rows in `copies`.
    The rows of a large group are dealt by a hash of their column `spread`,
    and the group's row is repeated for each of these parts.
    """
    limit = (groups.agg(F.sum(copies)).first()[0] or 0) // _PARTS + 1
    parts = F.ceil(F.col(copies) / limit).cast("int")
    large = groups.where(F.col(copies) > limit).select(key, parts.alias("__parts"))
    dealt = (rows.join(F.broadcast(large), key, "left")
             .withColumn("__part", F.pmod(F.xxhash64(spread), F.coalesce("__parts", F.lit(1))).cast("int")).drop("__parts"))
    repeated = groups.withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.join(repeated, [key, "__part"]).drop("__part")
