"""Mixing of sources to target weights.

Each source gets a share of the mix by its weight, but no more than its text
gives in a number of repetitions.  What such sources leave is shared among the
others by weight, until none is above its limit.  A source's documents are
then repeated whole as often as the target allows, and a seeded part of them
once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a source, by a seeded hash of the document; one of them is taken with a fraction of each text.
_PARTS = 4096
_SPACES = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]+"


def weighted_sources(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Gives sources the weights of `cycle` in turn, in the order of their names, NULL last.

    Rows are numbered within the parts of a range partitioning; only the sizes
    of these parts are added up in one place.
    """
    ordered = sizes.orderBy(F.asc_nulls_last("source")).withColumn("__id", F.monotonically_increasing_id()).checkpoint()
    part, place = F.shiftright("__id", 33), F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ordered.groupBy(part.alias("__part")).count()
              .select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")))
    number = F.pmod(F.col("__start") + place, F.lit(len(cycle))).cast("int")
    weight = F.element_at(F.array(*[F.lit(float(value)) for value in cycle]), number + 1)
    return (ordered.withColumn("__part", part).join(F.broadcast(starts), "__part")
            .select(*sizes.columns, weight.alias("weight")))


def fill(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Adds `target` to sources (source_size, weight): shares of `total` by weight, at most `most` times source_size.

    The level is what a weight of 1 gets.  Each round counts sources at their
    limit and shares the rest anew, so it only rises; one number goes through
    the driver.
    """
    limit = F.col("source_size") * most
    level, closed = 0.0, -1
    while True:
        full = limit <= F.col("weight") * level
        state = sources.agg(F.count_if(full).alias("closed"), F.sum(F.when(full, limit)).alias("used"),
                            F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if state.closed == closed or not state.open:
            break
        level, closed = (total - (state.used or 0.0)) / state.open, state.closed
    return sources.withColumn("target", F.least(limit, F.col("weight") * level) if state.open else limit)


def mix(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0,
        keep: Sequence[str] | None = None) -> DataFrame:
    """How often each document stands in a mix of `share` times all words.

    `docs` has doc_id, text and source; its columns named in `keep` (all by default) come back in `row`.
    Sources take their weights from `cycle` in turn, by name.  Further columns:
    `size`, the words of the text; `source_size` and `target`, the words of its
    source and those that the mix takes of it; `copies`, whole repetitions of
    the text; `part`, words from its start that are taken once more.  The same
    rows and seed give the same mix, however they are dealt.  NULL texts have
    no words; documents without a source are a source of their own.
    """
    key = [F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name"),
           F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_PARTS)).cast("int").alias("place")]
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    row = F.struct(*[F.col(f"`{name}`") for name in (docs.columns if keep is None else keep)])
    sized = docs.select(row.alias("row"), *key, size.alias("size"))
    parts = sized.groupBy("unnamed", "name", "place").agg(F.sum("size").alias("words")).checkpoint()
    sizes = parts.groupBy("unnamed", "name").agg(F.sum("words").alias("source_size"))
    sizes = sizes.select(F.when(~F.col("unnamed"), F.col("name")).alias("source"), "unnamed", "name", "source_size")
    sources = weighted_sources(sizes, cycle).checkpoint()
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = fill(sources, share * total, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.select("unnamed", "name", "source_size", "target", whole.cast("int").alias("copies"))
    # The parts of a source come in order until its target is reached; the last one is taken with a fraction.
    before = F.sum("words").over(Window.partitionBy("unnamed", "name").orderBy("place")) - F.col("words")
    left = F.col("target") - F.col("copies") * F.col("source_size") - before
    taken = F.when(left >= F.col("words"), 1.0).when(left > 0, left / F.col("words")).otherwise(0.0)
    parts = parts.join(targets, ["unnamed", "name"]).select("unnamed", "name", "place", "source_size", "target", "copies", taken.alias("again"))
    mixed = sized.join(parts, ["unnamed", "name", "place"])
    return mixed.select("row", "size", "source_size", "target", (F.col("copies") + (F.col("again") == 1).cast("int")).alias("copies"),
                        F.when(F.col("again") < 1, F.floor(F.col("size") * F.col("again"))).otherwise(0).cast("long").alias("part"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, one row for each repetition: the input's `row`, and in `text` its text or the part taken."""
    text = F.col("row.text")
    # The rest behind the first words; a text that starts with white space has an empty piece before them.
    pieces = F.split(text, _SPACES, F.col("part").cast("int") + 1 + text.rlike("^" + _SPACES).cast("int"))
    start = F.substring(text, F.lit(1), F.length(text) - F.when(F.size(pieces) > F.col("part"), F.length(F.element_at(pieces, -1))).otherwise(0))
    repeats = F.col("copies") + (F.col("part") > 0).cast("int")
    rows = mixed.where(repeats > 0).withColumn("turn", F.explode(F.sequence(F.lit(1), repeats)))
    return rows.select("row", F.when(F.col("turn") <= F.col("copies"), text).otherwise(start).alias("text"))
