"""Hashed character n-grams of many texts at once, and samples of labelled rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEP = np.uint32(0x01000193)
_MIX = np.uint32(0x9E3779B1)
#: Slices of a class that are sampled on their own first.
_SLICES = 64


def hashed_ngrams(texts: Sequence[str], lengths: Sequence[int], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yields, for each n-gram length, arrays (text number, bucket) with one entry per n-gram.

    Texts are lower-cased.  N-grams may run over the end of a text into its
    end mark, never into the next text.  Entries that start at an end mark
    carry the text number len(texts).
    """
    lowered = [text.lower() for text in texts]
    pad = max(lengths) - 1 or 1
    codes = np.frombuffer(("\0" * pad).join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.full(len(codes), len(texts), np.int32)
    start = 0
    for number, text in enumerate(lowered):
        owner[start:start + len(text)] = number
        start += len(text) + pad
    state = codes * _MIX
    first = state
    for length in range(1, max(lengths) + 1):
        if length > 1:
            state = (state[:-1] ^ (state[:-1] >> np.uint32(15))) * _STEP + first[length - 1:]
        if length in lengths:
            yield owner[:len(state)], ((state ^ np.uint32(length)) * _MIX) >> np.uint32(32 - bits)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: the CRC-32 of its id as text is a multiple of 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most per_class different ids of each label, those with the smallest hashes.

    `rows` has the columns doc_id and `label`.  Each of many slices of a label
    passes on no more than per_class ids, so no task sorts a whole class.
    """
    known = rows.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", label).distinct()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    slices = Window.partitionBy(label, F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(_SLICES))).orderBy(*order)
    few = known.withColumn("place", F.row_number().over(slices)).where(F.col("place") <= per_class)
    return (few.withColumn("place", F.row_number().over(Window.partitionBy(label).orderBy(*order)))
            .where(F.col("place") <= per_class).drop("place"))
