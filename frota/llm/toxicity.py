"""Toxicity scores from character n-grams.

Logistic regression on the presence of character 4- to 6-grams, each scaled by
its naive Bayes log-count ratio: how much more often it stands in toxic than
in clean texts.  Learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.llm.batches import map_texts, text_slices
from frota.llm.logistic import fit_logistic, sigmoid
from frota.llm.ngrams import hashed_ngrams, held_out, sample_per_class

_LENGTHS = (4, 5, 6)
_BITS = 20


def text_ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and n-gram numbers; n-grams of each length have a range of their own."""
    for order, (owner, bucket) in enumerate(hashed_ngrams(texts, _LENGTHS, _BITS)):
        yield owner, bucket.astype(np.int64) + (order << _BITS)


def presence(texts: Sequence[str], place: np.ndarray, width: int) -> np.ndarray:
    """One row per text with a 1 for each chosen n-gram in it; `place` gives an n-gram's column or -1."""
    found = np.zeros((len(texts) + 1, width), np.uint8)
    for owner, gram in text_ngrams(texts):
        column = place[gram]
        chosen = np.flatnonzero(column >= 0)
        found[owner[chosen], column[chosen]] = 1
    return found[:-1]


@dataclass(frozen=True)
class ToxicityModel:
    """Numbers of the chosen n-grams, their weights (ratio times coefficient) and the offset."""

    grams: np.ndarray
    weights: np.ndarray
    offset: float

    def places(self) -> np.ndarray:
        place = np.full(len(_LENGTHS) << _BITS, -1, np.int32)
        place[self.grams] = np.arange(len(self.grams))
        return place

    def score(self, texts: Sequence[str], place: np.ndarray) -> np.ndarray:
        """Scores that do not depend on the other texts of the batch: each row is added up alone, in one order."""
        found = presence(texts, place, len(self.grams))
        return sigmoid(np.where(found, self.weights, 0.0).sum(axis=1, dtype=np.float64) + self.offset)


def _class_counts(sample: DataFrame) -> DataFrame:
    """For each n-gram, in how many clean and in how many toxic texts it stands."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(_LENGTHS) << _BITS), np.int32)
        for batch in batches:
            for part in text_slices(batch, max_rows=64):
                toxic = part.column("toxic").to_numpy()
                for owner, gram in text_ngrams([text or "" for text in part.column("text").to_pylist()]):
                    both = np.unique(owner.astype(np.int64) * counts.shape[1] + gram)
                    row, column = np.divmod(both, counts.shape[1])
                    real = row < len(toxic)
                    np.add.at(counts, (toxic[row[real]], column[real]), 1)
        grams = np.flatnonzero(counts.sum(axis=0) > 0)
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts[0, grams]), pa.array(counts[1, grams])],
                                         ["gram", "clean", "toxic"])

    return (sample.select("toxic", "text").mapInArrow(run, "gram long, clean int, toxic int")
            .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 4000, features: int = 4096) -> ToxicityModel | None:
    """Learns from at most per_class labelled whole texts of each class that are not held out.

    `docs` has doc_id and text, `labels` has doc_id and toxic (0 or 1).  A
    document labelled both ways counts as toxic.  The `features` n-grams whose
    presence tells most about the class are kept.  None without both classes.
    """
    spark = docs.sparkSession
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    chosen = sample_per_class(known, "toxic", per_class)
    parts = min(spark.sparkContext.defaultParallelism * 2, 32)
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .repartition(parts, F.xxhash64("doc_id", "text")).checkpoint())
    totals = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return None

    def entropy(part, whole):
        share = (part + 0.5) / (whole + 1.0)
        return -(share * F.log(share) + (1 - share) * F.log(1 - share))

    clean, toxic, both = F.lit(totals[0]), F.lit(totals[1]), sum(totals.values())
    seen = F.col("clean") + F.col("toxic")
    told = entropy(toxic, F.lit(both)) - (seen * entropy(F.col("toxic"), seen)
                                          + (both - seen) * entropy(toxic - F.col("toxic"), both - seen)) / both
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    best = (_class_counts(sample).where(seen > 1).select("gram", told.alias("told"), ratio.alias("ratio"))
            .orderBy(F.desc("told"), "gram").limit(features).collect())
    grams = np.array([row.gram for row in best], np.int64)
    ratios = np.array([row.ratio for row in best], np.float32)
    model = ToxicityModel(grams, ratios, 0.0)

    def packed(texts: list[str]) -> list:
        return [[row.tobytes() for row in np.packbits(presence(texts, model.places(), len(grams)), axis=1)]]

    rows = (map_texts(sample, packed, "found binary", keep=["doc_id", "toxic"], max_rows=256)
            .select("row.doc_id", "row.toxic", "found").collect())
    rows.sort(key=lambda row: (row.doc_id, bytes(row.found)))
    found = np.unpackbits(np.frombuffer(b"".join(bytes(row.found) for row in rows), np.uint8)).reshape(len(rows), -1)
    scaled = found[:, :len(grams)] * ratios
    weights, offset = fit_logistic(scaled, np.array([row.toxic for row in rows], np.float32), penalty=1e-4)
    return ToxicityModel(grams, weights * ratios, offset)


def score(docs: DataFrame, model: ToxicityModel | None, keep: Sequence[str] | None = None) -> DataFrame:
    """Adds `score`, from 0 to 1 and higher for toxic texts, and `predicted`, 1 from a score of 0.5.

    NULL counts as the empty text.  Without a model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, model and model.places()))

    def run(texts: list[str]) -> list:
        own, place = shared.value
        return [[0.0] * len(texts) if own is None else own.score(texts, place).astype(float)]

    return (map_texts(docs, run, "score double", keep=keep, max_rows=64)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
