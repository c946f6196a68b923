"""Language identification with a string kernel.

Two texts are as similar as their sets of character 1-, 2- and 3-grams: the
number of shared n-grams over the geometric mean of both counts (a blended
spectrum kernel on presence).  Ridge regression on a Nystroem map to a few
landmark texts learns one score per language against the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.llm.batches import map_texts
from frota.llm.ngrams import hashed_ngrams, held_out, sample_per_class

UNDETERMINED = "und"
_LENGTHS = (1, 2, 3)
_BITS = 14
_LETTER = regex.compile(r"\p{L}")


def presence(texts: Sequence[str]) -> np.ndarray:
    """One row per text with a 1 for each hashed n-gram that occurs in it."""
    size = 1 << _BITS
    found = np.zeros((len(texts) + 1) * size, np.uint8)
    for owner, bucket in hashed_ngrams(texts, _LENGTHS, _BITS):
        found[owner.astype(np.int64) * size + bucket] = 1
    return found.reshape(-1, size)[:-1]


def _unit_rows(found: np.ndarray) -> np.ndarray:
    rows = found.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, for each, a weight per n-gram and an offset.

    The kernel is a scalar product of unit rows, so landmarks, Nystroem map
    and regression fold into one weight matrix, and a batch of texts is
    scored by one matrix product.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    offset: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[list[str], list[float]]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        scores = _unit_rows(presence(texts)) @ self.weights + self.offset
        best = scores.argmax(axis=1)
        top = np.clip(scores[np.arange(len(texts)), best], 0, 1)
        known = [_LETTER.search(text) is not None for text in texts]
        return ([self.languages[i] if k else UNDETERMINED for i, k in zip(best, known)],
                [float(s) if k else 0.0 for s, k in zip(top, known)])


def fit_model(found: np.ndarray, labels: Sequence[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on texts given by presence()."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((1 << _BITS, 0), np.float32), np.zeros(0, np.float32))
    targets = (np.asarray(labels)[:, None] == np.asarray(languages)[None, :]).astype(np.float64)
    count = len(found)
    marks = _unit_rows(found[np.unique(np.linspace(0, count - 1, min(landmarks, count)).astype(int))]).astype(np.float64)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    used = values > 1e-9 * max(values.max(), 1e-9)
    to_map = marks.T @ (vectors[:, used] / np.sqrt(values[used]))
    mapped = np.concatenate([_unit_rows(found[start:start + landmarks]) @ to_map for start in range(0, count, landmarks)])
    centre, mean = mapped.mean(axis=0), targets.mean(axis=0)
    gram = (mapped - centre).T @ (mapped - centre) + ridge * count * np.eye(mapped.shape[1])
    solved = np.linalg.solve(gram, (mapped - centre).T @ (targets - mean))
    return LanguageModel(languages, (to_map @ solved).astype(np.float32), (mean - centre @ solved).astype(np.float32))


def train(docs: DataFrame, per_language: int = 500, landmarks: int = 256) -> LanguageModel:
    """Learns from at most per_language whole texts of each `lang` that are not held out.

    `docs` has doc_id, text and lang.  Only n-gram sets of fixed size (2 kB a
    text) come to the driver.  Without labelled texts the model knows no
    language and answers `und`.
    """
    chosen = sample_per_class(docs.where(~held_out(F.col("doc_id"))), "lang", per_language)
    texts = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"])
    packed = map_texts(texts, lambda batch: [[row.tobytes() for row in np.packbits(presence(batch), axis=1)]],
                       "found binary", keep=["doc_id", "lang"], max_rows=64)
    rows = packed.select("row.doc_id", "row.lang", "found").collect()
    rows.sort(key=lambda row: (row.lang, row.doc_id, bytes(row.found)))
    found = np.unpackbits(np.frombuffer(b"".join(bytes(row.found) for row in rows), np.uint8)).reshape(len(rows), 1 << _BITS)
    return fit_model(found, [row.lang for row in rows], landmarks)


def identify(docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None) -> DataFrame:
    """Adds lang_pred and score (0 to 1) to each document, given back in the struct `row`.

    NULL texts and texts without a letter get `und` and score 0.  Ties go to
    the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: shared.value.predict(texts), "lang_pred string, score double",
                     keep=keep, max_rows=64)
