"""Token counts of whole texts under a SentencePiece model.

Huge texts are encoded in overlapping chunks.  Two neighbouring chunks are
spliced where a white space follows another character inside their overlap:
no piece of the vocabulary runs over such a place, so both encodings, and that
of the whole text, have a token boundary there, and what stands on one side
has no effect on the other.  An overlap without such a place is widened, up to
the whole text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.llm.batches import map_texts

#: Texts above so many characters are encoded in chunks of this size.
CHUNK = 32_768
OVERLAP = 256
_SPACE = "▁"


class TokenCounter:
    """Counts tokens as the model's own encoder gives them, without begin or end tokens."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        runs_over = any(_SPACE in name.lstrip(_SPACE) for name in names)
        keeps_text = self.pieces.normalize("a  b \n c").replace(_SPACE, " ").lstrip() == "a  b \n c"
        self.can_splice = keeps_text and not runs_over

    def counts(self, texts: Sequence[str]) -> list[int]:
        short = [i for i, text in enumerate(texts) if len(text) <= self.chunk or not self.can_splice]
        out = [0] * len(texts)
        for i, ids in zip(short, self.pieces.encode([texts[i] for i in short], num_threads=1)):
            out[i] = len(ids)
        for i in set(range(len(texts))).difference(short):
            out[i] = self.count_spliced(texts[i])
        return out

    def _boundaries(self, text: str) -> tuple[dict[int, int], int]:
        """Token boundaries of a chunk, as {bytes before it: tokens before it}, and the number of tokens."""
        pieces = self.pieces.encode(text, return_type="proto").pieces
        return {piece.begin: number for number, piece in reversed(list(enumerate(pieces)))}, len(pieces)

    def count_spliced(self, text: str) -> int:
        """The count of one text, from chunks that overlap."""
        total = start = joined = 0  # the chunk starts at `start`; what stands before `joined` is counted
        while True:
            end, overlap = start + self.chunk, self.overlap
            while True:
                part = text[start:end]
                before, tokens = self._boundaries(part)
                skipped = before[len(text[start:joined].encode())] if joined else 0
                if end >= len(text):
                    return total + tokens - skipped
                splice = self._stable(text, max(joined + 1, end - overlap), end - 1)
                if splice:
                    break
                end, overlap = end + overlap, overlap * 2
            total += before[len(text[start:splice].encode())] - skipped
            start, joined = max(0, splice - self.overlap // 2), splice

    @staticmethod
    def _stable(text: str, low: int, high: int) -> int:
        """The last place in low..high where white space follows another character, or 0."""
        at = text.rfind(" ", low, high)
        while at > 0 and text[at - 1] in (" ", _SPACE):
            at = text.rfind(" ", low, at)
        return max(at, 0)


_counters: dict[str, TokenCounter] = {}


def _counter(model: bytes) -> TokenCounter:
    """The counter of a model, built once in each Python worker."""
    name = hashlib.sha256(model).hexdigest()
    if name not in _counters:
        _counters[name] = TokenCounter(model)
    return _counters[name]


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file, read by Spark, so it may lie in any store."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, keep: Sequence[str] | None = None) -> DataFrame:
    """Adds n_bytes (UTF-8), n_tokens and over_limit (n_tokens above `limit`); NULL counts as the empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[str]) -> list:
        return [[len(text.encode()) for text in texts], _counter(shared.value).counts(texts)]

    return (map_texts(docs, run, "n_bytes long, n_tokens long", keep=keep, max_rows=256)
            .withColumn("over_limit", F.col("n_tokens") > limit))
