"""Ranked lexical search: the best documents of a corpus for each of many queries.

A first pass turns each document into the query terms that it holds.  A second
one ranks documents where they lie: each task builds posting lists of a run of
documents, adds the short lists of a query up into one list of summed scores,
and then goes document by document over this list and the long ones.  Lists
whose highest scores cannot lift a document into the best ones are only looked
up for documents that others brought up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frota.llm.batches import map_texts

#: ASCII letters in lower case, digits and all bytes of other characters make up terms; the rest becomes blanks.
_BYTES = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)).lower()

#: A task searches this many postings at once.
_POSTINGS = 1 << 20
#: Documents that one step goes through; the least score to beat is renewed in between.
_STEP = 4096
#: Lists that hold at most this part of the documents are short.
_SHORT = 1 / 32

#: Parts of the scores: how far a document's length counts, and how fast further occurrences lose value.
_LENGTH_PERCENT = 25
_SATURATION = 12


def terms(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_BYTES).split()


class Best:
    """The k best documents so far, equal scores by ascending id."""

    def __init__(self, k: int):
        self.k = k
        self.scores = self.ids = np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document with a lower score is not among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


class Postings:
    """Posting lists of a run of documents, with the score that each posting adds."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, numbers: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        order = np.argsort(numbers, kind="stable")
        self.ids = ids
        self.docs = np.repeat(np.arange(len(ids)), sizes)[order]
        numbers, counts = numbers[order], counts[order].astype(np.int64)
        self.scores = weights[numbers] * (10 ** 9 * counts // (1000 * counts + _SATURATION * norms[self.docs]))
        self.starts = np.searchsorted(numbers, np.arange(len(weights) + 1))
        filled = np.flatnonzero(np.diff(self.starts))
        self.bounds = np.zeros(len(weights), np.int64)
        if len(filled):
            self.bounds[filled] = np.maximum.reduceat(self.scores, self.starts[filled])

    def search(self, query: Sequence[tuple[int, int]], best: Best) -> None:
        """Adds the best documents for a query of (term number, occurrences)."""
        count = len(self.ids)
        summed = np.zeros(count, np.int64)
        lists = []  # bound, documents, scores
        for number, times in query:
            own = slice(self.starts[number], self.starts[number + 1])
            if own.stop - own.start > count * _SHORT:
                lists.append((int(self.bounds[number]) * times, self.docs[own], self.scores[own] * times))
            elif own.stop > own.start:
                summed[self.docs[own]] += self.scores[own] * times
        found = np.flatnonzero(summed)
        if len(found):
            lists.append((int(summed[found].max()), found, summed[found]))
        lists.sort(key=lambda entry: entry[0])
        reach = np.cumsum([bound for bound, _, _ in lists])  # what a list and all lower ones can add
        for start in range(0, count, _STEP):
            if not lists or reach[-1] < best.least:
                return
            end = min(start + _STEP, count)
            optional = int(np.searchsorted(reach, best.least))
            scores = np.zeros(end - start, np.int64)
            for _, docs, values in lists[optional:]:
                low, high = np.searchsorted(docs, (start, end))
                scores[docs[low:high] - start] += values[low:high]
            docs = np.flatnonzero(scores)
            scores, docs = scores[docs], docs + start
            for place in range(optional - 1, -1, -1):
                able = scores + reach[place] >= best.least
                scores, docs = scores[able], docs[able]
                _, others, values = lists[place]
                at = np.minimum(np.searchsorted(others, docs), len(others) - 1)
                scores = scores + np.where(others[at] == docs, values[at], 0)
            able = scores >= best.least
            if able.any():
                best.add(scores[able], self.ids[docs[able]])


def _queries(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, Counter]]]:
    """(item_id, terms) of the items, block by block, so that each block fits in memory."""
    whole = (items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).groupBy("item_id")
             .agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")))
    blocks = (whole.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for block in range(blocks):
        rows = whole.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        yield [(row.item_id, Counter(terms(row.text))) for row in sorted(rows)]


def index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Number of terms of each document, and which of the numbered terms it holds how often; documents without terms are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(texts: list[str]) -> list:
        lengths, held, counts = [], [], []
        for text in texts:
            words = terms(text)
            found = Counter(map(shared.value.get, words))
            found.pop(None, None)
            lengths.append(len(words))
            held.append(np.fromiter(found.keys(), np.int32, len(found)))
            counts.append(np.fromiter(found.values(), np.int32, len(found)))
        return [lengths, held, counts]

    found = map_texts(docs, run, "length long, numbers array<int>, counts array<int>", keep=["doc_id"])
    return found.where(F.col("length") > 0).select("row.doc_id", "length", "numbers", "counts")


def _flat(batches: Sequence[pa.RecordBatch], name: str) -> np.ndarray:
    return np.concatenate([batch.column(name).flatten().to_numpy() for batch in batches])


def rank(docs: DataFrame, items: DataFrame, k: int = 20, block_chars: int = 4_000_000) -> DataFrame:
    """The k documents with the highest scores above 0 for each item: item_id, rank (from 1), doc_id and score.

    `docs` has doc_id and text, `items` has item_id and text.  A term is worth
    more the fewer documents hold it, the more often it stands in the document
    and the shorter this is; each occurrence in the item counts.  Equal scores
    are ordered by doc_id.  All scores are whole numbers, so they do not depend
    on how the documents are dealt.  NULL texts have no terms; items without
    terms have no rows.  Documents without doc_id count in the statistics and
    are not returned; repeated rows are ranked one by one.  Different texts of
    one item_id count as one text.  Items are searched in blocks of about
    `block_chars` characters, each in passes of its own.
    """
    found = None
    for queries in _queries(items, block_chars):
        part = _rank_block(docs, queries, k)
        found = part if found is None else found.unionByName(part)
    return found


def _rank_block(docs: DataFrame, queries: list[tuple[int, Counter]], k: int) -> DataFrame:
    numbers = {term: number for number, term in enumerate(sorted(set().union(*[words for _, words in queries])))}
    held = index(docs, numbers).checkpoint()
    totals = held.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    weights = np.zeros(len(numbers), np.int64)
    for row in held.select(F.explode("numbers").alias("number")).groupBy("number").count().collect():
        weights[row.number] = math.floor(1000 * math.log((2 * totals.docs + 2) / (2 * row["count"] + 1)))
    asked = [(item, [(numbers[term], times) for term, times in words.items()]) for item, words in queries]
    shared = docs.sparkSession.sparkContext.broadcast((asked, weights))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shared.value
        best = [Best(k) for _ in asked]
        waiting: list[pa.RecordBatch] = []
        size = 0

        def search() -> None:
            ids, lengths = (np.concatenate([batch.column(name).to_numpy() for batch in waiting]) for name in ("doc_id", "length"))
            sizes = np.concatenate([batch.column("numbers").value_lengths().to_numpy() for batch in waiting])
            norms = 100 - _LENGTH_PERCENT + _LENGTH_PERCENT * lengths * totals.docs // totals.terms
            postings = Postings(ids, norms, sizes, _flat(waiting, "numbers"), _flat(waiting, "counts"), weights)
            for (_, query), own in zip(asked, best):
                postings.search(query, own)

        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("numbers").flatten())
            if size >= _POSTINGS:
                search()
                waiting, size = [], 0
        if size:
            search()
        for (item, _), own in zip(asked, best):
            if len(own.ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own.ids), item)), pa.array(own.ids), pa.array(own.scores)],
                                                 ["item_id", "doc_id", "score"])

    near = held.where(F.col("doc_id").isNotNull()).mapInArrow(run, "item_id long, doc_id long, score long")
    order = [F.desc("score"), F.col("doc_id")]
    # First within parts of an item's documents: each task hands on k of them, and there may be very many tasks.
    part = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    near = near.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


#: The same ranking in SQL, for tables documents and benchmark, with 20 documents for each item.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
norms AS (SELECT doc_id, 75 + (25 * n * docs) // terms AS m FROM lengths, totals),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, totals GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (doc_id) GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
