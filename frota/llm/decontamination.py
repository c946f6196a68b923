"""Finds benchmark items, whole or slightly edited, inside documents.

An item with at most e edits in a document, cut into e + 1 pieces, has at
least one piece there without an edit.  One automaton finds all pieces of all
items in a text; around each hit the edit distance of the whole item decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.llm.batches import map_texts


def normalise(text: str) -> str:
    """Lower case, with single blanks for white space."""
    return " ".join(text.lower().split())


def nearest(pattern: dict[str, int], length: int, text: str) -> int:
    """The least edit distance between a pattern and any part of the text, by Myers' bit-parallel columns.

    `pattern` has, for each character, a bit for each place where it stands.
    """
    full = (1 << length) - 1
    last = 1 << (length - 1)
    up, down, score = full, 0, length
    best = score
    for sign in text:
        equal = pattern.get(sign, 0)
        across = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        rises = down | (full & ~(diagonal | up))
        falls = up & diagonal
        if rises & last:
            score += 1
        elif falls & last:
            score -= 1
            if score < best:
                best = score
        rises = (rises << 1) & full
        falls = (falls << 1) & full
        up = falls | (full & ~(across | rises))
        down = rises & across
    return best


def splits_word(text: str, place: int) -> bool:
    """Whether a word goes on over this place."""
    return 0 < place < len(text) and text[place - 1].isalnum() and text[place].isalnum()


class ItemFinder:
    """Finds items (id, text) with at most `edits` edits per character of the item.

    Items under min_chars characters are found without edits only, and not inside longer words.
    """

    def __init__(self, items: Sequence[tuple[int, str]], edits: float, min_chars: int = 0):
        self.items = [(number, plain) for number, text in items if (plain := normalise(text))]
        self.min_chars = min_chars
        self.budgets = [int(len(text) * edits) if len(text) >= min_chars else 0 for _, text in self.items]

    def __getstate__(self) -> dict:
        return {"items": self.items, "min_chars": self.min_chars, "budgets": self.budgets}

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        places: dict[str, list[tuple[int, int]]] = {}
        for index, ((_, text), budget) in enumerate(zip(self.items, self.budgets)):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((index, end))
        automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            automaton.add_word(piece, found)
        automaton.make_automaton()
        return automaton

    @cached_property
    def patterns(self) -> list[dict[str, int]]:
        patterns = []
        for _, text in self.items:
            bits: dict[str, int] = {}
            for place, sign in enumerate(text):
                bits[sign] = bits.get(sign, 0) | 1 << place
            patterns.append(bits)
        return patterns

    def find(self, text: str) -> dict[int, int]:
        """The ids of the items in a text, each with its least number of edits."""
        if not self.items:
            return {}
        text = normalise(text)
        found: dict[int, int] = {}
        tried: dict[int, int] = {}
        for hit, places in self.pieces.iter(text):
            for index, end in places:
                number, item = self.items[index]
                start = hit + 1 - end  # where the item starts if nothing is added or left out before this piece
                if found.get(number) == 0 or tried.get(index) == start:
                    continue
                tried[index] = start
                if len(item) < self.min_chars and (splits_word(text, start) or splits_word(text, start + len(item))):
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[number] = 0
                    continue
                budget = self.budgets[index]
                if budget:
                    part = text[max(0, start - budget):start + len(item) + budget]
                    edits = nearest(self.patterns[index], len(item), part)
                    if edits <= budget:
                        found[number] = min(edits, found.get(number, edits))
        return found


def _finders(benchmark: DataFrame, edits: float, min_chars: int, block_chars: int):
    """One finder for each block of the benchmark, so a block of any benchmark fits in memory; all texts of an item are in one."""
    items = (benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
             .select("item_id", "text").distinct())
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        yield ItemFinder([(row.item_id, row.text) for row in own.orderBy("item_id", "text").collect()], edits, min_chars)


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    edits: float = 0.05,
    min_chars: int = 20,
    block_chars: int = 4_000_000,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Each benchmark item that stands in a document: the document's columns in `row`, item_id and edits.

    Case and white space make no difference.  Up to `edits` edits per
    character of an item are allowed.  Items under min_chars characters say
    little, so they count only without edits and between word boundaries.
    NULL and empty texts hold no item; a repeated document gives repeated rows.
    """
    found = None
    for finder in _finders(benchmark, edits, min_chars, block_chars):
        part = _search(docs, finder, keep).select("row", F.explode("items").alias("item"))
        found = part if found is None else found.unionByName(part)
    return found.select("row", "item.item_id", "item.edits")


def without_items(docs: DataFrame, benchmark: DataFrame, edits: float = 0.05, min_chars: int = 20,
                  block_chars: int = 4_000_000) -> DataFrame:
    """The documents in which find_items finds nothing, as they are."""
    for finder in _finders(benchmark, edits, min_chars, block_chars):
        docs = _search(docs, finder, None).where(F.size("items") == 0).select("row.*")
    return docs


def _search(docs: DataFrame, finder: ItemFinder, keep: Sequence[str] | None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(finder)

    def run(texts: list[str]) -> list:
        return [[[{"item_id": item, "edits": count} for item, count in sorted(shared.value.find(text).items())]
                 for text in texts]]

    return map_texts(docs, run, "items array<struct<item_id: long, edits: int>>", keep=keep)
