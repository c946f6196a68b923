"""Byte-level BPE: whole texts to token ids and back.

A text is split into pre-tokens.  A minimal perfect hash finds those that are
in the vocabulary as a whole; the others are merged from single bytes, lowest
rank first, with a heap over a linked list.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
from array import array
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from frota.llm.batches import map_texts

#: Contractions, words, numbers, other signs and white space, as byte-level vocabularies are trained on.
#: The names stand for the characters that are letters, numbers and white space.
SPLIT_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d| ?[LETTER]+| ?[NUMBER]+| ?[^SPACELETTERNUMBER]+|[SPACE]+(?![^SPACE])|[SPACE]+"
_CLASSES = {"LETTER": r"\p{L}", "NUMBER": r"\p{N}", "SPACE": r"\s"}

#: A worker forgets the pre-tokens it has resolved when they take about this many bytes; they are then resolved anew.
_REMEMBERED = 32 << 20
#: Bytes of a dictionary's entry besides its key and value.
_ENTRY = 100
_PIECES_AT_ONCE = 1 << 16


def splitters(pattern: str = SPLIT_PATTERN) -> tuple[re.Pattern, regex.Pattern]:
    """The pattern for texts of Latin-1 characters, in Python's faster `re`, and for all others."""
    latin = general = pattern
    for name, members in _CLASSES.items():
        general = general.replace(name, members)
        latin = latin.replace(name, "".join(re.escape(chr(i)) for i in range(256) if regex.match(members, chr(i))))
    return re.compile(latin), regex.compile(general)


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def parse_ranks(lines: str) -> list[bytes]:
    """Tokens in the order of their ids, from lines of `<base64 token> <id>`."""
    pairs = [line.split() for line in lines.splitlines() if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Maps each of n distinct keys to its own place in 0..n-1, by hashing and displacing.

    Keys fall into buckets.  A bucket with several keys has the first seed
    that puts them all into free places, a bucket with one key names its place
    as a negative number.  find() compares the key at the place, so strangers
    give None.
    """

    def __init__(self, keys: Sequence[bytes]):
        count = len(keys)
        self.seeds = [0] * max(1, count // 2)
        self.keys: list[bytes | None] = [None] * count
        self.values = [0] * count
        hashes = [xxhash.xxh3_64_intdigest(key) for key in keys]
        members: dict[int, list[int]] = {}
        for number, value in enumerate(hashes):
            members.setdefault(value % len(self.seeds), []).append(number)
        free = None
        for bucket, own in sorted(members.items(), key=lambda item: -len(item[1])):
            if len(own) == 1:
                free = free or (place for place in range(count) if self.keys[place] is None)
                places = [next(free)]
                self.seeds[bucket] = -1 - places[0]
            else:
                seed = 0
                while (len(set(places := [self._place(hashes[number], seed) for number in own])) < len(own)
                       or any(self.keys[place] is not None for place in places)):
                    seed += 1
                self.seeds[bucket] = seed
            for number, place in zip(own, places):
                self.keys[place], self.values[place] = keys[number], number

    def _place(self, value: int, seed: int) -> int:
        return ((value >> 20) * (2 * seed + 1) + (value & 0xFFFFF) * seed >> 7) % len(self.keys)

    def find(self, key: bytes) -> int | None:
        if not self.keys:
            return None
        value = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[value % len(self.seeds)]
        place = -1 - seed if seed < 0 else self._place(value, seed)
        return self.values[place] if self.keys[place] == key else None


class ByteBpe:
    """Encodes and decodes with the tokens of one vocabulary, ids being merge ranks."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = list(tokens)
        self.whole = PerfectHash(self.tokens)
        self.ranks = {token: rank for rank, token in enumerate(self.tokens)}
        self.latin, self.general = splitters(pattern)
        self.resolved: dict[str, bytes] = {}
        self.remembered = 0

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token, joining the neighbours of lowest rank first, the leftmost among equals."""
        rank_of, end = self.ranks.get, len(piece)
        stop = list(range(1, end + 1))  # where the part that starts at a byte ends; 0 once an earlier part took it
        before = list(range(-1, end))  # where the part before starts
        heap = [(rank, at, at + 2) for at in range(end - 1) if (rank := rank_of(piece[at:at + 2])) is not None]
        heapify(heap)
        while heap:
            _, at, until = heappop(heap)
            middle = stop[at]
            if not middle or middle >= until or stop[middle] != until:
                continue  # one of the two parts has changed since
            stop[at], stop[middle], before[until] = until, 0, at
            if until < end and (rank := rank_of(piece[at:stop[until]])) is not None:
                heappush(heap, (rank, at, stop[until]))
            if at and (rank := rank_of(piece[before[at]:until])) is not None:
                heappush(heap, (rank, before[at], until))
        ids, at = [], 0
        while at < end:
            ids.append(rank_of(piece[at:stop[at]]))
            at = stop[at]
        return ids

    def _resolve(self, piece: str) -> bytes:
        raw = piece.encode()
        found = self.whole.find(raw)
        return array("I", self.merge(raw) if found is None else (found,)).tobytes()

    def _pieces(self, text: str) -> Iterator[list[str]]:
        split = self.latin if _is_latin(text) else self.general
        if len(text) < 4 * _PIECES_AT_ONCE:
            yield split.findall(text)
            return
        found = split.finditer(text)
        while block := [match.group() for match in islice(found, _PIECES_AT_ONCE)]:
            yield block

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, one after the other."""
        parts = []
        for pieces in self._pieces(text):
            if self.remembered > _REMEMBERED:
                self.resolved.clear()
                self.remembered = 0
            resolved = self.resolved
            for piece in set(pieces).difference(resolved):
                resolved[piece] = ids = self._resolve(piece)
                self.remembered += sys.getsizeof(piece) + sys.getsizeof(ids) + _ENTRY
            parts.append(b"".join([resolved[piece] for piece in pieces]))
        return b"".join(parts)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(spark: SparkSession, path: str) -> str:
    """The text of a rank file, read by Spark, so it may lie in any store."""
    return spark.read.text(path, wholetext=True).first()[0]


def encode(docs: DataFrame, ranks: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Adds `ids` (array<int>), the token ids of each whole text, and `exact`: whether they decode to the text again.

    NULL and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(parse_ranks(ranks)))

    def run(texts: list[str]) -> list:
        coder = shared.value
        encoded = [coder.encode(text) for text in texts]
        return [[np.frombuffer(ids, "<i4") for ids in encoded],
                [coder.decode(ids) == text.encode() for ids, text in zip(encoded, texts)]]

    return map_texts(docs, run, "ids array<int>, exact boolean", keep=keep, max_rows=512)


def round_trip_digests(docs: DataFrame, ranks: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Encodes each whole text, decodes the ids again, and gives counts and SHA-256 digests of both.

    NULL counts as the empty text: no token, and the digests of no bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(parse_ranks(ranks)))

    def run(texts: list[str]) -> list:
        coder = shared.value
        encoded = [coder.encode(text) for text in texts]
        return [[len(ids) // 4 for ids in encoded],
                [hashlib.sha256(ids).hexdigest() for ids in encoded],
                [hashlib.sha256(coder.decode(ids)).hexdigest() for ids in encoded]]

    return map_texts(docs, run, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep=keep, max_rows=512)
