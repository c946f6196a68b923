"""Near duplicates among documents: sets of word 5-grams with a Jaccard similarity of 0.8 or more.

Candidates come from a chosen-path join.  Each run splits the documents on
n-grams that a random rule picks from their sets; buckets that are still large
are split again on further n-grams, down to three levels.  Similar sets pick
an n-gram in common with a known chance, so the number of runs follows from
the target recall.  Short sketches link the likely pairs of a bucket into
clusters, and within a cluster every pair of sets is compared exactly.  In a
cluster too large for one task, sets travel as their differences from one of
them, which are short among near copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.llm.batches import by_group, by_tile, deal_parts, deal_tiles, map_texts, pair_parts, spanning_roots
from frota.llm.links import FOUND, classes
from frota.llm.membership import split_by_membership
from frota.operators.components import connected_components
from frota.session import settle

_LEVELS = 3
_SKETCH = 64
_SPACES = np.array([chr(i).isspace() or i == 0 for i in range(0x3001)] + [False])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.random.default_rng(7).integers(0, 1 << 63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)

#: Sketches that agree in this share of places stand for one another in a bucket.
_SAME = 0.8
#: Sketches that agree in this share link two sets for the exact comparison.  It is far below the similarity asked
#: for, so that a set also finds those that another set stands for; chance and a common passage seldom reach it.
_LINK = 0.35
#: The same between sets that stand for others on both sides.
_LINK_BETWEEN = 0.2

#: Leaders of a bucket that meet in a tile.
_LEADERS = 1 << 14
#: Bytes of n-grams that meet in a tile.
_TILE_BYTES = 16 << 20
#: What link_likely yields.
_LINKS = "bucket long, divided boolean, node long, root long, leads boolean"
#: Pairs of a tile that are compared at once.
_CELLS = 1 << 22


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_ngrams(texts: Sequence[str], words: int = 5) -> list[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its different runs of `words` lower-cased words.

    A text of fewer words has one hash for all of them, a text without words none.
    """
    lowered = [text.lower() for text in texts]
    codes = np.frombuffer(("\0".join(lowered) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    solid = ~_SPACES[np.minimum(codes, np.uint32(0x3001))]
    starts = np.flatnonzero(solid & ~np.concatenate(([False], solid[:-1])))
    signs = codes[solid].astype(np.uint64)
    place = np.concatenate(([0], np.cumsum(solid)))[starts]  # of each word's first sign among all signs
    lengths = np.diff(np.append(place, len(signs)))
    powers = np.multiply.accumulate(np.full(int(lengths.max(initial=0)) + 1, _STEP))
    within = np.arange(len(signs)) - np.repeat(place, lengths)
    hashes = _mix(np.add.reduceat(_mix(signs + np.uint64(1)) * powers[within], place)) if len(place) else signs
    ends = np.cumsum([len(text) + 1 for text in lowered])
    bounds = np.concatenate(([0], np.searchsorted(starts, ends)))
    grams = hashes[:max(len(hashes) - words + 1, 0)].copy()
    for i in range(1, words):
        grams = grams * _STEP + hashes[i:i + len(grams)]
    grams = _mix(grams)
    out = []
    for number, text in enumerate(lowered):
        start, end = bounds[number], bounds[number + 1]
        if end - start >= words:
            out.append(np.unique(grams[start:end - words + 1]))
        elif end > start:
            out.append(np.array([xxhash.xxh3_64_intdigest(" ".join(text.split()))], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _number(grams: np.ndarray) -> int:
    """What a set is known by."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2 ** 63


def runs_for(recall: float) -> int:
    """Runs that find a pair of the least similarity with this chance even where all levels are used.

    At each level such a pair picks one n-gram in common on average, so the
    paths they share die out like a branching process of mean 1.
    """
    lost = 0.0
    for _ in range(_LEVELS):
        lost = math.exp(lost - 1)
    return math.ceil(math.log(1 - recall) / math.log(lost))


def chosen_paths(grams: np.ndarray, runs: int, similarity: float) -> list[dict[str, int | None]]:
    """The buckets of a set: for each path its keys at the first, second and third level."""
    if not len(grams):
        return []
    limit = np.uint64(min(2 ** 64 - 1, int(2 ** 64 / (similarity * len(grams)))))
    states = _mix(np.arange(1, runs + 1, dtype=np.uint64) * _STEP)
    paths: list[tuple] = [()] * runs
    done = []
    for level in range(_LEVELS):
        path, picked = np.nonzero(_mix(grams[None, :] ^ states[:, None]) * (_STEP | np.uint64(1)) <= limit)
        if level:
            ended = set(range(len(paths))).difference(path.tolist())
            done.extend(paths[i] for i in ended)
        states = _mix(states[path] * _STEP + grams[picked])
        paths = [(*paths[i], key) for i, key in zip(path.tolist(), states.view(np.int64).tolist())]
        if not paths:
            break
    return [dict(zip(("a", "b", "c"), (*path, None, None))) for path in done + paths]


def sketch(grams: np.ndarray) -> bytes:
    """One byte for each of 64 random orders: from the n-gram that comes first in it."""
    first = np.full(_SKETCH, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 4096):
        first = np.minimum(first, (_ODD[:_SKETCH, None] * grams[None, start:start + 4096]).min(axis=1))
    return (_mix(first) >> np.uint64(56)).astype(np.uint8).tobytes()


def _features(docs: DataFrame, runs: int, similarity: float) -> DataFrame:
    """doc_id, the set's number, size, sketch and paths; documents without words are left out."""
    def run(texts: list[str]) -> list:
        sets = word_ngrams(texts)
        return [[_number(grams) if len(grams) else None for grams in sets],
                [len(grams) for grams in sets],
                [sketch(grams) for grams in sets],
                [chosen_paths(grams, runs, similarity) for grams in sets]]

    found = map_texts(docs.where(F.col("doc_id").isNotNull()), run,
                      "node long, size int, sketch binary, paths array<struct<a: long, b: long, c: long>>",
                      keep=["doc_id"], max_rows=256)
    return found.where(F.col("node").isNotNull()).select("row.doc_id", "node", "size", "sketch", "paths")


def _buckets(nodes: DataFrame, limit: int) -> DataFrame:
    """(bucket, node) for all buckets of two or more sets; those over `limit` are split while levels last."""
    rows = nodes.select("node", F.explode("paths").alias("path")).select("node", "path.*")
    rows = rows.withColumn("bucket", F.col("a"))
    for deeper in ("b", "c", None):
        sizes = (rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1))
        rows = rows.drop("size").join(sizes, "bucket")
        if deeper:
            rows = (rows.withColumn("bucket", F.when(F.col("size") > limit, F.col(deeper)).otherwise(F.col("bucket")))
                    .where(F.col("bucket").isNotNull()))
    salts = F.ceil(F.col("size") / (8 * limit))
    return rows.select("bucket", "node", F.pmod(F.xxhash64("node"), salts).cast("int").alias("salt"),
                       (salts > 1).alias("divided")).distinct()


def link_likely(table: pa.Table, least: float) -> pa.RecordBatch:
    """Links the sets of a bucket that resemble each other, with one row for each set.

    Leaders are compared with all sets that no earlier leader stands for; each
    set names the first one that its links reach.
    """
    names = table.column("node").to_numpy()
    marks = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, _SKETCH)
    root, leads = np.arange(len(names)), np.zeros(len(names), bool)
    rest = np.arange(len(names))
    while len(rest):
        leads[rest[0]] = True
        alike = (marks[rest] == marks[rest[0]]).mean(axis=1)
        alike[0] = 1
        joined = np.unique(root[rest[alike >= least]])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
        rest = rest[alike < _SAME]
    same = {name: pa.array(np.full(len(names), table.column(name)[0].as_py())) for name in ("bucket", "divided")}
    return pa.RecordBatch.from_arrays([same["bucket"], same["divided"], pa.array(names), pa.array(names[root]), pa.array(leads)],
                                      ["bucket", "divided", "node", "root", "leads"])


def _between(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links among the leaders of each divided bucket, which are dealt into tiles where they are many."""
    leaders = links.where("divided and leads").select("bucket", "node", "divided").distinct()
    tiles = deal_tiles(leaders, "bucket", F.lit(1), _LEADERS).join(nodes.select("node", "sketch"), "node")
    return by_tile(tiles, "bucket", lambda table: link_likely(table, _LINK_BETWEEN), _LINKS)


def _clusters(nodes: DataFrame, limit: int) -> DataFrame:
    """(node, component): sets that may be similar, directly or over others."""
    marked = _buckets(nodes, limit).join(nodes.select("node", "sketch"), "node")
    links = by_group(marked, ["bucket", "salt"], lambda table: link_likely(table, _LINK), _LINKS)
    links = settle(links)
    return connected_components(links.unionByName(_between(links, nodes)).where(F.col("node") != F.col("root"))
                                .select(F.col("node").alias("a"), F.col("root").alias("b")))


def _own_sets(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """One row of each node of a table of texts, and its n-grams; rows of other texts with the same id are left out."""
    names, texts = table.column("node").to_numpy(), table.column("text")
    rows, sets, seen = [], [], set()
    for start in range(0, len(names), 256):
        for row, grams in enumerate(word_ngrams([text or "" for text in texts.slice(start, 256).to_pylist()]), start):
            if names[row] not in seen and _number(grams) == names[row]:
                seen.add(names[row])
                rows.append(row)
                sets.append(grams)
    return np.array(rows, int), sets


def compare_texts(table: pa.Table, similarity: float) -> pa.RecordBatch | None:
    """Compares all sets of a cluster that fits in a task."""
    rows, sets = _own_sets(table)
    own = table.select(["node", "copies", "part"]).take(rows)
    none = pa.array(np.zeros(len(rows), int))
    return compare_sets(own.append_column("grams", pa.array([grams.tobytes() for grams in sets], pa.binary()))
                        .append_column("lost", none).append_column("base", none), similarity) if len(rows) > 1 else None


def differences(table: pa.Table) -> pa.RecordBatch | None:
    """Turns the sets of a part of a cluster into their differences from the cluster's centre, whose text each part has."""
    centre = table.column("centre").to_numpy()
    _, (middle, *_) = _own_sets(table.filter(pa.array(centre)))
    table = table.filter(pa.array(~centre))
    rows, sets = _own_sets(table)
    if not len(rows):
        return None
    apart = [np.setxor1d(grams, middle, assume_unique=True) for grams in sets]
    lost = [(len(middle) - len(grams) + len(other)) // 2 for grams, other in zip(sets, apart)]
    own = table.select(["component", "node", "copies", "part", "parts"]).take(rows).combine_chunks().to_batches()[0]
    return pa.RecordBatch.from_arrays([*own.columns, pa.array([other.tobytes() for other in apart], pa.binary()), pa.array(lost, pa.int64()),
                                       pa.array(np.full(len(rows), len(middle)))], [*own.schema.names, "grams", "lost", "base"])


def compare_sets(table: pa.Table, similarity: float) -> pa.RecordBatch | None:
    """For each set of a tile: the documents it is similar to, and the smallest set it is linked with.

    `grams` holds the difference between a set and one of `base` n-grams, of
    which the set lacks `lost`.  Where two sets lack or add the same, their
    differences agree, so the n-grams they share follow exactly.
    """
    names = table.column("node").to_numpy()
    sets = [np.frombuffer(value.as_buffer(), np.uint64) for value in table.column("grams")]
    lost, base = table.column("lost").to_numpy(), table.column("base")[0].as_py()
    sizes = np.array([len(grams) for grams in sets])
    whole = base + sizes - 2 * lost
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    used = shared[column]
    owner, column = np.repeat(np.arange(len(sets)), sizes)[used], number[column[used]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    count, part, copies = len(sets), table.column("part").to_numpy(), table.column("copies").to_numpy()
    divided = part.min() < part.max()
    width, height = (max(64, min(most, _CELLS // count)) for most in (4096, count))
    links, root = np.zeros(count, np.int64), np.arange(count)
    for top in range(0, count, height):
        own = slice(top, min(top + height, count))
        common = (base - lost[own, None] - lost).astype(np.float32)
        for start in range(0, int(shared.sum()), width):
            low, high = np.searchsorted(column, (start, start + width))
            found = np.zeros((count, width), np.float32)
            found[owner[low:high], column[low:high] - start] = 1
            common += found[own] @ found.T
        similar = common >= similarity * (whole[own, None] + whole - common) - 1e-3
        if divided:
            similar &= part[own, None] != part
        similar[np.arange(len(similar)), np.arange(top, own.stop)] = False
        left, right = np.nonzero(similar)
        left += top
        links += np.bincount(left, copies[right], count).astype(np.int64)
        root = spanning_roots(count, np.append(left, np.arange(count)), np.append(right, root))
    if not links.any():
        return None
    linked = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays(
        [pa.array(names[linked]), pa.array(links[linked]), pa.array(names[root[linked]])],
        ["node", "links", "root"])


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99, limit: int = 64) -> DataFrame:
    """For each document its class, the smallest doc_id reachable over similar documents, and its number of links.

    `docs` has doc_id and text.  n_links counts the other documents with a
    similarity of at least `similarity`, equal ones included; equal texts are
    compared once.  Documents without words (NULL or empty texts) and rows
    without doc_id link with nothing.  A row that is repeated counts each time.
    Sets are told apart by 64-bit hashes.
    """
    known = settle(_features(docs.select("doc_id", "text"), runs_for(recall), similarity))
    nodes = settle(known.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"),
                                             F.first("sketch").alias("sketch"), F.first("paths").alias("paths")))
    members = _clusters(nodes, limit).join(nodes.select("node", "first_id", "copies", "size"), "node")
    members = settle(deal_parts(members, "component", F.greatest(F.col("size") * 8, F.lit(2048)), _TILE_BYTES))
    likely, _ = split_by_membership(docs.select(F.col("doc_id").alias("first_id"), "text"), "first_id", members.select("first_id"))
    small = likely.join(members.where(F.col("parts") == 1), "first_id")
    found = settle(by_group(small, ["component"], lambda table: compare_texts(table, similarity), FOUND)
                   .unionByName(by_tile(_dealt_differences(likely, members), "component", lambda table: compare_sets(table, similarity), FOUND)))
    placed = classes(nodes, found)
    linked = known.select("doc_id", "node").join(placed, "node").select("doc_id", "class_id", "n_links")
    alone = _without_words(docs)
    return linked.unionByName(alone)


def _dealt_differences(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Tiles of the clusters that were dealt into parts, with differences in place of sets."""
    own = members.where(F.col("parts") > 1).withColumn("centre", F.lit(False))
    first = own.groupBy("component").agg(F.min("node").alias("node"))
    centres = (own.join(first, ["component", "node"], "left_semi").withColumn("centre", F.lit(True))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    fields = "component long, node long, copies long, part int, parts int, grams binary, lost long, base long"
    return pair_parts(by_group(texts.join(own.unionByName(centres), "first_id"), ["component", "part"], differences, fields))


def _without_words(docs: DataFrame) -> DataFrame:
    """Documents that link with nothing, each a class of its own."""
    wordless = F.col("doc_id").isNull() | ~F.coalesce(F.col("text").rlike(r"(?U)[^\s\x00\x1c-\x1f]"), F.lit(False))
    return docs.where(wordless).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
