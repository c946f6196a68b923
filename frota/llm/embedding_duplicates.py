"""Near duplicates among embeddings, by a pigeonhole join on subspaces.

Two unit vectors with a cosine of c lie sqrt(2 - 2c) apart.  After a rotation
the coordinates are cut into blocks, each with its share of the squared
distance; two vectors that are close stand within that share in at least one
block.  Each block is joined on a range of its first coordinate, pairs within
the block's share are candidates, and the cosine of the whole vectors decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.llm.batches import by_tile, deal_tiles, spanning_roots
from frota.llm.links import FOUND, classes

_BLOCKS = 4
#: A tile holds about this many coordinates (8 MB as doubles), whatever the vectors' width.
_COORDINATES = 1 << 20
_PAIRS = 1 << 16
_PIECE = 1 << 18


def _rotation(width: int) -> np.ndarray:
    """The same random rotation for all vectors of a width."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def _blocks(width: int) -> np.ndarray:
    """Where each block starts."""
    return np.unique(np.arange(_BLOCKS) * width // _BLOCKS)


def _budgets(width: int, cosine: float) -> np.ndarray:
    """The squared distance allowed in each block, by its number of coordinates."""
    return (2 - 2 * cosine) * np.diff(np.append(_blocks(width), width)) / width + 1e-9


def _unit(column: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _cells(nodes: DataFrame, cosine: float) -> DataFrame:
    """One row for each vector, block and range of the block's first coordinate that a partner may stand in."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                own = batch.filter(pa.array(widths == width))
                turned = _unit(own.column("embedding"), width) @ _rotation(width)
                reach = np.sqrt(_budgets(width, cosine))
                low = np.floor((turned[:, _blocks(width)] - reach) / (2 * reach)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(list(low), pa.list_(pa.int32()))],
                                                 [*own.schema.names, "lows"])

    schema = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes) + ", lows array<int>"
    return (nodes.mapInArrow(run, schema)
            .select("*", F.posexplode("lows").alias("block", "low")).drop("lows")
            .withColumn("cell", F.explode(F.array("low", F.col("low") + 1)))
            .withColumn("place", F.xxhash64("label", "width", "block", "cell")))


def compare_vectors(table: pa.Table, cosine: float) -> pa.RecordBatch | None:
    """Links of the vectors of one cell.

    A pair counts in the first block whose budget it keeps, and there in the
    later of two cells, if both vectors stand in both.
    """
    width, block, cell = (table.column(name)[0].as_py() for name in ("width", "block", "cell"))
    unit = _unit(table.column("embedding"), width)
    turned, budgets, starts = unit @ _rotation(width), _budgets(width, cosine), _blocks(width)
    own = turned[:, starts[block]:(*starts[1:], width)[block]]
    sizes = (own * own).sum(axis=1)
    names, copies, low, part = (table.column(name).to_numpy() for name in ("node", "copies", "low", "part"))
    divided = part.min() < part.max()
    rows = np.flatnonzero(part == part.min())
    others = np.flatnonzero(part != part.min()) if divided else rows
    lefts, rights = [], []
    step = max(1, _PIECE // len(others))
    for start in range(0, len(rows), step):
        one, other = rows[start:start + step], others if divided else others[start:]
        left, right = np.nonzero(sizes[one, None] + sizes[other] - 2 * own[one] @ own[other].T <= budgets[block])
        left, right = one[left], other[right]
        keeps = np.maximum(low[left], low[right]) == cell
        if not divided:
            keeps &= left < right
        left, right = left[keeps], right[keeps]
        for at in range(0, len(left), _PAIRS):
            one, other = left[at:at + _PAIRS], right[at:at + _PAIRS]
            linked = np.einsum("ij,ij->i", unit[one], unit[other]) >= cosine
            one, other = one[linked], other[linked]
            apart = np.add.reduceat((turned[one] - turned[other]) ** 2, starts, axis=1)
            first = (apart[:, :block] > budgets[:block]).all(axis=1)
            lefts.append(one[first])
            rights.append(other[first])
    left, right = (np.concatenate(found) if found else np.zeros(0, int) for found in (lefts, rights))
    if not len(left):
        return None
    links = np.bincount(left, copies[right], len(names)) + np.bincount(right, copies[left], len(names))
    linked = np.flatnonzero(links)
    roots = names[spanning_roots(len(names), left, right)[linked]]
    return pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(links[linked].astype(np.int64)), pa.array(roots)],
                                      ["node", "links", "root"])


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """For each vector its number of links, its component and whether it is the one to keep.

    `vectors` has vec_id, embedding and label.  Vectors link when their labels
    are equal and their cosine, in double precision, is at least `cosine`.
    Those without a label, NULL or zero vectors and those with NULL or
    non-finite components link with nothing, nor do vectors of different
    widths.  Equal vectors are compared once and count each time.  Labels and
    vectors are told apart by 64-bit hashes.
    """
    infinite = F.lit(float("inf"))
    usable = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)))
    rows = vectors.select("vec_id", "embedding", "label",
                          F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding")).alias("node"))
    nodes = (rows.where(F.col("node").isNotNull()).groupBy("node")
             .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
                  F.first("embedding").alias("embedding")).withColumn("width", F.size("embedding")).checkpoint())
    cells = _cells(nodes.drop("first_id"), cosine)
    found = by_tile(deal_tiles(cells, "place", F.col("width"), _COORDINATES), "place",
                    lambda table: compare_vectors(table, cosine), FOUND).checkpoint()
    done = rows.select("vec_id", "node").join(classes(nodes, found), "node", "left")
    component = F.coalesce("class_id", "vec_id")
    return done.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                       F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
