"""Whitening of embeddings: uncorrelated components of variance 1, fitted on the different vectors.

Entries are rounded down to whole steps, so near-equal vectors become equal.
Equal vectors are grouped; each group counts in the fit once or as often as it
has members.  Sums of the vectors are exact integers.  The covariance is a sum
of products of centred blocks, one block for each batch of groups.  Each
different vector is whitened once and joined back to its members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.llm.hot_keys import join_group

#: Entries of this size or more count as not finite, so that all sums stay exact.
_LARGEST = float(1 << 22)


def _table(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _add_up(groups: DataFrame, column: str, width: int, product: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sums the matrices that `product` makes of batches of vectors and weights, in the tasks and then row by row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = product(_table(batch.column(column), width), batch.column("weight").to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["place", "sums"])

    def add(table: pa.Table) -> pa.Table:
        sums = _table(table.column("sums").combine_chunks(), len(table.column("sums")[0])).sum(axis=0)
        return pa.table({"place": table.column("place").slice(0, 1), "sums": pa.array([sums])})

    schema = f"place int, sums array<{kind}>"
    rows = groups.select(column, "weight").mapInArrow(run, schema).groupBy("place").applyInArrow(add, schema).collect()
    return np.array([row.sums for row in sorted(rows, key=lambda row: row.place)])


def whole_vectors(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """The input in `row` and `x`, its vector in whole steps; rows without a finite vector are left out.

    Shorter vectors are filled with zeros to the width of the longest, empty ones to one zero.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _LARGEST))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps))
    rows = (vectors.where(F.col("embedding").isNotNull() & finite)
            .select(F.struct(*[F.col(f"`{name}`") for name in vectors.columns]).alias("row"), whole.alias("x")))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 1
    missing = F.lit(width) - F.size("x")
    return rows.withColumn("x", F.when(missing > 0, F.concat("x", F.array_repeat(F.lit(0).cast("long"), missing))).otherwise(F.col("x")))


def whiten(vectors: DataFrame, components: int = 4, count_members: bool = False, steps: int = 256) -> DataFrame:
    """Whitened components of each vector, largest variance first, in an array `whitened`.

    `vectors` has a column embedding; all its columns come back in `row`.
    Rows whose vector is NULL or has NULL or non-finite entries are left out.
    With `count_members` a vector counts in the fit as often as it occurs, else
    once.  Further columns: `n`, the sum of the fit's weights; `deviation`, the
    exact squared distance between n times the vector and the vectors' sum;
    `explained`, each component's share of the variance; `identity_error`, the
    largest difference between the components' measured covariance and the
    identity.  Components without variance are left out, so equal vectors, or a
    single one, have none.
    """
    rows = whole_vectors(vectors, steps).withColumn("node", F.struct(F.xxhash64("x"), F.hash("x")))
    weight = F.col("copies") if count_members else F.lit(1).cast("long")
    groups = (rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
              .select(F.struct(F.xxhash64("x"), F.hash("x")).alias("node"), "x", "copies", weight.alias("weight")).checkpoint())
    first = groups.select(F.size("x").alias("width")).first()
    width = first.width if first else 1
    n, sums, axes, variances, trace = 0, np.zeros(width, np.int64), np.zeros((width, 0)), np.zeros(0), 1.0
    if first:
        totals = _add_up(groups, "x", width, lambda x, w: np.append(w.sum(), w @ x)[None, :], "long")[0]
        n, sums = int(totals[0]), totals[1:]
        mean = sums / n
        covariance = _add_up(groups, "x", width, lambda x, w: ((x - mean) * w[:, None]).T @ (x - mean), "double") / n
        variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
        trace = float(np.trace(covariance))
        used = [i for i in range(width - 1, -1, -1) if variances[i] > 1e-12 * trace][:components]
        variances, axes = variances[used], axes[:, used]
    scaled = axes / np.sqrt(variances)
    square = sum(int(total) ** 2 for total in sums.tolist())
    exact = sums.astype(object)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _table(batch.column("x"), width)
            own = (x.astype(object) ** 2).sum(axis=1) if np.abs(x).max(initial=0) >= 1 << 24 else (x * x).sum(axis=1)
            along = x @ sums if np.abs(sums).max(initial=0) * np.abs(x).max(initial=0) < 2 ** 62 / width else x.astype(object) @ exact
            away = [Decimal(n * n * int(a) - 2 * n * int(b) + square) for a, b in zip(own, along)]
            white = (x - sums / n) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("copies"), batch.column("weight"), pa.array(away, pa.decimal128(38, 0)),
                 pa.array(list(white), pa.list_(pa.float64()))], ["node", "copies", "weight", "deviation", "whitened"])

    node = groups.select("node").schema["node"].dataType.simpleString()
    done = groups.mapInArrow(run, f"node {node}, copies long, weight long, deviation decimal(38,0), whitened array<double>").checkpoint()
    error, count = 0.0, len(variances)
    if count:
        def products(white: np.ndarray, w: np.ndarray) -> np.ndarray:
            one = np.column_stack([np.ones(len(white)), white])
            return (one * w[:, None]).T @ one

        moments = _add_up(done, "whitened", count, products, "double") / n
        error = float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(count)).max())
    joined = join_group(rows.select("row", "node"), done.drop("weight"), "node", "copies", "row")
    explained = F.array(*[F.lit(float(value / trace)) for value in variances]).cast("array<double>")
    return joined.select("row", "whitened", F.lit(n).cast("long").alias("n"), "deviation", explained.alias("explained"),
                         F.lit(error).alias("identity_error"))
