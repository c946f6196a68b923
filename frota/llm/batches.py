"""Helpers that run Python functions over batches of whole texts or of grouped rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Python handles about this many bytes of text at once; one longer text is handled alone.
SLICE_BYTES = 4 << 20
#: Spark hands Python about this many bytes at once; its own setting counts rows only.
_BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keeps the batches that Spark sends to Python small, whatever the length of their texts; a user's setting stays."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(_BATCH_BYTES))


def _releasing(run: Callable[[Iterable], Iterator]) -> Callable[[Iterable], Iterator]:
    """`run`, after which the worker process, which lives on, gives unused memory back."""
    def wrapped(batches: Iterable) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return wrapped


def text_slices(batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES, max_rows: int = 4096,
                texts: pa.Array | None = None) -> Iterator[pa.RecordBatch]:
    """Cuts a batch where its `text` column, or `texts`, passes max_bytes, or after max_rows rows."""
    texts = batch.column("text") if texts is None else texts
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start = used = 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and (used + size > max_bytes or row - start >= max_rows):
            yield batch.slice(start, row - start)
            start, used = row, 0
        used += size
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    function: Callable[[list[str]], Sequence[Sequence]],
    fields: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = 4096,
) -> DataFrame:
    """Runs `function` over slices of texts, without a shuffle.

    `function` gets a list of texts (NULL as "") and returns one sequence per
    column of `fields` (a DDL string).  The result has these columns and
    `row`, a struct of the input's columns named in `keep` (all by default),
    so names never clash.
    """
    schema = T.StructType.fromDDL(fields)
    names = docs.columns if keep is None else list(keep)
    bound_batches(docs.sparkSession)
    source = docs.select(F.struct(*[F.col(f"`{name}`") for name in names]).alias("row"), F.col(text).alias("text"))
    result = T.StructType([source.schema["row"], *schema.fields])
    width = len(schema.fields)
    within = names.index(text) if text in names else None  # then the text is sent once, inside the row
    if within is not None:
        source = source.drop("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [field.type for field in to_arrow_schema(schema)]
        def texts(rows: pa.RecordBatch) -> pa.Array:
            return rows.column("text") if within is None else rows.column("row").flatten()[within]

        for batch in batches:
            for part in text_slices(batch, max_bytes, max_rows, texts(batch)):
                columns = function([value or "" for value in texts(part).to_pylist()])
                arrays = [pa.array(columns[i], type=types[i]) for i in range(width)]
                yield pa.RecordBatch.from_arrays([part.column("row"), *arrays], ["row", *schema.names])

    return source.mapInArrow(_releasing(run), result)


def groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Yields one table for each run of equal keys in rows sorted by `keys`."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        changed = np.zeros(batch.num_rows - 1, bool)
        for column in columns:
            changed |= column[1:] != column[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(column[start] for column in columns)
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            last = key
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def pair_parts(dealt: DataFrame) -> DataFrame:
    """Copies rows (`part` of `parts`) into tiles that cover all pairs of their group.

    Tile (i, j) gets parts i and j, so each pair of rows meets in one tile if
    its rows are in different parts, and in the tile (i, i) otherwise.  Adds
    `tile` and `between`, which tells whether i and j differ (see by_tile).
    """
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("between", F.col("part") != F.col("other"))
            .withColumn("tile", F.least("part", "other").cast("long") * F.col("parts") + F.greatest("part", "other"))
            .drop("other", "parts"))


def deal_parts(rows: DataFrame, key: str, weight: Column, limit: int) -> DataFrame:
    """Adds the row's `part`, by its `node`, and the number of `parts` of its group: any two parts weigh about `limit` at most."""
    large = (rows.groupBy(key).agg(F.sum(weight.cast("long")).alias("total")).where(F.col("total") > limit)
             .select(key, F.ceil(F.col("total") * 2 / limit).cast("int").alias("parts")))
    return (rows.join(large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")))


def deal_tiles(rows: DataFrame, key: str, weight: Column, limit: int) -> DataFrame:
    """Splits groups whose weights sum to more than `limit` into tiles that cover all their pairs (see pair_parts)."""
    return pair_parts(deal_parts(rows, key, weight, limit))


def by_group(rows: DataFrame, keys: Sequence[str], function: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Runs `function` on the rows of each group, which must fit in a task (see deal_tiles)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, keys):
            if table.num_rows > 1 and (out := function(table)) is not None:
                yield out

    bound_batches(rows.sparkSession)
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_releasing(run), schema)


def by_tile(tiles: DataFrame, key: str, function: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Runs `function` on the tiles that deal_tiles made of the groups of `key`.

    A tile between two parts of which one is empty is left out: its pairs meet
    in the other part's own tile.
    """
    def run(table: pa.Table) -> pa.RecordBatch | None:
        part = table.column("part").to_numpy()
        return None if table.column("between")[0].as_py() and part.min() == part.max() else function(table)

    return by_group(tiles, [key, "tile"], run, schema)


def spanning_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `count` nodes the smallest node that the links (left, right) reach."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, before[left], low)
        np.minimum.at(root, before[right], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            return root
