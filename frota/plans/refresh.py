"""Partial refreshes: calendar folder layout, guarded replacement of raw pings,
and per-load refresh of date-partitioned marts.

Incremental refreshes follow one rule: store the clean pings of every load
under (event date, load id), then recompute each touched date from all stored
pings of that date and overwrite only those date partitions.  Storing by load
id makes a replayed load overwrite its own rows; recomputing whole dates keeps
every table equal to a full rebuild, late rows included.  Each stored ping
names the file it came from, so the pings of a file that has changed are
replaced.  Tables without a date are rolled up from stored figures per day.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frota import session
from frota.operators import clean, marts
from frota.plans.store import TableStore
from frota.schemas import CLEAN_COLUMNS, LANDED_SCHEMA, RAW_COLUMNS
from frota.sources import payloads

# --------------------------------------------------------------------------- calendar layout

# Folder levels per grain; any other grain writes no folders.
CALENDAR_GRAINS = {
    "month": ["year", "month"],
    "date": ["year", "month", "day"],
    "hour": ["year", "month", "day", "hour"],
}
_LEVEL_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}


def calendar_partitions(clean_pings: DataFrame, root: str, grain: str = "hour") -> DataFrame:
    """Write clean pings under zero-padded ``year=/month=/day=/hour=`` folders of
    their event time and report rows per folder written.

    Folders hold text values, read back with a string schema so padding stays.
    A rerun replaces the folders it writes (dynamic partition overwrite: only
    the year/month/day/hour folders present in the new rows) and never
    duplicates their rows.
    """
    spark = clean_pings.sparkSession
    levels = CALENDAR_GRAINS.get(grain)
    if not levels:
        # No folders: the files go straight under ``root``, which must not exist yet.
        clean_pings.write.mode("errorifexists").parquet(root)
        return spark.createDataFrame([], "caminho string, registros bigint")
    t = F.col("data_hora_gps")
    laid_out = clean_pings.withColumns({lvl: F.date_format(t, _LEVEL_FORMATS[lvl]) for lvl in levels})
    # Rebalance on the folder columns: each folder's rows meet in one task (AQE
    # splits a folder that is too big and packs small ones together), so a
    # folder gets a few files instead of one per input task.
    laid_out = laid_out.hint("rebalance", *levels)
    (laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*levels).parquet(root))
    back = read_calendar(spark, root, clean_pings.schema, grain)
    path = F.concat_ws("/", *[F.concat(F.lit(f"{lvl}="), F.col(lvl)) for lvl in levels])
    return back.groupBy(path.alias("caminho")).agg(F.count(F.lit(1)).alias("registros"))


def read_calendar(spark: SparkSession, root: str, schema: T.StructType, grain: str = "hour") -> DataFrame:
    """Read a calendar layout back; folder values stay zero-padded text."""
    levels = CALENDAR_GRAINS.get(grain, [])
    full = T.StructType(schema.fields + [T.StructField(lvl, T.StringType()) for lvl in levels])
    return spark.read.schema(full).option("basePath", root).parquet(root)


# --------------------------------------------------------------------------- landing refresh


def landing_refresh(store: TableStore, landed: DataFrame, feed: DataFrame, table: str = "raw_pings") -> DataFrame:
    """Replace the raw ping table with the records of a new feed load, but only
    when the load holds at least one record; otherwise keep it unchanged.

    ``landed`` are the raw pings as they are now.  The rows are written to a
    version folder of their own first and the table is repointed afterwards,
    so a failure before the swap leaves the old rows.
    """
    new = payloads.landing_records(feed).select(*RAW_COLUMNS)
    store.replace(landed.select(*RAW_COLUMNS) if new.isEmpty() else new, table)
    return store.table(table).select(*RAW_COLUMNS)


# --------------------------------------------------------------------------- per-load refresh


@dataclass
class MartSpec:
    """How a date-partitioned mart is rebuilt: its builder over clean pings and its date column."""

    builder: Callable[[DataFrame], DataFrame]
    date_col: str


#: The table of figures per day that tables without a date are made of.
DAYS = "vehicle_days"
_LOADS = "nome string, marca string, ordem long, carga string"
#: Mark of a file that is no longer there.
_GONE = "gone"


class DateRefresh:
    """Keep marts equal to a full rebuild as loads arrive.

    ``apply(load_id, raw)`` stores the load's clean pings under their date and
    ``carga``, rebuilds every date they touch from all stored pings of that
    date and replaces only those date partitions.  Marts in ``whole`` have no
    date: they are made of the stored figures per day (``marts.vehicle_days``)
    and replaced in full.  The load is recorded last: pings of a load that
    stopped before that are ignored, and applying it again gives the same
    tables.  Nothing is read from the marts themselves.

    ``prepare(raw, keep)`` makes the rows to store, by default clean pings,
    with the raw columns in ``keep``; ``date_col`` is their date, and the rows
    of a date meet in few tasks.
    """

    def __init__(self, store: TableStore, mart_specs: dict[str, MartSpec],
                 whole: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
                 prepare: Callable[[DataFrame, list[str]], DataFrame] = partial(clean.clean_pings, by_date=True), date_col: str = "data_gps"):
        self.store = store
        self.spark = store.spark
        self.whole = whole or {}
        self.marts = mart_specs | ({DAYS: MartSpec(marts.vehicle_days, "data_gps")} if whole else {})
        self.prepare = prepare
        self.date_col = date_col
        self.clean_path = store.partitioned_path("clean_by_load")
        self.progress_path = store.partitioned_path("loads_done")
        session.shared_dir(self.spark)

    def _read(self, path: str, schema: T.StructType | str) -> DataFrame:
        """A stored table with its types as written (text stays text), empty before the first load."""
        if not session.matching_paths(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def loads(self) -> DataFrame:
        """Everything applied: ``nome``, what a load held (a file, or the load itself), ``marca``, the
        state of that file, ``ordem``, when it was applied, and ``carga``, where its pings are."""
        return self._read(self.progress_path, _LOADS)

    def current(self) -> DataFrame:
        """(nome, marca, carga) of the last load of each name."""
        last = self.loads().groupBy("nome").agg(F.max_by(F.struct("marca", "carga"), "ordem").alias("last"))
        return last.select("nome", "last.marca", "last.carga")

    def _stored(self, places: DataFrame) -> DataFrame:
        """Stored rows of the names and loads in ``places``.

        ``places`` is broadcast: it has one small row for each file or load, while all rows of a
        load may share one name, which a shuffle would send to a single task.
        """
        empty = self.spark.createDataFrame([], LANDED_SCHEMA).withColumn("nome", F.lit(""))
        schema = self.prepare(empty, ["nome"]).schema.add("carga", "string")
        columns = [name for name in schema.names if name not in ("nome", "carga")]
        return (self._read(self.clean_path, schema)
                .join(F.broadcast(places.select("nome", "carga")), ["nome", "carga"], "left_semi").select(*columns))

    def stored_clean(self) -> DataFrame:
        """Clean pings of all recorded loads, for changed files those of the last one."""
        return self._stored(self.current())

    def apply(self, load_id: str, raw: DataFrame, names: DataFrame | None = None) -> None:
        """Apply one load.  ``names`` (nome, marca) lists the files it holds, whose earlier pings it
        replaces; the column ``nome`` of ``raw`` then tells each row's file."""
        if names is None:
            names = self.spark.createDataFrame([(load_id, "")], "nome string, marca string")
            raw = raw.withColumn("nome", F.lit(load_id))
        with session.open_folders(raw.sparkSession):
            (self.prepare(raw, ["nome"]).withColumn("carga", F.lit(load_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.date_col, "carga").parquet(self.clean_path))
        before, new = self.current(), names.select("nome", F.lit(load_id).alias("carga"))
        replaced = before.join(names, "nome", "left_semi").where(F.col("carga") != load_id)
        changed = not replaced.isEmpty()
        touched = self._stored(new).select(self.date_col)
        if changed:
            touched = touched.union(self._stored(replaced).select(self.date_col))
        touched = touched.distinct().checkpoint()
        if not touched.isEmpty():
            rows = self._stored(before.join(names, "nome", "left_anti").select("nome", "carga").union(new))
            for name, spec in self.marts.items():
                built = spec.builder(rows.join(F.broadcast(touched), self.date_col, "left_semi").select(*rows.columns))
                (built.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(spec.date_col).parquet(self.store.partitioned_path(name)))
                if changed:
                    self._empty_dates(name, spec.date_col, touched, built)
            for name, builder in self.whole.items():
                self.store.replace(builder(self.table(DAYS)), name)
        (names.select("nome", "marca", F.lit(time.time_ns()).alias("ordem"), F.lit(load_id).alias("carga")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("carga").parquet(self.progress_path))

    def _empty_dates(self, name: str, date_col: str, touched: DataFrame, built: DataFrame) -> None:
        """Empties the touched dates for which a mart has no rows any more; dynamic overwrite leaves them as they were."""
        left = touched.toDF(date_col).join(built.select(date_col), date_col, "left_anti").collect()
        for day in left:
            path = f"{self.store.partitioned_path(name)}/{date_col}={day[0]}"
            if session.matching_paths(self.spark, path):
                self.spark.createDataFrame([], built.drop(date_col).schema).write.mode("overwrite").parquet(path)

    def table(self, name: str) -> DataFrame:
        """A stored mart with its columns in the builder's order, empty before the first ping."""
        if name in self.whole:
            return self.store.table(name) if self.store.exists(name) else self.whole[name](self.table(DAYS))
        schema = self.marts[name].builder(self.stored_clean()).schema
        return self._read(self.store.partitioned_path(name), schema).select(*schema.names)


def trips_refresh(store: TableStore) -> DateRefresh:
    """Per-load refresh of the full trip table, partitioned by ``data_viagem``."""
    return DateRefresh(store, {"trips_full": MartSpec(marts.trips_full, "data_viagem")})


def merge_loads(refresh: DateRefresh, landed: DataFrame, load_key: str = "arquivo", time_key: str = "modificado_em",
                rows_per_load: int = 100_000_000) -> int:
    """Apply all files (values of ``load_key``) that are new, have changed or are gone, and return how many these are.

    A file's state is a digest of its rows, in any order.  Files are applied by
    ``time_key`` in loads of about ``rows_per_load`` rows, each recorded when it
    is done, so a run that stopped goes on with the load where it stopped.
    """
    keyed = landed.withColumn("nome", F.coalesce(F.col(load_key).cast("string"), F.lit("")))
    row = F.xxhash64(*[F.col(f"`{name}`") for name in landed.columns])
    mark = F.concat_ws("-", F.count(F.lit(1)), F.sum(F.pmod(row, F.lit(1 << 31))), F.bit_xor(row))
    files = keyed.groupBy("nome").agg(mark.alias("marca"), F.count(F.lit(1)).alias("linhas"),
                                      F.coalesce(F.unix_micros(F.min(time_key).cast("timestamp")), F.lit(0)).alias("momento")).checkpoint()
    known = refresh.current()
    gone = known.where(F.col("marca") != _GONE).join(files, "nome", "left_anti").select("nome", F.lit(_GONE).alias("marca"))
    new = (files.join(known, ["nome", "marca"], "left_anti")
           .unionByName(gone.withColumn("linhas", F.lit(0).cast("long")).withColumn("momento", F.lit(0).cast("long"))).checkpoint())
    count, rows = new.agg(F.count(F.lit(1)), F.sum("linhas")).first()
    if not count:
        return 0
    loads = rows // rows_per_load + 1
    cuts = new.agg(F.percentile_approx("momento", [i / loads for i in range(1, loads)] or [1.0], 10_000)).first()[0]
    for low, high in zip([None, *cuts], cuts if loads == 1 else [*cuts, None]):
        own = F.lit(True)
        if low is not None:
            own &= F.col("momento") > low
        if high is not None:
            own &= F.col("momento") <= high
        names = new.where(own).select("nome", "marca").checkpoint()
        if not names.isEmpty():
            refresh.apply(uuid.uuid4().hex, keyed.join(F.broadcast(names), "nome", "left_semi"), names)
    return count
