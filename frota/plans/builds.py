"""Jobs that write tables: the model build, the compact build, layer checks and
the whole scheduled refresh.

Clean pings are written once per build and every mart reads that stored copy,
so the raw scan, the cleaning and the time parsing run once instead of once
per mart.  Trip and hourly marts are partitioned by day; trips are clustered
by day, line and vehicle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota import session
from frota.operators import clean, marts
from frota.plans import descriptions
from frota.plans.store import TableStore
from frota.schemas import CLEAN_COLUMNS, RAW_COLUMNS
from frota.sources import landing, payloads

PASS, FAIL, ERROR = "PASS", "FAIL", "ERROR"


def build_time() -> _dt.datetime:
    """One build time for every mart of a build (UTC, whole microseconds)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def store_clean_pings(store: TableStore, raw: DataFrame, name: str = "clean_pings", keep: Sequence[str] = ()) -> DataFrame:
    """Write clean pings once, partitioned by event date, and return the stored copy
    in the clean layer's column order, with the raw columns in ``keep`` at the end.

    The rows of a date meet in few tasks, so the number of files per date does
    not grow with the number of tasks; a date that is too large is split.
    """
    with session.open_folders(raw.sparkSession):
        store.replace(clean.clean_pings(raw, keep, by_date=True), name, partition_by=["data_gps"])
    return store.table(name).select(*CLEAN_COLUMNS, *keep)


def full_marts_build(spark: SparkSession, raw: DataFrame, store: TableStore,
                     as_of: _dt.datetime | None = None) -> DataFrame:
    """Publish the bronze and clean views, rebuild the four full marts and
    report each model's row count."""
    stamp = as_of or build_time()
    bronze = clean.bronze_typed(raw)
    bronze.createOrReplaceTempView("bronze_typed")
    stored = store_clean_pings(store, raw)
    stored.createOrReplaceTempView("clean_pings")
    counts = [("bronze_typed", "view", spark.table("bronze_typed").count()),
              ("clean_pings", "view", spark.table("clean_pings").count())]
    counts += [(name, "table", rows) for name, rows in store_full_marts(store, stored, stamp)]
    return spark.createDataFrame(counts, "modelo string, materializacao string, registros bigint")


def store_days(store: TableStore, clean_pings: DataFrame) -> DataFrame:
    """Store the figures per day and vehicle that line and vehicle dimensions are rolled up from."""
    store.replace(marts.vehicle_days(clean_pings), "vehicle_days")
    return store.table("vehicle_days")


def store_full_marts(store: TableStore, stored: DataFrame, stamp: _dt.datetime) -> list[tuple[str, int]]:
    """Replace the four full marts and return their row counts."""
    days = store_days(store, stored)
    counts = []
    for name, mart, layout in (
        ("trips_full", marts.trips_full(stored, stamp),
         {"partition_by": ["data_viagem"], "cluster_by": ["data_viagem", "linha_brt", "codigo_veiculo"]}),
        ("lines_full", marts.lines_full_of(days, stamp), {}),
        ("vehicles_full", marts.vehicles_full_of(days, stamp), {}),
        ("hourly_full", marts.hourly_full(stored, stamp), {"partition_by": ["data_analise"]}),
    ):
        counts.append((name, store.replace(mart, name, descriptions=descriptions.of(name), **layout)))
    return counts


COMPACT_ORDER = ["lines_compact", "vehicles_compact", "trips_compact", "hourly_compact"]


def compact_marts_build(spark: SparkSession, clean_pings: DataFrame, store: TableStore) -> DataFrame:
    """Replace the four compact marts, in order, and report their row counts."""
    days = store_days(store, clean_pings)
    built = {
        "lines_compact": marts.lines_compact_of(days),
        "vehicles_compact": marts.vehicles_compact_of(days),
        "trips_compact": marts.trips_compact(clean_pings),
        "hourly_compact": marts.hourly_compact(clean_pings),
    }
    counts = [(name, store.replace(built[name], name, descriptions=descriptions.of(name))) for name in COMPACT_ORDER]
    return spark.createDataFrame(counts, "tabela string, registros bigint")


FULL_ORDER = ["trips_full", "lines_full", "vehicles_full", "hourly_full"]


def publish_marts(store: TableStore, clean_pings: DataFrame) -> DataFrame:
    """Store all eight marts under their names in the store's namespace and return their data dictionary:
    per table and column its type and description, the table's rows and those in which the column is not NULL."""
    spark = store.spark
    store_full_marts(store, clean_pings, build_time())
    compact_marts_build(spark, clean_pings, store)
    entries = []
    for name in FULL_ORDER + COMPACT_ORDER:
        table = spark.table(store.qualified(name))
        filled = table.agg(F.count(F.lit(1)).alias("registros"),
                           F.array(*[F.count(F.col(field.name)) for field in table.schema]).alias("preenchidos"))
        columns = F.array(*[F.struct(F.lit(field.name).alias("coluna"), F.lit(field.dataType.simpleString()).alias("tipo"),
                                     F.lit(field.metadata.get("comment")).alias("descricao")) for field in table.schema])
        entries.append(filled.select(F.lit(name).alias("tabela"), "registros",
                                     F.explode(F.arrays_zip(columns.alias("c"), F.col("preenchidos").alias("n"))).alias("e"))
                       .select("tabela", "e.c.coluna", "e.c.tipo", "e.c.descricao", "registros", F.col("e.n").alias("preenchidos")))
    return reduce(DataFrame.unionByName, entries)


class ValidationFailed(RuntimeError):
    pass


def check_min_rows(spark: SparkSession, checks: list[tuple], raise_on_fail: bool = False) -> DataFrame:
    """Row-count checks.  Each check is (id, layer, table name, loader, minimum),
    where ``loader`` returns the table's DataFrame.  A table that cannot be read
    gives ERROR with the message; a failed check only raises when asked."""
    out = []
    for check_id, layer, table, loader, minimum in checks:
        try:
            rows = loader().count()
            status, error = (PASS if rows >= minimum else FAIL), None
        except Exception as exc:
            rows, status, error = None, ERROR, str(exc)
        out.append((check_id, layer, table, status, rows, int(minimum), error))
    result = spark.createDataFrame(
        out, "regra_id bigint, camada string, tabela string, status string, registros bigint, "
             "minimo_esperado bigint, erro string")
    if raise_on_fail and any(r[3] != PASS for r in out):
        raise ValidationFailed(f"row-count checks failed: {[r[2] for r in out if r[3] != PASS]}")
    return result


LAYER_TABLES = {"raw": "raw_pings", "clean": "clean_pings"}


def validate_layers(spark: SparkSession, rules: DataFrame, layers: dict[str, DataFrame],
                    raise_on_fail: bool = False) -> DataFrame:
    """Run every ``min_rows`` rule against its layer's table."""
    wanted = rules.filter(F.col("tipo") == "min_rows").select("regra_id", "camada", "minimo").collect()
    checks = []
    for r in wanted:
        table = LAYER_TABLES.get(r["camada"], r["camada"])
        df = layers.get(r["camada"])
        loader = (lambda d=df: d) if df is not None else (lambda t=table: spark.table(t))
        checks.append((r["regra_id"], r["camada"], table, loader, int(r["minimo"] or 0)))
    return check_min_rows(spark, checks, raise_on_fail)


def land_payloads(spark: SparkSession, feed: DataFrame, landing_dir: str, quarantine_dir: str | None = None,
                  prefix: str = "gps") -> str | None:
    """Land the records of stored feed responses as one header CSV batch and
    store the responses that gave no records beside it, under the batch's
    name in ``quarantine_dir``.  Returns the batch path, or None for an empty
    load (then nothing is written)."""
    # The batch name comes from the responses' capture times, which needs no
    # JSON parsing; the bodies are parsed once, by the write itself.
    stamp = payloads.latest_capture_text(feed)
    load = feed.agg(F.sum(F.pmod(F.xxhash64("payload_id", "recebido_em"), F.lit(1_000_003)))).first()[0] or 0
    if quarantine_dir:
        batch = landing.landing_name(prefix, stamp, load)
        (payloads.payload_quarantine(feed).write.mode("overwrite")
         .parquet(f"{quarantine_dir.rstrip('/')}/{batch}"))
    return landing.write_landing(payloads.landing_records(feed), landing_dir, prefix, stamp=stamp, load=load)


def raw_pings(spark: SparkSession, landed: DataFrame, landing_dir: str | None) -> DataFrame:
    """Raw pings: the earlier landed pings plus every batch landed below
    ``landing_dir``, appended as they are (nothing deduplicates)."""
    base = landed.select(*RAW_COLUMNS)
    if not landing_dir:
        return base
    pattern = f"{landing_dir.rstrip('/')}/gps_*/gps_*.csv"
    if not session.matching_paths(spark, pattern):
        return base
    new = landing.read_landing(spark, pattern, recursive=False)
    return landing.accumulate_snapshots(new.select(*RAW_COLUMNS), base)


def batch_refresh(spark: SparkSession, landed: DataFrame, feed: DataFrame, store: TableStore,
                  raise_on_fail: bool = False) -> DataFrame:
    """The scheduled run: land stored responses, append them to raw pings,
    clean once, rebuild all eight marts and validate raw, clean and gold row
    counts.  Rerunning on the same input lands the same batch again under the
    same name, so no table changes."""
    landing_dir = f"{store.root.rstrip('/')}/landing"
    land_payloads(spark, feed, landing_dir, quarantine_dir=f"{store.root.rstrip('/')}/quarantine/payloads")
    raw = raw_pings(spark, landed, landing_dir)
    full_marts_build(spark, raw, store)
    stored = store.table("clean_pings").select(*CLEAN_COLUMNS)
    compact_marts_build(spark, stored, store)
    checks = [(1, "raw", "raw_pings", lambda: raw, 1),
              (2, "clean", "clean_pings", lambda: store.table("clean_pings"), 1)]
    checks += [(3 + i, "gold", name, (lambda n=name: store.table(n)), 1) for i, name in enumerate(COMPACT_ORDER)]
    result = check_min_rows(spark, checks, raise_on_fail)
    return result.select("camada", "tabela", "status", "registros", "minimo_esperado")
