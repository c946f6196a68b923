"""Structured Streaming jobs over landed pings and stored feed responses.

Sources are file streams (Parquet tables or folders of Parquet files); every
query keeps its progress in a checkpoint folder, so a restart resumes after
the last committed micro-batch.  Sinks are idempotent per micro-batch:

* append-style sinks write each batch under its batch id with dynamic
  partition overwrite, so a replayed batch replaces its own rows;
* per-date refreshes store clean pings under (event date, batch id) and
  rebuild the touched dates from everything stored for them, so late rows
  (even days late) update their own date and nothing is dropped;
* tables without a date (lines and vehicles) are rolled up from stored figures
  per day, and ten-minute capture batches from stored counts per window and
  vehicle, so a batch reads its own dates and small rows only, and no state
  grows with the history;
* the latest state per vehicle uses Spark's state store with no watermark, so
  no row is ever dropped as late, and upserts the changed keys into a table.

``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``; the
defaults are the production cadence, and ``{"availableNow": True}`` processes
everything available and stops.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota import session
from frota.functions.times import parse_time_lenient
from frota.operators import analytics, clean, marts, quality
from frota.plans.refresh import DateRefresh, MartSpec
from frota.plans.store import TableStore
from frota.schemas import LANDED_SCHEMA, RAW_COLUMNS
from frota.sources import landing, payloads

# Columns of the stored clean table as the streaming clean job reports them.
CLEAN_STREAM_COLUMNS = ["id_registro", "codigo_veiculo", "placa_veiculo", "linha_brt", "data_hora_gps",
                        "data_hora_captura", "latitude", "longitude", "velocidade_kmh", "data_gps", "hora_gps"]

EVERY_MINUTE = {"processingTime": "1 minute"}
EVERY_FIVE_MINUTES = {"processingTime": "5 minutes"}
EVERY_TEN_MINUTES = {"processingTime": "10 minutes"}

FEED_SCHEMA = "payload_id bigint, fonte string, capturado_em string, recebido_em timestamp, corpo string"


def _read_stream(spark: SparkSession, schema, source: str, max_files: int | None, file_glob: str | None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def read_landed_stream(spark: SparkSession, source: str, max_files: int | None = None,
                       file_glob: str | None = None) -> DataFrame:
    """Landed pings arriving as Parquet files in folder ``source`` (optionally
    only files whose name matches ``file_glob``)."""
    return _read_stream(spark, LANDED_SCHEMA, source, max_files, file_glob)


def read_feed_stream(spark: SparkSession, source: str, max_files: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """Stored feed responses arriving as Parquet files in folder ``source``."""
    return _read_stream(spark, FEED_SCHEMA, source, max_files, file_glob)


def _run(stream: DataFrame, checkpoint: str, handler, trigger: dict, output_mode: str = "append",
         name: str | None = None):
    writer = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
              .outputMode(output_mode).trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _finish(query, wait: bool) -> None:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


# --------------------------------------------------------------------------- landing


DEV_SOURCE = "desenvolvimento"


def stream_ingest(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                  file_glob: str | None = None,
                  trigger: dict | None = None, dev_trigger: dict | None = None, wait: bool = True):
    """Land stored feed responses continuously: header CSV batches under
    ``landing/`` (production) and ``landing_dev/`` (development collector),
    plus a Parquet copy with response id and source.

    Two queries, one per collector, each with its own cadence and checkpoint.
    A batch is written under its batch id, so a replay overwrites itself, and
    an empty batch writes nothing.
    """
    queries = []
    for fonte, prefix, trig in (("producao", "landing", trigger or EVERY_MINUTE),
                                (DEV_SOURCE, "landing_dev", dev_trigger or EVERY_FIVE_MINUTES)):
        feed = read_feed_stream(spark, source, max_files, file_glob)
        feed = feed.filter(F.col("fonte") == DEV_SOURCE) if fonte == DEV_SOURCE else feed.filter(
            F.col("fonte") != DEV_SOURCE)

        def land(batch: DataFrame, batch_id: int, prefix=prefix) -> None:
            records = payloads.landing_records(batch, with_source=True).persist()
            try:
                if records.isEmpty():
                    return
                landing.write_landing(records, f"{root}/{prefix}/lote={batch_id}")
                (records.withColumn("lote", F.lit(batch_id)).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("lote")
                 .parquet(f"{root}/records/{prefix}"))
            finally:
                records.unpersist()

        queries.append(_run(feed, f"{root}/_checkpoints/ingest_{prefix}", land, trig))
    for q in queries:
        _finish(q, wait)
    return queries


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    cols = ["payload_id", "fonte"] + RAW_COLUMNS
    parts = []
    for prefix in ("landing", "landing_dev"):
        if session.matching_paths(spark, f"{root}/records/{prefix}"):
            parts.append(spark.read.parquet(f"{root}/records/{prefix}").select(*cols))
    if not parts:
        return spark.createDataFrame([], payloads.landing_records(
            spark.createDataFrame([], FEED_SCHEMA), with_source=True).schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- clean pings and date refreshes


def stream_clean_pings(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                       file_glob: str | None = None,
                       trigger: dict | None = None, wait: bool = True):
    """Clean the landed ping stream into the stored clean table, under event
    date and batch id."""
    refresh = DateRefresh(TableStore(spark, root), {})
    stream = read_landed_stream(spark, source, max_files, file_glob)

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh.apply(str(batch_id), batch)

    q = _run(stream, f"{root}/_checkpoints/clean", handle, trigger or EVERY_MINUTE)
    _finish(q, wait)
    return refresh


def _date_refresh_stream(spark: SparkSession, source: str, root: str, builders: dict, checkpoint_name: str,
                         max_files: int | None, file_glob: str | None, trigger: dict, wait: bool) -> DateRefresh:
    refresh = DateRefresh(TableStore(spark, root), builders)
    stream = read_landed_stream(spark, source, max_files, file_glob)

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh.apply(str(batch_id), batch)

    q = _run(stream, f"{root}/_checkpoints/{checkpoint_name}", handle, trigger)
    _finish(q, wait)
    return refresh


def stream_hourly_refresh(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                          file_glob: str | None = None,
                          trigger: dict | None = None, wait: bool = True) -> DateRefresh:
    """Keep the compact hourly table equal to a batch rebuild: every batch
    rebuilds the dates its pings touch from all pings stored for them."""
    specs = {"hourly_compact": MartSpec(marts.hourly_compact, "data_gps")}
    return _date_refresh_stream(spark, source, root, specs,
                                "hourly", max_files, file_glob, trigger or EVERY_TEN_MINUTES, wait)


def stream_trips_refresh(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                         file_glob: str | None = None,
                         trigger: dict | None = None, wait: bool = True) -> DateRefresh:
    """Keep the full trip table current: every batch rebuilds the dates its
    pings touch from all stored pings of those dates, so a trip that gains
    pings later passes its filter then."""
    specs = {"trips_full": MartSpec(marts.trips_full, "data_viagem")}
    return _date_refresh_stream(spark, source, root, specs,
                                "trips", max_files, file_glob, trigger or EVERY_TEN_MINUTES, wait)


DATED_MARTS = {
    "trips_full": MartSpec(marts.trips_full, "data_viagem"),
    "hourly_full": MartSpec(marts.hourly_full, "data_analise"),
    "trips_compact": MartSpec(marts.trips_compact, "data_viagem"),
    "hourly_compact": MartSpec(marts.hourly_compact, "data_gps"),
}
WHOLE_MARTS = {
    "lines_full": marts.lines_full_of, "vehicles_full": marts.vehicles_full_of,
    "lines_compact": marts.lines_compact_of, "vehicles_compact": marts.vehicles_compact_of,
}
FULL_MARTS = {"trips": "trips_full", "lines": "lines_full", "vehicles": "vehicles_full", "hourly": "hourly_full"}


def marts_refresh(store: TableStore, names: Iterable[str] = (*DATED_MARTS, *WHOLE_MARTS)) -> DateRefresh:
    """Refresh of the named marts: those with a date are rebuilt for the dates a load touches, the others in full."""
    return DateRefresh(store, {name: DATED_MARTS[name] for name in names if name in DATED_MARTS},
                       {name: WHOLE_MARTS[name] for name in names if name in WHOLE_MARTS})


def stream_marts(spark: SparkSession, source: str, root: str, names: Iterable[str] = (*DATED_MARTS, *WHOLE_MARTS),
                 max_files: int | None = None, file_glob: str | None = None,
                 trigger: dict | None = None, wait: bool = True) -> DateRefresh:
    """Keep the named marts equal to a batch rebuild, all from the stored clean pings."""
    refresh = marts_refresh(TableStore(spark, root), names)

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh.apply(str(batch_id), batch)

    stream = read_landed_stream(spark, source, max_files, file_glob)
    _finish(_run(stream, f"{root}/_checkpoints/marts", handle, trigger or EVERY_TEN_MINUTES), wait)
    return refresh


def stream_gold_checks(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                       file_glob: str | None = None, trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Check the full marts after each refresh and store the failing values under the batch.

    Returns the summary of the last refresh.  A replayed batch replaces its own failures.
    """
    refresh = marts_refresh(TableStore(spark, root), FULL_MARTS.values())
    path = f"{root}/gold_failures"

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh.apply(str(batch_id), batch)
        _, failures = quality.gold_checks({key: refresh.table(name) for key, name in FULL_MARTS.items()})
        (failures.withColumn("lote", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("lote").parquet(path))

    stream = read_landed_stream(spark, source, max_files, file_glob)
    _finish(_run(stream, f"{root}/_checkpoints/gold_checks", handle, trigger or EVERY_TEN_MINUTES), wait)
    last = refresh.loads().agg(F.max(F.col("carga").cast("long"))).first()[0]
    failures = spark.createDataFrame([], quality.VIOLATION_SCHEMA)
    if session.matching_paths(spark, f"{path}/lote={last}"):
        failures = spark.read.schema(f"{quality.VIOLATION_SCHEMA}, lote bigint").parquet(path).where(F.col("lote") == last)
    return quality.summarize(quality.gold_rules(spark), failures).select(
        F.col("camada").alias("tabela"), "coluna", "tipo", "falhas", "linhas_com_falha", "status")


def stream_geofence_alerts(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                           file_glob: str | None = None, trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Keep a table of alerts for vehicles that leave the city, closed when they return.

    Each vehicle's stretches inside and outside are stored by date, and a batch
    makes anew only those of the dates it touches.  The alerts are joined from
    these stretches, so a late ping also splits, joins or removes earlier
    alerts.  A replayed batch gives the same table.
    """
    store = TableStore(spark, root)
    refresh = DateRefresh(store, {"city_stretches": MartSpec(quality.city_stretches, "data_gps")})

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh.apply(str(batch_id), batch)
        store.replace(quality.geofence_alerts(refresh.table("city_stretches")), "geofence_alerts")

    stream = read_landed_stream(spark, source, max_files, file_glob)
    _finish(_run(stream, f"{root}/_checkpoints/geofence_alerts", handle, trigger or EVERY_MINUTE), wait)
    if store.exists("geofence_alerts"):
        return store.table("geofence_alerts")
    return quality.geofence_alerts(refresh.table("city_stretches"))


# Pings that a row of each mart stands for.
PINGS_OF = {"trips_full": "total_registros_gps", "hourly_full": "total_registros_gps", "lines_compact": "total_viagens"}


def stream_scheduled_run(spark: SparkSession, landed: DataFrame, source: str, root: str, max_files: int | None = None,
                         file_glob: str | None = None, trigger: dict | None = None, wait: bool = True) -> DateRefresh:
    """The whole refresh as a standing stream: land new feed responses, append them to raw pings, clean, rebuild the marts.

    ``landed``, the history, is applied once, before the first batch.
    """
    refresh = marts_refresh(TableStore(spark, root))
    raw_path = refresh.store.partitioned_path("raw_pings")

    def add(name: str, rows: DataFrame) -> None:
        (rows.select(*RAW_COLUMNS).withColumn("carga", F.lit(name)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("carga").parquet(raw_path))
        refresh.apply(name, rows)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = payloads.landing_records(batch)
        landing.write_landing(records, f"{root}/landing/lote={batch_id}")
        add(str(batch_id), records)

    if refresh.loads().where(F.col("carga") == "history").isEmpty():
        add("history", landed)
    feed = read_feed_stream(spark, source, max_files, file_glob)
    _finish(_run(feed, f"{root}/_checkpoints/scheduled_run", handle, trigger or EVERY_TEN_MINUTES), wait)
    return refresh


def scheduled_tables(refresh: DateRefresh) -> DataFrame:
    """Rows of each stored table and the pings that they account for."""
    raw = refresh.spark.read.parquet(refresh.store.partitioned_path("raw_pings"))
    tables = {"raw_pings": (raw, F.lit(1)), "clean_pings": (refresh.stored_clean(), F.lit(1))}
    for name in (*DATED_MARTS, *WHOLE_MARTS):
        tables[name] = refresh.table(name), F.col(PINGS_OF.get(name, "total_registros"))
    counts = [rows.agg(F.lit(name).alias("tabela"), F.count(F.lit(1)).alias("linhas"),
                       F.coalesce(F.sum(pings), F.lit(0)).cast("long").alias("registros")) for name, (rows, pings) in tables.items()]
    return reduce(DataFrame.unionByName, counts)


# --------------------------------------------------------------------------- stateful aggregates with upserts


def upsert(store: TableStore, name: str, updates: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``keys`` present in ``updates`` and keep the others."""
    if store.exists(name):
        kept = store.table(name).join(updates.select(*keys), keys, "left_anti")
        merged = kept.unionByName(updates.select(*kept.columns))
    else:
        merged = updates
    store.replace(merged, name)


def _upsert_stream(stream: DataFrame, store: TableStore, name: str, keys: list[str], checkpoint: str,
                   trigger: dict, wait: bool):
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(store, name, batch, keys)

    q = _run(stream, checkpoint, handle, trigger, output_mode="update")
    _finish(q, wait)
    return q


def capture_counts(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Rows and event span per ten-minute window of capture time and vehicle (trimmed code)."""
    rows = raw.select(F.window(parse_time_lenient(F.col("timestamp_captura")), "10 minutes")["start"].alias("janela_inicio"),
                      F.btrim(F.col("codigo"), F.lit(" ")).alias("codigo"),
                      parse_time_lenient(F.col("dataHora")).alias("evento"), *keep)
    return (rows.filter(F.col("janela_inicio").isNotNull()).groupBy("janela_inicio", "codigo", *keep)
            .agg(F.count(F.lit(1)).alias("registros"), F.min("evento").alias("primeiro_evento"), F.max("evento").alias("ultimo_evento"))
            .withColumn("data_captura", F.to_date("janela_inicio")).hint("rebalance", "data_captura"))


def capture_batches(counts: DataFrame) -> DataFrame:
    """One row per ten-minute window: rows, distinct vehicles and event span."""
    grouped = counts.groupBy("data_captura", "janela_inicio").agg(
        F.sum("registros").alias("registros"), F.count_distinct("codigo").alias("veiculos"),
        F.min("primeiro_evento").alias("primeiro_evento"), F.max("ultimo_evento").alias("ultimo_evento"))
    return grouped.select("janela_inicio", (F.col("janela_inicio") + F.expr("INTERVAL 10 MINUTES")).alias("janela_fim"),
                          "registros", "veiculos", "primeiro_evento", "ultimo_evento", "data_captura")


def stream_capture_batches(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                           file_glob: str | None = None,
                           trigger: dict | None = None, wait: bool = True) -> DateRefresh:
    """Ten-minute capture batches, exact for rows that arrive at any time.

    Counts per window and vehicle are stored by date, and the windows of the
    dates that a batch touches are made anew from them: nothing is held in
    memory between batches, however long the stream runs.
    """
    refresh = DateRefresh(TableStore(spark, root), {"capture_batches": MartSpec(capture_batches, "data_captura")},
                          prepare=capture_counts, date_col="data_captura")

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh.apply(str(batch_id), batch)

    stream = read_landed_stream(spark, source, max_files, file_glob)
    _finish(_run(stream, f"{root}/_checkpoints/capture_batches", handle, trigger or EVERY_TEN_MINUTES), wait)
    return refresh


def stream_line_dimension(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                          file_glob: str | None = None,
                          trigger: dict | None = None, wait: bool = True) -> DateRefresh:
    """Compact line dimension kept exact over the whole history, every minute."""
    return stream_marts(spark, source, root, ["lines_compact"], max_files, file_glob, trigger or EVERY_MINUTE, wait)


def stream_latest_state(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                        file_glob: str | None = None,
                        trigger: dict | None = None, wait: bool = True) -> TableStore:
    """Live fleet state: the latest ping per raw vehicle code by event time,
    then capture time, merged into the state table by code.  An older late
    row never replaces newer state, because the state keeps the maximum."""
    store = TableStore(spark, root)
    stream = read_landed_stream(spark, source, max_files, file_glob)
    rows = (stream.filter(F.col("codigo").isNotNull())
            .withColumn("evento", parse_time_lenient(F.col("dataHora"))).filter(F.col("evento").isNotNull())
            .withColumn("captura", parse_time_lenient(F.col("timestamp_captura"))))
    _upsert_stream(analytics.latest_state(rows), store, "latest_state", ["codigo"],
                   f"{root}/_checkpoints/latest_state", trigger or EVERY_MINUTE, wait)
    return store

