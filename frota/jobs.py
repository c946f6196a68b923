"""One entry point per published query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.  Each
entry reads what it needs, runs the library on it and returns the result
lazily where it can; jobs whose purpose is to write tables write below the
shared folder (``spark.checkpoint.dir``) and return a summary of what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota import session
from frota.operators import analytics, clean, identity, marts, quality, reports, service, travel
from frota.plans import builds, refresh
from frota.plans.store import TableStore
from frota.schemas import CLEAN_COLUMNS
from frota.sources import backfill, landing, payloads, tables
from frota.streaming import jobs as streams


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.landed_pings(spark, data_dir)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.feed_payloads(spark, data_dir)


def _stored_clean(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """Clean pings and their file's modification time, stored once for each state of the landed pings.

    The raw table is read, parsed and checked whole when they are stored, so a
    time text that does not parse fails every job that needs clean pings.
    """
    landed = _landed(spark, data_dir)
    store = _store(spark, "clean_pings", data_dir)
    name = "clean_pings_" + session.content_mark(spark, tables.table_path(data_dir, "landed_pings"))
    if rebuild or not store.exists(name):
        return builds.store_clean_pings(store, landed, name, keep=["modificado_em"])
    return store.table(name).select(*CLEAN_COLUMNS, "modificado_em")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_clean(spark, data_dir).select(*CLEAN_COLUMNS)


def bronze_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw pings, published as the ``bronze_typed`` view."""
    session.prepare(spark)
    view = clean.bronze_typed(_landed(spark, data_dir))
    view.createOrReplaceTempView("bronze_typed")
    return spark.table("bronze_typed")


def clean_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pings that the clean layer drops, stored as a quarantine table."""
    session.prepare(spark)
    store = _store(spark, "clean_rejects", data_dir)
    store.replace(clean.clean_rejects(_landed(spark, data_dir)), "clean_rejects")
    return store.table("clean_rejects")


def dedupe_clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedupe_clean_pings(_clean(spark, data_dir))


def trips_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.trips_compact(_clean(spark, data_dir))


def lines_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.lines_compact(_clean(spark, data_dir))


def vehicles_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.vehicles_compact(_clean(spark, data_dir))


def hourly_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.hourly_compact(_clean(spark, data_dir))


def trips_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full trip fact, stored partitioned by day and clustered by line, then vehicle."""
    trips = marts.trips_full(_clean(spark, data_dir))
    store = _store(spark, "trips_full", data_dir)
    store.replace(trips, "trips_full", partition_by=["data_viagem"],
                  cluster_by=["data_viagem", "linha_brt", "codigo_veiculo"])
    return store.table("trips_full").select(*trips.columns)


def lines_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.lines_full(_clean(spark, data_dir))


def vehicles_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.vehicles_full(_clean(spark, data_dir))


def hourly_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full hourly metrics, stored partitioned by day."""
    hourly = marts.hourly_full(_clean(spark, data_dir))
    store = _store(spark, "hourly_full", data_dir)
    store.replace(hourly, "hourly_full", partition_by=["data_analise"])
    return store.table("hourly_full").select(*hourly.columns)


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.line_report(_clean(spark, data_dir))


def lines_with_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    pings = _clean(spark, data_dir)
    return reports.lines_with_trips(marts.lines_compact(pings), marts.trips_compact(pings))


# --------------------------------------------------------------------------- stored layers and builds


def _store(spark: SparkSession, job: str, data_dir: str) -> TableStore:
    """The job's tables for this input; a new run replaces them."""
    return TableStore(spark, session.job_dir(spark, job, data_dir))


def clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pings, written anew (partitioned by event date) for every mart and report to read."""
    return _stored_clean(spark, data_dir, rebuild=True).select(*CLEAN_COLUMNS)


def full_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    store = _store(spark, "full_marts_build", data_dir)
    return builds.full_marts_build(spark, _landed(spark, data_dir), store)


def compact_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    store = _store(spark, "compact_marts_build", data_dir)
    return builds.compact_marts_build(spark, _clean(spark, data_dir), store)


def mart_catalog(spark: SparkSession, data_dir: str, schema: str = "brt_marts") -> DataFrame:
    """All eight marts as tables of the catalog schema ``schema``, with described columns; returns their data dictionary."""
    store = TableStore(spark, session.job_dir(spark, "mart_catalog", data_dir), schema)
    return builds.publish_marts(store, _clean(spark, data_dir))


def validate_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    raw = _landed(spark, data_dir)
    layers = {"raw": raw, "clean": _clean(spark, data_dir)}
    return builds.validate_layers(spark, tables.check_rules(spark, data_dir), layers)


def batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    store = _store(spark, "batch_refresh", data_dir)
    return builds.batch_refresh(spark, _landed(spark, data_dir),
                                _feed(spark, data_dir), store)


# --------------------------------------------------------------------------- feed responses


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return payloads.payload_flatten(_feed(spark, data_dir))


def land_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed's records as a header CSV batch; returns the landed records."""
    session.prepare(spark)
    feed = _feed(spark, data_dir)
    root = session.new_run_dir(spark, "land_payloads")
    builds.land_payloads(spark, feed, f"{root}/landing", quarantine_dir=f"{root}/quarantine")
    return payloads.landing_records(feed)


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return payloads.payload_quarantine(_feed(spark, data_dir))


def payload_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return payloads.payload_schema_audit(_feed(spark, data_dir))


def normalize_mixed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture times read from mixed formats; rejected texts are also stored."""
    session.prepare(spark)
    result = payloads.normalize_mixed_times(_feed(spark, data_dir))
    rejects = session.new_run_dir(spark, "normalize_mixed_times")
    result.filter("rejeitado").write.mode("errorifexists").parquet(f"{rejects}/rejects")
    return result


# --------------------------------------------------------------------------- landing CSV files


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return landing.csv_scan(tables.landing_csv(spark, data_dir))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed and short landing records; also stored as a quarantine table."""
    session.prepare(spark)
    result = landing.csv_quarantine(tables.landing_csv(spark, data_dir))
    out = session.new_run_dir(spark, "csv_quarantine")
    result.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return result


def csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends flawless landing files to raw pings and reports every file."""
    session.prepare(spark)
    out = session.new_run_dir(spark, "csv_strict_load")
    return landing.strict_load(tables.landing_csv(spark, data_dir), f"{out}/raw_pings")


def outage_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of the production feed and what fills them.

    The recovered records are stored anew in each run, and the view
    ``raw_pings`` appends them to the landed pings, so none is there twice.
    """
    landed = _landed(spark, data_dir)
    store = _store(spark, "outage_backfill", data_dir)
    store.replace(backfill.outages(landed), "outages")
    gaps = store.table("outages")
    store.replace(backfill.recovered_pings(gaps, tables.landing_csv(spark, data_dir)), "recovered_pings")
    recovered = store.table("recovered_pings")
    landing.accumulate_snapshots(recovered.drop("inicio"), landed).createOrReplaceTempView("raw_pings")
    return backfill.outage_report(gaps, recovered)


# --------------------------------------------------------------------------- data-quality checks


def _check_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = _landed(spark, data_dir)
    return {"raw": clean.bronze_typed(raw), "clean": _clean(spark, data_dir)}


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing values of every declared raw and clean check; also stored."""
    session.prepare(spark)
    rules = tables.check_rules(spark, data_dir)
    failures = quality.check_violations(rules, _check_layers(spark, data_dir))
    out = session.new_run_dir(spark, "check_violations")
    failures.write.mode("errorifexists").parquet(f"{out}/failures")
    return spark.read.parquet(f"{out}/failures")


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary per declared raw and clean check, derived from the stored failures."""
    session.prepare(spark)
    rules = tables.check_rules(spark, data_dir)
    failures = quality.check_violations(rules, _check_layers(spark, data_dir))
    out = session.new_run_dir(spark, "check_suite")
    failures.write.mode("errorifexists").parquet(f"{out}/failures")
    return quality.check_suite(rules, spark.read.parquet(f"{out}/failures"))


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the four full marts as a build stores them (clean
    pings written once, each mart read back); failing values are stored."""
    store = _store(spark, "gold_checks", data_dir)
    builds.full_marts_build(spark, _landed(spark, data_dir), store)
    _, failures = quality.gold_checks({
        "trips": store.table("trips_full"), "lines": store.table("lines_full"),
        "vehicles": store.table("vehicles_full"), "hourly": store.table("hourly_full")})
    store.replace(failures, "gold_check_failures")
    rules = quality.gold_rules(spark)
    return quality.summarize(rules, store.table("gold_check_failures")).select(
        F.col("camada").alias("tabela"), "coluna", "tipo", "falhas", "status")


def check_geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_geofence(_clean(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return quality.table_profile(_landed(spark, data_dir))


# --------------------------------------------------------------------------- reports


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return analytics.load_summary(_landed(spark, data_dir))


def capture_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return analytics.capture_lag_report(_landed(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest landing file; the kept/dropped report is stored beside them."""
    session.prepare(spark)
    kept, report = analytics.latest_snapshot(_landed(spark, data_dir))
    out = session.new_run_dir(spark, "latest_snapshot")
    report.write.mode("errorifexists").parquet(f"{out}/report")
    return kept


def vehicle_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return analytics.vehicle_latest_state(_landed(spark, data_dir))


def vehicle_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot versions per vehicle code, stored as a snapshot table."""
    session.prepare(spark)
    history = analytics.vehicle_state_history(_landed(spark, data_dir))
    store = _store(spark, "vehicle_state_history", data_dir)
    store.replace(history, "vehicle_snapshots")
    return store.table("vehicle_snapshots")


def repeated_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.repeated_captures(_clean(spark, data_dir))


def plate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.plate_conflicts(_clean(spark, data_dir))


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trailing_window(_clean(spark, data_dir))


def hourly_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_local_time(_clean(spark, data_dir))


def vehicle_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollup, written partitioned by date and read back."""
    rollup = analytics.vehicle_daily_rollup(_clean(spark, data_dir))
    store = _store(spark, "vehicle_daily_rollup", data_dir)
    store.replace(rollup.hint("rebalance", "data_gps"), "vehicle_daily_rollup", partition_by=["data_gps"])
    return store.table("vehicle_daily_rollup").select(*rollup.columns)


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.route_changes(_clean(spark, data_dir))


def line_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.line_hourly_metrics(_clean(spark, data_dir))


def day_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.day_type_profile(_clean(spark, data_dir))


def trip_duration_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trip_duration_mix(marts.trips_full(_clean(spark, data_dir)))


def fleet_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fleet_class_summary(marts.vehicles_full(_clean(spark, data_dir)))


def speed_band_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.speed_band_by_line(_clean(spark, data_dir))


def geofence_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.geofence_by_line(_clean(spark, data_dir))


def daily_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_fleet_summary(_clean(spark, data_dir))


def approx_hourly_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_hourly_fleet(_clean(spark, data_dir))


def approx_line_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_line_fleet(_clean(spark, data_dir))


def line_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.line_speed_percentiles(_clean(spark, data_dir))


def fleet_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    session.shared_dir(spark)
    return identity.fleet_identity_groups(_clean(spark, data_dir))


def vehicle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.vehicle_runs(_clean(spark, data_dir))


def hourly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.hourly_restatements(_stored_clean(spark, data_dir))


def line_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.line_bunching(_clean(spark, data_dir))


def service_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.service_shortfalls(_clean(spark, data_dir))


def speed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.speed_map(_clean(spark, data_dir))


def waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.waiting_times(_clean(spark, data_dir))


def line_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.line_scorecard(_clean(spark, data_dir))


def engine_idling(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.engine_idling(_clean(spark, data_dir))


def mileage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.mileage_audit(_clean(spark, data_dir))


def travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.travel_times(_clean(spark, data_dir))


def arrival_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.arrival_forecast(_clean(spark, data_dir))


def stop_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.stop_places(_clean(spark, data_dir))


# --------------------------------------------------------------------------- layouts and refreshes


def calendar_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pings stored under year/month/day/hour folders; rows per folder."""
    pings = _clean(spark, data_dir)
    root = session.new_run_dir(spark, "calendar_partitions")
    return refresh.calendar_partitions(pings, f"{root}/pings", grain="hour")


def landing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    store = _store(spark, "landing_refresh", data_dir)
    return refresh.landing_refresh(store, _landed(spark, data_dir), _feed(spark, data_dir))


INCREMENTAL_TRIP_COLUMNS = [
    "id_viagem", "codigo_veiculo", "placa_veiculo", "linha_brt", "sentido_trajeto", "descricao_trajeto",
    "data_viagem", "hora_viagem", "total_registros_gps", "duracao_minutos", "velocidade_media",
    "distancia_percorrida_km", "classificacao_duracao",
]


def incremental_trips_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip table kept current as landing files arrive, rebuilding only the dates they touch.

    Files recorded by an earlier run are not applied again; all new ones are
    applied together.
    """
    session.prepare(spark)
    trips = refresh.trips_refresh(_store(spark, "incremental_trips_merge", data_dir))
    refresh.merge_loads(trips, _landed(spark, data_dir))
    return trips.table("trips_full").select(*INCREMENTAL_TRIP_COLUMNS)


# --------------------------------------------------------------------------- streams over the stored tables

AVAILABLE_NOW = {"availableNow": True}


def _stream_root(spark: SparkSession, job: str) -> str:
    session.prepare(spark)
    return session.new_run_dir(spark, job)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "stream_ingest")
    streams.stream_ingest(spark, tables.stream_path(data_dir, "feed_payloads"), root,
                          trigger=AVAILABLE_NOW, dev_trigger=AVAILABLE_NOW)
    return streams.landed_records(spark, root)


def stream_capture_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "stream_capture_batches")
    store = streams.stream_capture_batches(spark, tables.stream_path(data_dir, "landed_pings"), root,
                                           trigger=AVAILABLE_NOW)
    return store.table("capture_batches").drop("data_captura")


def stream_clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "stream_clean_pings")
    stored = streams.stream_clean_pings(spark, tables.stream_path(data_dir, "landed_pings"), root,
                                        trigger=AVAILABLE_NOW)
    return stored.stored_clean().select(*streams.CLEAN_STREAM_COLUMNS)


def stream_hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "stream_hourly_refresh")
    stored = streams.stream_hourly_refresh(spark, tables.stream_path(data_dir, "landed_pings"), root,
                                           trigger=AVAILABLE_NOW)
    return stored.table("hourly_compact").select(*marts.hourly_compact_columns())


def stream_trips_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "stream_trips_refresh")
    stored = streams.stream_trips_refresh(spark, tables.stream_path(data_dir, "landed_pings"), root,
                                          trigger=AVAILABLE_NOW)
    return stored.table("trips_full").select(*[c for c in INCREMENTAL_TRIP_COLUMNS if c != "id_viagem"])


def stream_line_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "stream_line_dimension")
    store = streams.stream_line_dimension(spark, tables.stream_path(data_dir, "landed_pings"), root,
                                          trigger=AVAILABLE_NOW)
    return store.table("lines_compact")


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "stream_latest_state")
    store = streams.stream_latest_state(spark, tables.stream_path(data_dir, "landed_pings"), root,
                                        trigger=AVAILABLE_NOW)
    return store.table("latest_state")


def _streamed_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    root = _stream_root(spark, f"stream_{name}")
    stored = streams.stream_marts(spark, tables.stream_path(data_dir, "landed_pings"), root, [name], trigger=AVAILABLE_NOW)
    return stored.table(name).drop("dbt_updated_at")


def stream_hourly_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_mart(spark, data_dir, "hourly_full")


def stream_lines_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_mart(spark, data_dir, "lines_full")


def stream_vehicles_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_mart(spark, data_dir, "vehicles_full")


def stream_trips_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_mart(spark, data_dir, "trips_compact")


def stream_vehicles_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_mart(spark, data_dir, "vehicles_compact")


def stream_gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "stream_gold_checks")
    return streams.stream_gold_checks(spark, tables.stream_path(data_dir, "landed_pings"), root, trigger=AVAILABLE_NOW)


def stream_geofence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "stream_geofence_alerts")
    return streams.stream_geofence_alerts(spark, tables.stream_path(data_dir, "landed_pings"), root, trigger=AVAILABLE_NOW)


def stream_scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies what is new since the last run and reports the stored tables, which keep their place."""
    session.prepare(spark)
    root = session.job_dir(spark, "stream_scheduled_run", data_dir)
    stored = streams.stream_scheduled_run(spark, _landed(spark, data_dir), tables.stream_path(data_dir, "feed_payloads"), root,
                                          trigger=AVAILABLE_NOW)
    return streams.scheduled_tables(stored)
