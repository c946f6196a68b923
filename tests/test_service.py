"""Service reports against reference SQL; strict loads; streams that keep marts and their checks current."""

import pytest

from frota import jobs
from frota.operators import marts, service_sql
from frota.operators.clean import clean_pings
from frota.sources import landing, tables
from frota.streaming import jobs as streams
from tests.compare import assert_same, duck

REPORTS = [
    (jobs.vehicle_runs, service_sql.VEHICLE_RUNS_SQL),
    (jobs.line_bunching, service_sql.LINE_BUNCHING_SQL),
    (jobs.service_shortfalls, service_sql.SERVICE_SHORTFALLS_SQL),
    (jobs.speed_map, service_sql.SPEED_MAP_SQL),
    (jobs.hourly_restatements, service_sql.HOURLY_RESTATEMENTS_SQL),
    (jobs.waiting_times, service_sql.WAITING_TIMES_SQL),
    (jobs.line_scorecard, service_sql.LINE_SCORECARD_SQL),
    (jobs.engine_idling, service_sql.ENGINE_IDLING_SQL),
    (jobs.mileage_audit, service_sql.MILEAGE_AUDIT_SQL),
    (jobs.travel_times, service_sql.TRAVEL_TIMES_SQL),
    (jobs.stream_geofence_alerts, service_sql.GEOFENCE_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, which, job, sql, sf001, odd_dir):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    assert_same(job(spark, data_dir), duck(data_dir, sql), rel=1e-7, abs_=1e-7)


def test_strict_load_refuses_whole_files(spark, tmp_path):
    header = ",".join(landing.RAW_COLUMNS)
    good = "A1,P1,10,-22.9,-43.2,2026-01-01 10:00:00,10.5,1,I,r,1.0,N,L,50,30,2026-01-01 10:00:05"
    files = spark.createDataFrame(
        [("good", f"{header}\n{good}\n{good}\n"), ("short", f"{header}\n{good}\nA1,P1\n"), ("header", f"{header}\n"), ("empty", "")],
        "arquivo string, conteudo string")
    got = {row.arquivo: tuple(row)[1:] for row in landing.strict_load(files, str(tmp_path / "raw")).collect()}
    assert got == {"good": (2, 0, True, 2), "short": (2, 1, False, 0), "header": (0, 0, True, 0), "empty": (0, 0, True, 0)}
    raw = spark.read.parquet(str(tmp_path / "raw"))
    assert raw.count() == 2 and raw.first().linha == "10" and {row.arquivo for row in raw.collect()} == {"good"}


def test_marts_stay_equal_to_a_rebuild_after_late_rows(spark, sf0001, tmp_path):
    landed = tables.landed_pings(spark, sf0001)
    source, root = str(tmp_path / "source"), str(tmp_path / "tables")
    names = ["hourly_full", "lines_full", "vehicles_full", "trips_compact", "vehicles_compact"]
    late = landed.where("hash(arquivo) % 3 = 0")
    for rows in (landed.exceptAll(late), late):
        rows.coalesce(1).write.mode("append").parquet(source)
        refresh = streams.stream_marts(spark, source, root, names, trigger={"availableNow": True})
    pings = clean_pings(landed)
    for name in names:
        expected = getattr(marts, name)(pings).drop("dbt_updated_at")
        assert_same(refresh.table(name).drop("dbt_updated_at"), expected.toPandas(), rel=1e-9, abs_=1e-9)


def test_alerts_follow_late_pings_and_replays(spark, sf0001, tmp_path):
    landed = tables.landed_pings(spark, sf0001)
    source, root = str(tmp_path / "source"), str(tmp_path / "tables")
    late = landed.where("hash(arquivo) % 3 = 0")
    for rows in (landed.exceptAll(late), late, landed.limit(0)):
        rows.coalesce(1).write.mode("append").parquet(source)
        alerts = streams.stream_geofence_alerts(spark, source, root, trigger={"availableNow": True})
    assert_same(alerts, duck(sf0001, service_sql.GEOFENCE_ALERTS_SQL))


def test_streamed_gold_checks_equal_the_stored_ones(spark, sf0001):
    got = jobs.stream_gold_checks(spark, sf0001).collect()
    expected = {tuple(row) for row in jobs.gold_checks(spark, sf0001).collect()}
    assert {(r.tabela, r.coluna, r.tipo, r.falhas, r.status) for r in got} == expected
    assert all((r.linhas_com_falha == 0) == (r.falhas == 0) and r.linhas_com_falha >= r.falhas for r in got)


def test_scheduled_run_accounts_for_every_ping_and_resumes(spark, sf0001):
    first = {row.tabela: (row.linhas, row.registros) for row in jobs.stream_scheduled_run(spark, sf0001).collect()}
    pings = first["clean_pings"][0]
    assert first["raw_pings"][0] > tables.landed_pings(spark, sf0001).count()
    assert all(first[name][1] == pings for name in
               ("hourly_full", "hourly_compact", "trips_compact", "vehicles_full", "vehicles_compact"))
    assert first == {row.tabela: (row.linhas, row.registros) for row in jobs.stream_scheduled_run(spark, sf0001).collect()}
