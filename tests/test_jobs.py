"""Laws of the build jobs, refresh guards, approximations and identity groups."""

import tempfile

import pytest
from pyspark.sql import functions as F

from frota import jobs
from frota.operators import analytics, clean, identity, marts
from frota.plans import builds, refresh
from frota.plans.store import TableStore
from frota.schemas import CLEAN_COLUMNS, RAW_COLUMNS
from frota.sources import payloads, tables


@pytest.fixture(scope="module")
def small(spark, sf0001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    raw = tables.landed_pings(spark, sf0001)
    return raw, clean.clean_pings(raw).cache()


def test_full_build_counts_match_marts(spark, small):
    raw, pings = small
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-build-"))
    counts = {r["modelo"]: (r["materializacao"], r["registros"])
              for r in builds.full_marts_build(spark, raw, store).collect()}
    assert counts["bronze_typed"] == ("view", clean.bronze_typed(raw).count())
    assert counts["clean_pings"] == ("view", pings.count())
    for name, build in (("trips_full", marts.trips_full), ("lines_full", marts.lines_full),
                        ("vehicles_full", marts.vehicles_full), ("hourly_full", marts.hourly_full)):
        assert counts[name] == ("table", build(pings).count())
    stamps = {store.table(n).select("dbt_updated_at").distinct().first()[0]
              for n in ("trips_full", "lines_full", "vehicles_full", "hourly_full")}
    assert len(stamps) == 1
    assert set(store.table("trips_full").columns) >= {"data_viagem", "linha_brt"}


def test_batch_refresh_appends_and_reruns_unchanged(spark, small, sf0001):
    raw, _ = small
    feed = tables.feed_payloads(spark, sf0001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-refresh-"))
    first = {r["tabela"]: r for r in builds.batch_refresh(spark, raw, feed, store).collect()}
    new_records = payloads.landing_records(feed).count()
    assert first["raw_pings"]["registros"] == raw.count() + new_records
    assert all(r["status"] == "PASS" and r["minimo_esperado"] == 1 for r in first.values())
    again = {r["tabela"]: r["registros"] for r in builds.batch_refresh(spark, raw, feed, store).collect()}
    assert again == {k: v["registros"] for k, v in first.items()}


def test_validate_layers_reports_failures_and_errors(spark, small):
    raw, pings = small
    rules = spark.createDataFrame([(1, "raw", "codigo", "min_rows", None, 1.0, None, "warn"),
                                   (2, "clean", "id_registro", "min_rows", None, 1e12, None, "warn"),
                                   (3, "gold", "x", "min_rows", None, 1.0, None, "warn")],
                                  "regra_id bigint, camada string, coluna string, tipo string, "
                                  "valores array<string>, minimo double, maximo double, severidade string")
    got = {r["regra_id"]: r for r in builds.validate_layers(spark, rules, {"raw": raw, "clean": pings}).collect()}
    assert got[1]["status"] == "PASS" and got[1]["registros"] == raw.count()
    assert got[2]["status"] == "FAIL"
    assert got[3]["status"] == "ERROR" and got[3]["registros"] is None and got[3]["erro"]
    with pytest.raises(builds.ValidationFailed):
        builds.validate_layers(spark, rules.filter("regra_id < 3"), {"raw": raw, "clean": pings},
                               raise_on_fail=True)


def test_landing_refresh_only_swaps_for_non_empty_loads(spark, small, sf0001):
    raw, _ = small
    feed = tables.feed_payloads(spark, sf0001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-swap-"))
    kept = refresh.landing_refresh(store, raw, feed.filter(F.lit(False)))
    assert kept.count() == raw.count()
    swapped = refresh.landing_refresh(store, raw, feed)
    assert swapped.count() == payloads.landing_records(feed).count()


def test_calendar_layout_round_trip(spark, small):
    _, pings = small
    root = tempfile.mkdtemp(prefix="run-calendar-") + "/pings"
    report = refresh.calendar_partitions(pings, root)
    assert report.agg(F.sum("registros")).first()[0] == pings.count()
    assert report.filter(~F.col("caminho").rlike(r"^year=\d{4}/month=\d{2}/day=\d{2}/hour=\d{2}$")).count() == 0
    first = sorted(map(tuple, report.collect()))
    back = refresh.read_calendar(spark, root, pings.schema).select(*CLEAN_COLUMNS)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, pings.select(*CLEAN_COLUMNS).collect()))
    again = refresh.calendar_partitions(pings, root)
    assert sorted(map(tuple, again.collect())) == first
    month = refresh.calendar_partitions(pings, tempfile.mkdtemp(prefix="run-calendar-") + "/m", grain="month")
    assert month.filter(~F.col("caminho").rlike(r"^year=\d{4}/month=\d{2}$")).count() == 0


def test_dedupe_keeps_one_row_per_key(small):
    _, pings = small
    d = clean.dedupe_clean_pings(pings)
    assert d.count() == pings.select("id_registro").distinct().count()
    assert d.groupBy("id_registro").count().filter("count > 1").count() == 0


def test_approximate_counts_within_bound(spark, sf001):
    pings = clean.clean_pings(tables.landed_pings(spark, sf001))
    exact = marts.hourly_compact(pings).select("data_gps", "hora_gps", "veiculos_ativos", "linhas_ativas")
    joined = analytics.approx_hourly_fleet(pings).join(exact, ["data_gps", "hora_gps"])
    for est, true in (("veiculos_aprox", "veiculos_ativos"), ("linhas_aprox", "linhas_ativas")):
        bad = joined.filter(F.abs(F.col(est) - F.col(true)) > F.greatest(F.lit(1.0), F.col(true) * 0.05))
        assert bad.count() == 0
    lines = analytics.approx_line_fleet(pings).join(marts.lines_compact(pings), ["codigo_linha", "total_viagens"])
    assert lines.count() == marts.lines_compact(pings).count()
    assert lines.filter(F.abs(F.col("veiculos_aprox") - F.col("total_veiculos"))
                        > F.greatest(F.lit(1.0), F.col("total_veiculos") * 0.05)).count() == 0


def test_percentiles_meet_rank_bound(spark, sf001):
    pings = clean.clean_pings(tables.landed_pings(spark, sf001))
    got = {r["linha_brt"]: r for r in analytics.line_speed_percentiles(pings).collect()}
    speeds = {}
    for r in marts.named_lines(pings).select("linha_brt", "velocidade_kmh").collect():
        speeds.setdefault(r[0], []).append(r[1])
    assert set(got) == set(speeds)
    for line, values in speeds.items():
        values.sort()
        n = len(values)
        assert got[line]["registros"] == n
        for col, q in (("mediana", 0.5), ("p90", 0.9)):
            v = got[line][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (line, col)


def test_identity_groups_match_union_find(spark, small):
    _, pings = small
    pairs = [(r[0], r[1]) for r in identity.identity_edges(pings).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v, p in pairs:
        parent[find(("v", v))] = find(("p", p))
    comps = {}
    for v, p in pairs:
        comps.setdefault(find(("v", v)), (set(), set()))
        comps[find(("v", v))][0].add(v)
        comps[find(("v", v))][1].add(p)
    expected = {}
    for vehicles, plates in comps.values():
        for v in vehicles:
            expected[v] = (min(vehicles), len(vehicles), sorted(plates))
    got = {r["codigo_veiculo"]: (r["grupo"], r["veiculos_no_grupo"], r["placas"])
           for r in identity.fleet_identity_groups(pings).collect()}
    assert got == expected


def test_identity_chain_needs_several_rounds(spark):
    # A made-up chain V1-P1-V2-P2-V3-P3-V4 links four vehicles through shared plates.
    rows = [("V1", "P1"), ("V2", "P1"), ("V2", "P2"), ("V3", "P2"), ("V3", "P3"), ("V4", "P3"), ("V9", "P9")]
    df = spark.createDataFrame(rows, "codigo_veiculo string, placa_veiculo string")
    got = {r["codigo_veiculo"]: (r["grupo"], r["veiculos_no_grupo"]) for r in
           identity.fleet_identity_groups(df).collect()}
    assert got == {"V1": ("V1", 4), "V2": ("V1", 4), "V3": ("V1", 4), "V4": ("V1", 4), "V9": ("V9", 1)}


def test_registered_jobs_return_their_columns(spark, sf0001):
    expected = {
        "load_summary": ["arquivo", "inicio", "fim", "segundos", "registros", "registros_por_segundo"],
        "plate_conflicts": ["tipo", "chave", "valores", "registros"],
        "payload_quarantine": ["payload_id", "fonte", "recebido_em", "motivo"],
        "csv_quarantine": ["arquivo", "linha", "motivo", "texto"],
        "gold_checks": ["tabela", "coluna", "tipo", "falhas", "status"],
    }
    for name, cols in expected.items():
        assert getattr(jobs, name)(spark, sf0001).columns == cols, name
    assert jobs.landing_refresh(spark, sf0001).columns == RAW_COLUMNS


def test_stored_trips_are_partitioned_by_day_and_sorted(spark, small):
    import glob
    import os

    import pyarrow.parquet as pq

    _, pings = small
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-layout-"))
    trips = marts.trips_full(pings)
    n = store.replace(trips, "trips_full", partition_by=["data_viagem"],
                      cluster_by=["data_viagem", "linha_brt", "codigo_veiculo"])
    assert n == trips.count()
    files = glob.glob(os.path.join(store.path("trips_full"), "version-*", "data_viagem=*", "*.parquet"))
    assert files
    for f in files:
        t = pq.read_table(f, columns=["linha_brt", "codigo_veiculo"]).to_pylist()
        keys = [((r["linha_brt"] is not None, r["linha_brt"] or ""), r["codigo_veiculo"]) for r in t]
        assert keys == sorted(keys), f
