"""Streaming and incremental jobs equal their batch counterparts, across
several micro-batches, a restart and a replayed load."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from frota import jobs
from frota.operators import analytics, clean, marts
from frota.plans import refresh
from frota.plans.store import TableStore
from frota.schemas import CLEAN_COLUMNS
from frota.sources import payloads, tables
from frota.streaming import jobs as streams
from tests.compare import assert_same

ONE_BATCH_PER_FILE = {"availableNow": True}


def multiset(df, cols=None):
    cols = cols or sorted(df.columns)
    return sorted(repr(tuple(r)) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def split_source(spark, sf0001):
    """The small landed table cut into four files in modification order, in two
    folders: the first half, and all of it (to resume a stopped stream)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    landed = tables.landed_pings(spark, sf0001)
    base = tempfile.mkdtemp(prefix="run-streams-")
    parts = os.path.join(base, "parts")
    landed.repartitionByRange(4, "modificado_em").write.parquet(parts)
    files = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    first, full = os.path.join(base, "first"), os.path.join(base, "full")
    os.makedirs(first)
    os.makedirs(full)
    for i, f in enumerate(files):
        shutil.copy(os.path.join(parts, f), os.path.join(full, f))
        if i < len(files) // 2:
            shutil.copy(os.path.join(parts, f), os.path.join(first, f))
    return landed, first, full, base


def _resume(run, split_source, name):
    """Run a stream over the first half, stop, then resume over everything."""
    _, first, full, base = split_source
    root, source = os.path.join(base, name), os.path.join(base, f"{name}-source")
    shutil.copytree(first, source)
    run(source, root)
    # The resumed query must see the same source path; copy the rest in place.
    for f in set(os.listdir(full)) - set(os.listdir(source)):
        shutil.copy(os.path.join(full, f), os.path.join(source, f))
    return run(source, root)


def test_stream_clean_pings_equals_batch(spark, split_source):
    landed = split_source[0]
    stored = _resume(lambda src, root: streams.stream_clean_pings(
        spark, src, root, max_files=1, trigger=ONE_BATCH_PER_FILE), split_source, "clean")
    assert multiset(stored.stored_clean()) == multiset(clean.clean_pings(landed).select(*CLEAN_COLUMNS))


def test_stream_hourly_refresh_equals_batch(spark, split_source):
    landed = split_source[0]
    stored = _resume(lambda src, root: streams.stream_hourly_refresh(
        spark, src, root, max_files=1, trigger=ONE_BATCH_PER_FILE), split_source, "hourly")
    expected = marts.hourly_compact(clean.clean_pings(landed))
    got = stored.table("hourly_compact")
    cols = ["data_gps", "hora_gps", "veiculos_ativos", "linhas_ativas", "total_registros", "veiculos_parados",
            "velocidade_minima", "velocidade_maxima"]
    assert multiset(got, cols) == multiset(expected, cols)


def test_stream_trips_refresh_equals_batch(spark, split_source):
    landed = split_source[0]
    stored = _resume(lambda src, root: streams.stream_trips_refresh(
        spark, src, root, max_files=1, trigger=ONE_BATCH_PER_FILE), split_source, "trips")
    cols = ["id_viagem", "codigo_veiculo", "placa_veiculo", "linha_brt", "sentido_trajeto", "descricao_trajeto",
            "data_viagem", "hora_viagem", "total_registros_gps", "duracao_minutos", "classificacao_duracao"]
    assert multiset(stored.table("trips_full"), cols) == multiset(marts.trips_full(clean.clean_pings(landed)), cols)


def test_stream_line_dimension_equals_batch(spark, split_source):
    landed = split_source[0]
    store = _resume(lambda src, root: streams.stream_line_dimension(
        spark, src, root, max_files=1, trigger=ONE_BATCH_PER_FILE), split_source, "lines")
    cols = ["id_linha", "codigo_linha", "total_veiculos", "total_viagens", "primeira_viagem", "ultima_viagem"]
    assert multiset(store.table("lines_compact"), cols) == multiset(marts.lines_compact(clean.clean_pings(landed)), cols)


def test_stream_latest_state_equals_batch(spark, split_source):
    landed = split_source[0]
    store = _resume(lambda src, root: streams.stream_latest_state(
        spark, src, root, max_files=1, trigger=ONE_BATCH_PER_FILE), split_source, "state")
    cols = ["codigo", "ultimo_evento", "ultima_captura"]
    assert multiset(store.table("latest_state"), cols) == multiset(analytics.vehicle_latest_state(landed), cols)


def test_stream_capture_batches_equals_batch(spark, split_source):
    landed = split_source[0]
    store = _resume(lambda src, root: streams.stream_capture_batches(
        spark, src, root, max_files=1, trigger=ONE_BATCH_PER_FILE), split_source, "windows")
    cap = F.try_to_timestamp("timestamp_captura", F.lit("yyyy-MM-dd HH:mm:ss"))
    ev = F.try_to_timestamp("dataHora", F.lit("yyyy-MM-dd HH:mm:ss"))
    expected = (landed.withColumn("c", cap).filter("c is not null")
                .groupBy(F.window("c", "10 minutes").alias("w"))
                .agg(F.count(F.lit(1)).alias("registros"),
                     F.count_distinct(F.btrim("codigo", F.lit(" "))).alias("veiculos"),
                     F.min(ev).alias("primeiro_evento"), F.max(ev).alias("ultimo_evento"))
                .select(F.col("w.start").alias("janela_inicio"), F.col("w.end").alias("janela_fim"),
                        "registros", "veiculos", "primeiro_evento", "ultimo_evento"))
    assert multiset(store.table("capture_batches").drop("data_captura")) == multiset(expected)


def as_folder(landed, feed, folder):
    """The tables as Spark writes them: folders of several files."""
    landed.repartition(3).write.parquet(f"{folder}/landed_pings.parquet")
    feed.repartition(2).write.parquet(f"{folder}/feed_payloads.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [jobs.stream_ingest, jobs.stream_capture_batches, jobs.stream_trips_refresh, jobs.stream_scheduled_run], ids=lambda job: job.__name__)
def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path, job):
    folder = as_folder(tables.landed_pings(spark, sf0001), tables.feed_payloads(spark, sf0001), tmp_path)
    expected = job(spark, sf0001).toPandas()
    assert_same(job(spark, folder), expected)
    assert len(expected)


def test_stream_ingest_equals_batch_landing(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = tempfile.mkdtemp(prefix="run-ingest-")
    streams.stream_ingest(spark, sf001, root, file_glob="feed_payloads.parquet",
                          trigger=ONE_BATCH_PER_FILE, dev_trigger=ONE_BATCH_PER_FILE)
    streams.stream_ingest(spark, sf001, root, file_glob="feed_payloads.parquet",
                          trigger=ONE_BATCH_PER_FILE, dev_trigger=ONE_BATCH_PER_FILE)
    expected = payloads.landing_records(tables.feed_payloads(spark, sf001), with_source=True)
    assert multiset(streams.landed_records(spark, root)) == multiset(expected)
    # Development records land as CSV under their own prefix, production ones under landing/.
    for fonte, prefix in (("producao", "landing"), ("desenvolvimento", "landing_dev")):
        n = expected.filter(F.col("fonte") == fonte).count()
        batches = [os.path.join(d, f) for d, _, files in os.walk(os.path.join(root, prefix))
                   for f in files if f.startswith("gps_") and f.endswith(".csv")]
        assert bool(batches) == (n > 0), prefix
        if batches:
            back = spark.read.options(header="true", multiLine="true", escape='"').csv(
                batches)
            assert back.count() == n


def test_incremental_merge_equals_rebuild_and_replays(spark, sf0001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    landed = tables.landed_pings(spark, sf0001)
    trips = refresh.trips_refresh(TableStore(spark, tempfile.mkdtemp(prefix="run-merge-")))
    files = landed.select("arquivo").distinct().count()
    middle = landed.agg(F.expr("percentile_approx(modificado_em, 0.5)")).first()[0]
    late = landed.select(F.min("arquivo")).first()[0]
    first = landed.filter((F.col("modificado_em") <= middle) & (F.col("arquivo") != late))
    applied = refresh.merge_loads(trips, first)
    assert 0 < applied < files
    # Everything that is new is applied, a late file of an old week too.
    assert refresh.merge_loads(trips, landed) == files - applied
    cols = ["id_viagem", "codigo_veiculo", "placa_veiculo", "linha_brt", "sentido_trajeto", "descricao_trajeto",
            "data_viagem", "hora_viagem", "total_registros_gps", "duracao_minutos", "classificacao_duracao"]
    expected = multiset(marts.trips_full(clean.clean_pings(landed)), cols)
    assert multiset(trips.table("trips_full"), cols) == expected
    # A new run finds nothing to do, and pings of a load that was not recorded do not count.
    assert refresh.merge_loads(trips, landed) == 0
    (clean.clean_pings(landed.limit(50)).withColumn("carga", F.lit("stopped")).write.mode("append")
     .partitionBy("data_gps", "carga").parquet(trips.clean_path))
    trips.apply("empty", landed.limit(0))
    again = landed.select("arquivo").first()[0]
    assert trips.stored_clean().count() == clean.clean_pings(landed).count(), again
    assert multiset(trips.table("trips_full"), cols) == expected


def test_changed_files_are_applied_again(spark, sf0001, tmp_path):
    """A file that gains, loses or changes rows, one that goes, and the only file of a date that then has no trips."""
    landed = tables.landed_pings(spark, sf0001)
    names = [row.arquivo for row in landed.groupBy("arquivo").count().orderBy(F.desc("count"), "arquivo").limit(4).collect()]
    alone = landed.where(F.col("arquivo") == names[0]).withColumn("arquivo", F.lit("other day")).withColumn(
        "dataHora", F.regexp_replace("dataHora", "^[0-9-]{10}", "2031-01-01"))
    alone = alone.unionByName(alone.withColumn("dataHora", F.regexp_replace("dataHora", "[0-9]{2}:[0-9]{2}$", "59:59")))
    before = landed.unionByName(alone)
    after = (before.where(~F.col("arquivo").isin(names[1], "other day"))
             .where((F.col("arquivo") != names[2]) | (F.hash("codigo") % 2 == 0))
             .withColumn("velocidade", F.when(F.col("arquivo") == names[3], 7.0).otherwise(F.col("velocidade")))
             .unionByName(landed.where(F.col("arquivo") == names[0])).unionByName(alone.limit(1)))
    trips = refresh.trips_refresh(TableStore(spark, str(tmp_path)))
    cols = ["codigo_veiculo", "placa_veiculo", "linha_brt", "data_viagem", "hora_viagem", "total_registros_gps", "velocidade_maxima"]
    for rows, limit in ((before, 10 ** 9), (after, 200)):
        assert refresh.merge_loads(trips, rows, rows_per_load=limit) > 0
        assert multiset(trips.table("trips_full"), cols) == multiset(marts.trips_full(clean.clean_pings(rows)), cols)
        assert refresh.merge_loads(trips, rows.repartition(5)) == 0
