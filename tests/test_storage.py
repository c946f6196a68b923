"""Stored tables, landing files and feed responses: what a later session or load finds."""

import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from frota import session
from frota.operators.components import connected_components
from frota.operators.identity import vehicle_components
from frota.plans.store import TableStore
from frota.schemas import RAW_COLUMNS, RAW_SCHEMA
from frota.sources import landing, payloads, tables

OTHER_SESSION = """
import sys
from pyspark.sql import SparkSession
from frota.plans.store import TableStore
from frota.streaming.jobs import upsert
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate())
upsert(TableStore(spark, sys.argv[1]), "state", spark.createDataFrame([("C", 3)], "k string, n int"), ["k"])
"""


def test_a_new_session_keeps_the_rows_of_earlier_ones(spark):
    root = tempfile.mkdtemp(prefix="run-store-")
    store = TableStore(spark, root)
    assert not store.exists("state")
    store.replace(spark.createDataFrame([("A", 1), ("B", 2)], "k string, n int"), "state")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", OTHER_SESSION, root], check=True, timeout=180,
                   env=os.environ | {"PYTHONPATH": repo}, cwd=tempfile.mkdtemp(prefix="run-cwd-"))
    assert sorted(map(tuple, store.table("state").collect())) == [("A", 1), ("B", 2), ("C", 3)]


def test_two_loads_of_one_second_stay_and_empty_text_is_not_null(spark):
    root = tempfile.mkdtemp(prefix="run-landing-")
    blank = {name: None for name in RAW_COLUMNS} | {"timestamp_captura": "2026-09-01 10:00:00"}

    def load(code, plate):
        row = blank | {"codigo": code, "placa": plate}
        return spark.createDataFrame([tuple(row[name] for name in RAW_SCHEMA.names)], RAW_SCHEMA)

    for records in (load("A", ""), load("B", None), load("A", "")):
        landing.write_landing(records, root)
    back = landing.read_landing(spark, f"{root}/gps_*")
    assert sorted(map(tuple, back.select("codigo", "placa").collect())) == [("A", ""), ("B", None)]
    assert landing.register_raw_table(spark, root, namespace="landing_test").first()["registros"] == 2


def test_a_load_lands_once_in_any_number_of_files(spark, sf0001, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-landing-")
    records = tables.landed_pings(spark, sf0001).limit(1000).select(*RAW_COLUMNS).checkpoint()

    def stopped(spark, pattern):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # all files are written, but the load is not finished
        patch.setattr(session, "matching_paths", stopped)
        try:
            landing.write_landing(records.repartition(3), root)
        except KeyboardInterrupt:
            pass
    assert not session.matching_paths(spark, f"{root}/gps_*") and session.matching_paths(spark, f"{root}/_writing*")
    for parts in (2, 4):
        folder = landing.write_landing(records.repartition(parts), root)
        assert len(session.matching_paths(spark, f"{folder}/*.csv")) == 2
        assert landing.read_landing(spark, root).count() == 1000
    assert landing.register_raw_table(spark, root, namespace="landing_once").first()["registros"] == 1000


def test_response_bodies(spark):
    session.prepare(spark)
    bodies = [('[{"codigo": "A", "codigo": "B"}]', ["B"]), ('[{"codigo": "A"}] rest', []), ('[{"codigo": "A"}], [1]', []),
              ('{"veiculos": [{"codigo": "A"}]}', ["A"]), ("", []), (None, []), ('[{"codigo": "A"', [])]
    feed = spark.createDataFrame([(i, "producao", None, None, body) for i, (body, _) in enumerate(bodies)],
                                 "payload_id long, fonte string, capturado_em string, recebido_em timestamp, corpo string")
    flat = payloads.payload_flatten(feed)
    found = {i: [] for i in range(len(bodies))}
    for row in flat.collect():
        found[row.payload_id].append(row.codigo)
    assert found == {i: codes for i, (_, codes) in enumerate(bodies)}
    numbers = spark.createDataFrame([(1, "producao", None, None, '[{"velocidade": "12d", "hodometro": "12.5"}]')], feed.schema)
    assert tuple(payloads.payload_flatten(numbers).select("velocidade", "hodometro").first()) == (None, 12.5)


def test_text_fields_keep_decimals_and_the_order_of_keys(spark):
    session.prepare(spark)
    record = '{"codigo": 12.0, "placa": 100, "linha": {"b": 1, "a": [2.0, "x"]}, "sentido": "I\\u00e9 \\"q\\"", "trajeto": true, "direcao": null, "velocidade": "7.5"}'
    feed = spark.createDataFrame([(1, "producao", None, None, f"[7, {record}]"), (2, "producao", None, None, f'{{"x": 1, "veiculos": [{record}]}}')],
                                 "payload_id long, fonte string, capturado_em string, recebido_em timestamp, corpo string")
    found = payloads.payload_flatten(feed).select("codigo", "placa", "linha", "sentido", "trajeto", "direcao", "velocidade", "ignicao").collect()
    assert [tuple(row) for row in found] == [("12.0", "100", '{"b":1,"a":[2.0,"x"]}', 'Ié "q"', "true", None, 7.5, None)] * 2


def test_a_time_with_a_line_break_is_rejected(spark):
    feed = spark.createDataFrame([(1, "2026-09-01 10:00:00\n"), (2, "2026-09-01 10:00:00")], "payload_id long, capturado_em string")
    assert {r.payload_id: r.rejeitado for r in payloads.normalize_mixed_times(feed).collect()} == {1: True, 2: False}


def test_a_chain_of_300_vehicles_is_one_group(spark):
    edges = [(f"v{i:03d}", f"p{i:03d}") for i in range(300)] + [(f"v{i:03d}", f"p{i - 1:03d}") for i in range(1, 300)]
    groups = vehicle_components(spark.createDataFrame(edges, "v string, p string"))
    assert {(r.grupo) for r in groups.collect()} == {"v000"} and groups.count() == 300


def test_components_of_stars_loops_and_pairs(spark):
    links = spark.createDataFrame([(5, 5), (9, 1), (9, 2), (3, 4), (4, 3), (3, 4)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {5: 5, 9: 1, 1: 1, 2: 1, 3: 3, 4: 3}
    assert connected_components(links.where(F.lit(False))).count() == 0


def test_pings_are_stored_without_a_sort_by_date(spark, tmp_path):
    """A sort by folder holds all rows of a task in memory; Spark leaves it out where several folders may be open."""
    from frota.operators.clean import clean_pings
    from frota.plans import builds, refresh

    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []

    class Watched(TableStore):
        def replace(self, *args, **options):
            seen.append(int(spark.conf.get(name)))
            return super().replace(*args, **options)

    def prepare(raw, keep):
        seen.append(int(spark.conf.get(name)))
        return clean_pings(raw, keep, by_date=True)

    before = spark.conf.get(name)
    raw = spark.createDataFrame([("A", "P", -22.9, -43.2, f"2026-01-0{day} 10:00:00", 5.0) for day in (1, 2, 3)],
                                "codigo string, placa string, latitude double, longitude double, dataHora string, velocidade double")
    raw = raw.select(*[F.col(f.name) if f.name in raw.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])
    assert builds.store_clean_pings(Watched(spark, str(tmp_path / "batch")), raw).count() == 3
    loads = refresh.DateRefresh(TableStore(spark, str(tmp_path / "loads")), {}, prepare=prepare)
    loads.apply("0", raw)
    assert loads.stored_clean().count() == 3
    assert seen[0] > 1 and seen[1] > 1
    assert spark.conf.get(name) == before
