"""A small hand-built day of pings with values worked out by hand, plus the
edge cases and deliberate quirks of the tables.

All rows are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frota.operators import clean, marts
from frota.schemas import LANDED_SCHEMA


def raw_rows(spark, rows):
    """rows: dicts with any of the 16 record columns; the rest are NULL."""
    out = []
    for r in rows:
        rec = {f.name: None for f in LANDED_SCHEMA.fields}
        rec.update({"arquivo": "landing/gps_20251028_150000.csv",
                    "modificado_em": dt.datetime(2025, 10, 28, 15, 0, 0)})
        rec.update(r)
        out.append(tuple(rec[f.name] for f in LANDED_SCHEMA.fields))
    return spark.createDataFrame(out, LANDED_SCHEMA)


def ping(code, plate, line, time, speed, odo, sentido, ignicao, **extra):
    base = {"codigo": code, "placa": plate, "linha": line, "latitude": -22.9, "longitude": -43.2,
            "dataHora": f"2025-10-28 {time}", "velocidade": speed, "hodometro": odo, "sentido": sentido,
            "trajeto": "R", "ignicao": ignicao, "capacidadePeVeiculo": 60, "capacidadeSentadoVeiculo": 40,
            "timestamp_captura": f"2025-10-28 {time}"}
    base.update(extra)
    return base


WORKED = [
    ping(" A1 ", "abc1", "22", "14:00:30", 0.0, 100.0, "i", "L"),
    ping("A1", "ABC1", "22", "14:05:00", 20.05, 102.0, "I", "L"),
    ping("A1", "ABC1", "22", "14:11:29", 40.0, 105.0, "I", "D"),
    ping("B2", "DEF2", "22", "14:20:00", 60.0, 500.0, "V", "L"),
    ping("C3", "GHI3", None, "14:30:00", 0.0, None, "ida", "1"),
    ping("D4", None, "22", "14:35:00", 10.0, 1.0, "I", "L"),
    ping("E5", "JKL5", "22", "14:40:00", 150.004, 1.0, "I", "L"),
    ping("F6", "MNO6", "22", "14:45:00", None, 1.0, "I", "L"),
]


@pytest.fixture(scope="module")
def pings(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return clean.clean_pings(raw_rows(spark, WORKED)).cache()


def test_clean_keeps_first_five(pings):
    rows = pings.orderBy("data_hora_gps").collect()
    assert [r["codigo_veiculo"] for r in rows] == ["A1", "A1", "A1", "B2", "C3"]
    assert rows[0]["placa_veiculo"] == "ABC1"
    assert rows[0]["sentido_trajeto"] == "IDA" and rows[4]["sentido_trajeto"] == "DESCONHECIDO"
    assert rows[2]["status_ignicao"] == "DESLIGADO" and rows[4]["status_ignicao"] == "DESCONHECIDO"
    assert rows[0]["dia_semana"] == 3 and rows[0]["hora_gps"] == 14
    assert all(r["capacidade_total"] == 100 for r in rows)


def test_trips_full(pings):
    rows = marts.trips_full(pings).collect()
    assert len(rows) == 1
    t = rows[0]
    assert t["codigo_veiculo"] == "A1" and t["total_registros_gps"] == 3
    assert t["duracao_minutos"] == 10
    assert t["distancia_percorrida_km"] == pytest.approx(5.0)
    assert t["velocidade_media_calculada"] == pytest.approx(30.0)
    assert t["velocidade_media"] == pytest.approx(20.01667, abs=1e-4)
    assert t["velocidade_desvio_padrao"] == pytest.approx(20.00002, abs=1e-4)
    assert t["percentual_tempo_ligado"] == pytest.approx(66.6667, abs=1e-3)
    assert t["classificacao_duracao"] == "CURTA" and t["tipo_dia"] == "DIA_UTIL"


def test_lines_full(pings):
    rows = marts.lines_full(pings).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["codigo_linha"], r["total_veiculos"], r["total_registros"]) == ("22", 2, 4)
    assert r["velocidade_media_kmh"] == 30.01
    assert r["dias_operacao"] == 0 and r["classificacao_demanda"] == "BAIXA_DEMANDA"
    assert r["trajetos_operados"] == ["R"]


def test_vehicles_full(pings):
    rows = {r["codigo_veiculo"]: r for r in marts.vehicles_full(pings).collect()}
    assert set(rows) == {"A1", "B2", "C3"}
    c3 = rows["C3"]
    assert c3["linhas_operadas"] == [] and c3["distancia_total_km"] is None
    assert c3["velocidade_desvio_padrao_kmh"] is None and c3["classificacao_uso"] == "BAIXO_USO"


def test_hourly_full(pings):
    rows = marts.hourly_full(pings).collect()
    assert len(rows) == 1
    h = rows[0]
    assert (h["dia_semana"], h["tipo_dia"], h["periodo_dia"]) == (3, "DIA_UTIL", "FORA_PICO")
    assert (h["total_registros_gps"], h["total_veiculos_ativos"], h["total_linhas_ativas"]) == (5, 3, 1)
    assert h["velocidade_media_kmh"] == 24.01 and h["velocidade_desvio_padrao"] == 26.07
    bands = (h["veiculos_parados"], h["veiculos_lento"], h["veiculos_moderado"], h["veiculos_rapido"])
    assert bands == (2, 0, 1, 1)
    assert h["pct_parados"] == 66.67 and h["pct_ligados"] == 100.0
    assert h["capacidade_total_frota"] == 100


def test_compact_marts(pings):
    trips = {r["codigo_veiculo"]: r for r in marts.trips_compact(pings).collect()}
    assert trips["A1"]["id_viagem"] == "758dcdad0a0ec59c983afd4b72617dbd"
    assert trips["C3"]["id_viagem"] is None
    lines = marts.lines_compact(pings).collect()
    assert len(lines) == 1 and lines[0]["id_linha"] == "b6d767d2f8ed5d21a44b0e5886680cb9"
    assert lines[0]["total_viagens"] == 4 and lines[0]["velocidade_media"] == pytest.approx(30.0125)
    vehicles = marts.vehicles_compact(pings).collect()
    assert len(vehicles) == 3 and {v["classificacao_atividade"] for v in vehicles} == {"BAIXA_ATIVIDADE"}
    hourly = marts.hourly_compact(pings).collect()
    assert len(hourly) == 1
    assert (hourly[0]["veiculos_ativos"], hourly[0]["linhas_ativas"], hourly[0]["total_registros"],
            hourly[0]["veiculos_parados"]) == (3, 1, 5, 2)


# --------------------------------------------------------------------------- quirks and edges


def test_speed_edges_and_band_gaps(spark):
    speeds = [-0.001, 0.0, 0.05, 0.1, 20.0, 20.05, 20.1, 50.0, 50.01, 150.0, 150.004, float("nan"), None]
    rows = [ping("V1", "P1", "1", f"10:{i:02d}:00", s, 1.0, "I", "L") for i, s in enumerate(speeds)]
    pings = clean.clean_pings(raw_rows(spark, rows))
    kept = sorted(r["velocidade_kmh"] for r in pings.collect())
    assert kept == [0.0, 0.05, 0.1, 20.0, 20.05, 20.1, 50.0, 50.01, 150.0]
    h = marts.hourly_full(pings).first()
    # 0.05 and 20.05 fall in no band
    assert (h["veiculos_parados"], h["veiculos_lento"], h["veiculos_moderado"], h["veiculos_rapido"]) == (1, 2, 2, 2)


def test_share_can_exceed_hundred(spark):
    rows = [ping("V1", "P1", "1", f"10:0{i}:00", 0.0, 1.0, "I", "L") for i in range(3)]
    h = marts.hourly_full(clean.clean_pings(raw_rows(spark, rows))).first()
    assert h["pct_parados"] == 300.0


def test_compact_trip_ids_can_collide(spark):
    rows = [ping("A1", "P", "22", "10:00:00", 1.0, 1.0, "I", "L"),
            ping("A12", "P", "2", "10:00:00", 1.0, 1.0, "I", "L")]
    ids = {r["id_viagem"] for r in marts.trips_compact(clean.clean_pings(raw_rows(spark, rows))).collect()}
    assert len(ids) == 1


def test_full_keys_do_not_collide(spark):
    rows = [ping("A1", "P", "22", "10:00:00", 1.0, 1.0, "I", "L"),
            ping("A1", "P", "22", "10:01:00", 1.0, 1.0, "I", "L"),
            ping("A12", "P", "2", "10:00:00", 1.0, 1.0, "I", "L"),
            ping("A12", "P", "2", "10:01:00", 1.0, 1.0, "I", "L")]
    trips = marts.trips_full(clean.clean_pings(raw_rows(spark, rows))).collect()
    assert len({t["id_viagem"] for t in trips}) == 2


def test_usage_and_activity_classes(spark):
    df = spark.createDataFrame([(99.99,), (100.0,), (499.0,), (499.5,), (500.0,), (None,)], "km double")
    got = [r[0] for r in df.select(marts.labels.usage_class(F.col("km"))).collect()]
    assert got == ["BAIXO_USO", "MEDIO_USO", "MEDIO_USO", "BAIXO_USO", "ALTO_USO", "BAIXO_USO"]
    days = spark.createDataFrame([(d,) for d in (1, 2, 4, 5, 9, 10, 19, 20)], "d long")
    full = [r[0] for r in days.select(marts.labels.activity_class(F.col("d"))).collect()]
    assert full == ["BAIXA_ATIVIDADE"] * 5 + ["MEDIA_ATIVIDADE"] * 2 + ["ALTA_ATIVIDADE"]
    compact = [r[0] for r in days.select(marts.labels.activity_class(F.col("d"), 5, 2)).collect()]
    assert compact == ["BAIXA_ATIVIDADE", "MEDIA_ATIVIDADE", "MEDIA_ATIVIDADE"] + ["ALTA_ATIVIDADE"] * 5


def test_day_periods_and_weekend(spark):
    hours = spark.createDataFrame([(h,) for h in (5, 6, 9, 10, 16, 17, 20, 21, 23)], "h long")
    got = [r[0] for r in hours.select(marts.labels.day_period(F.col("h"))).collect()]
    assert got == ["MADRUGADA", "PICO_MANHA", "PICO_MANHA", "FORA_PICO", "FORA_PICO", "PICO_TARDE",
                   "PICO_TARDE", "NOITE", "NOITE"]
    # 2025-11-01 is a Saturday, 2025-11-02 a Sunday, 2025-11-03 a Monday
    rows = [ping("V", "P", "1", "10:00:00", 1.0, 1.0, "I", "L", dataHora=f"2025-11-0{d} 10:00:00")
            for d in (1, 2, 3)]
    got = sorted((r["data_gps"].day, r["dia_semana"]) for r in clean.clean_pings(raw_rows(spark, rows)).collect())
    assert got == [(1, 7), (2, 1), (3, 2)]


def test_duration_classes_and_trip_filter(spark):
    spans = {"S0": 59, "S1": 60, "S4": 4 * 60, "S5": 5 * 60, "S15": 15 * 60, "S16": 16 * 60, "S30": 30 * 60,
             "S31": 31 * 60, "S59": 59 * 60}
    rows = []
    for code, secs in spans.items():
        rows.append(ping(code, "P", "1", "10:00:00", 1.0, 1.0, "I", "L"))
        end = (dt.datetime(2025, 10, 28, 10) + dt.timedelta(seconds=secs)).strftime("%H:%M:%S")
        rows.append(ping(code, "P", "1", end, 1.0, 1.0, "I", "L"))
    got = {r["codigo_veiculo"]: r["classificacao_duracao"]
           for r in marts.trips_full(clean.clean_pings(raw_rows(spark, rows))).collect()}
    assert "S0" not in got  # 59 seconds is 0 whole minutes
    assert got == {"S1": "MUITO_CURTA", "S4": "MUITO_CURTA", "S5": "CURTA", "S15": "CURTA", "S16": "MEDIA",
                   "S30": "MEDIA", "S31": "LONGA", "S59": "LONGA"}


def test_position_limits(spark):
    cases = [(90.0, 180.0, True), (-90.0, -180.0, True), (90.0000004, 0.0, False), (0.0, 0.0, True),
             (None, 1.0, False), (95.0, 1.0, False), (1.0, -181.0, False)]
    rows = [ping(f"V{i}", "P", "1", "10:00:00", 1.0, 1.0, "I", "L", latitude=la, longitude=lo)
            for i, (la, lo, _) in enumerate(cases)]
    kept = {r["codigo_veiculo"] for r in clean.clean_pings(raw_rows(spark, rows)).collect()}
    assert kept == {f"V{i}" for i, c in enumerate(cases) if c[2]}


def test_trim_is_spaces_only(spark):
    rows = [ping("\tV1 ", " p1 ", " 1 ", "10:00:00", 1.0, 1.0, " v ", " l")]
    r = clean.clean_pings(raw_rows(spark, rows)).first()
    assert r["codigo_veiculo"] == "\tV1" and r["placa_veiculo"] == "P1 " and r["linha_brt"] == "1"
    assert r["sentido_trajeto"] == "VOLTA" and r["status_ignicao"] == "LIGADO"


def test_unparseable_event_time_fails_the_query(spark):
    rows = [ping("V1", "P", "1", "10:00:00", 1.0, 1.0, "I", "L", dataHora="2025-02-30 10:00:00")]
    with pytest.raises(Exception):
        clean.clean_pings(raw_rows(spark, rows)).collect()


def test_repeats_stay_and_keys_repeat(spark):
    row = ping("V1", "P", "1", "10:00:00", 1.0, 1.0, "I", "L")
    later = dict(row, timestamp_captura="2025-10-28 10:01:00")
    got = clean.clean_pings(raw_rows(spark, [row, row, later])).collect()
    assert len(got) == 3
    assert len({r["id_registro"] for r in got}) == 2


def test_rounding_matches_decimal_half_up(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from frota.functions.measures import round_half_away

    values = [k / 1000 for k in range(-20000, 20000, 7)] + [0.005, 1.005, 2.675, 46.585, -0.125, 150.004]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_half_away(F.col("x"), 2).alias("r")).collect()
    for row in got:
        # half away from zero of the scaled double, as SQL engines compute it
        scaled = Decimal(row["x"] * 100)
        expected = float(scaled.quantize(Decimal(1), rounding=ROUND_HALF_UP)) / 100
        assert row["r"] == expected, row
