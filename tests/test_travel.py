"""Journeys, forecasts of arrivals and standing places."""

import datetime

from frota import jobs
from frota.operators import travel

SCHEMA = ("codigo_veiculo string, data_hora_gps timestamp, latitude double, longitude double, velocidade_kmh double, "
          "linha_brt string, sentido_trajeto string")


def pings(spark, rows):
    """Made-up clean pings: (vehicle, time, latitude, longitude, speed)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    whole = [(vehicle, datetime.datetime.fromisoformat(time), lat, lon, speed, "10", "IDA") for vehicle, time, lat, lon, speed in rows]
    return spark.createDataFrame(whole, SCHEMA).selectExpr("*", "to_date(data_hora_gps) AS data_gps")


def test_journeys_cross_midnight_and_end_at_long_gaps(spark):
    rows = [("a", "2026-01-01 23:55:00", -22.905, -43.205, 20.0), ("a", "2026-01-02 00:02:00", -22.905, -43.215, 20.0),
            ("a", "2026-01-02 00:10:00", -22.905, -43.205, 20.0), ("a", "2026-01-02 00:20:01", -22.905, -43.225, 20.0)]
    found = [(row.segundos, str(row.origem_lon), str(row.destino_lon)) for row in travel.journeys(pings(spark, rows)).collect()]
    assert found == [(420, "-43.21", "-43.22")]


def test_forecasts_beat_the_median_of_the_line_and_ignore_the_future(spark, sf001):
    pandas = jobs.arrival_forecast(spark, sf001).toPandas()
    days = pandas.partida.dt.date
    assert len(pandas) and (days.max() - days.min()).days < 7
    assert pandas.minutos_previstos.notna().all() and (pandas.minutos_previstos >= 0).all()

    slow = [("a", "2026-01-01 10:00:00", -22.905, -43.205, 9.0), ("a", "2026-01-01 10:08:00", -22.905, -43.215, 9.0)]
    fast = [("a", "2026-01-20 10:00:00", -22.905, -43.205, 9.0), ("a", "2026-01-20 10:02:00", -22.905, -43.215, 9.0)]
    row = travel.arrival_forecast(pings(spark, slow + fast)).collect()
    assert [(r.minutos_reais, r.minutos_previstos) for r in row] == [(2.0, 8.0)]
    unknown = travel.arrival_forecast(pings(spark, fast)).collect()
    assert len(unknown) == 1 and 0 < unknown[0].minutos_previstos < 10
    assert travel.arrival_forecast(pings(spark, [])).count() == 0


def test_standing_places_are_told_from_traffic(spark):
    rows = []
    for day in ("01", "02", "03"):
        # A depot used across midnight, a station two squares wide, and a traffic light.
        rows += [("a", f"2026-01-{day} 23:{minute}:00", -22.9005, -43.2005, 0.0) for minute in range(10, 60, 5)]
        rows += [("a", f"2026-01-{int(day) + 1:02d} 0{hour}:{minute:02d}:00", -22.9005, -43.2005, 0.0) for hour in range(3) for minute in range(0, 60, 5)]
        rows += [("b", f"2026-01-{day} 12:00:00", -22.8505, -43.3005, 0.0), ("b", f"2026-01-{day} 12:02:00", -22.8505, -43.3005, 0.0)]
        rows += [("d", f"2026-01-{day} 15:00:00", -22.8005, -43.4005, 0.0)]
    rows += [("c", "2026-01-01 13:00:00", -22.8505, -43.3015, 0.0), ("c", "2026-01-01 13:02:00", -22.8505, -43.3015, 0.0)]
    found = [(row.tipo, row.paradas, row.veiculos, row.minutos_mediana) for row in travel.stop_places(pings(spark, rows)).collect()]
    assert found == [("ESTACAO", 4, 2, 2.0), ("GARAGEM", 3, 1, 225.0)]


def test_standing_places_of_real_pings(spark, sf001):
    places = jobs.stop_places(spark, sf001).toPandas()
    assert len(places) and (places.paradas >= 2).all() and places.latitude.between(-23.0, -22.7).all()
