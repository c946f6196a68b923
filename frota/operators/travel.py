"""Journeys between places of the city: travel times, forecasts of arrivals, and the places where buses keep standing."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.functions import labels
from frota.operators.marts import SPEED, named_lines
from frota.operators.quality import outside_city
from frota.operators.service import city_cells, distance_km, numbered

VEHICLE = ["codigo_veiculo", "linha_brt", "sentido_trajeto"]
PLACES = ["origem_lat", "origem_lon", "destino_lat", "destino_lon"]
_CELL = ["celula_lat", "celula_lon"]


def journeys(clean: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Every journey of a vehicle from one map cell to another, on one line and in one direction.

    The pings of a vehicle form stretches without a gap over `gap_seconds`.
    Within a stretch a journey leads from the first ping in one cell to the
    later first ping in another.  `ponto` is the position at departure.

    Stretches are found within each day and joined across midnight
    afterwards, so a task sorts at most a day of seconds of one vehicle; a
    stretch then holds one entry for each cell of the city that it visits.
    """
    known = city_cells(named_lines(clean)).where(F.col("sentido_trajeto") != labels.UNKNOWN)
    moments = known.groupBy(*VEHICLE, "data_gps", *_CELL, F.col("data_hora_gps").alias("inicio")).agg(
        F.min(F.struct("latitude", "longitude")).alias("ponto"))
    by_day = [*VEHICLE, "data_gps", "trecho"]
    visits = numbered(moments, by_day[:-1], "inicio", "inicio", gap_seconds).groupBy(*by_day, *_CELL).agg(
        F.min(F.struct("inicio", "ponto")).alias("chegada"), F.max("inicio").alias("fim"))
    days = visits.groupBy(*by_day).agg(F.min("chegada.inicio").alias("inicio"), F.max("fim").alias("fim"),
                                       F.collect_list(F.struct("chegada", *_CELL)).alias("visitas"))
    stretches = (numbered(days, VEHICLE, "inicio", "fim", gap_seconds).select(*VEHICLE, "trecho", F.inline("visitas"))
                 .groupBy(*VEHICLE, "trecho", *_CELL).agg(F.min("chegada").alias("chegada"))
                 .groupBy(*VEHICLE, "trecho").agg(F.collect_list(F.struct("chegada", *_CELL)).alias("visitas")))
    departures = stretches.select(*VEHICLE, "visitas", F.explode("visitas").alias("origem"))
    later = F.filter("visitas", lambda visit: visit["chegada"]["inicio"] > F.col("origem.chegada.inicio"))
    return departures.select(*VEHICLE, "origem", F.explode(later).alias("destino")).select(
        *VEHICLE, F.col("origem.chegada.inicio").alias("partida"), F.col("destino.chegada.inicio").alias("chegada"),
        *[F.col(f"{end}.celula_{axis}").alias(f"{end}_{axis}") for end in ("origem", "destino") for axis in ("lat", "lon")],
        F.col("origem.chegada.ponto").alias("ponto"),
        (F.unix_seconds("destino.chegada.inicio") - F.unix_seconds("origem.chegada.inicio")).alias("segundos"))


def travel_times(clean: DataFrame) -> DataFrame:
    """Median and 90th percentile of the minutes between map cells, per line, direction and period of the day.

    Journeys that take equally long are counted together first, and the exact
    percentiles come from these counts.
    """
    group = ["linha_brt", "sentido_trajeto", *PLACES, "periodo_dia"]
    period = labels.day_period(F.hour("partida").cast("long"))
    counted = journeys(clean).withColumn("periodo_dia", period).groupBy(*group, "segundos").agg(F.count(F.lit(1)).alias("n"))
    ranked = counted.withColumns({"ate": F.sum("n").over(Window.partitionBy(*group).orderBy("segundos")),
                                  "viagens": F.sum("n").over(Window.partitionBy(*group))})

    def shortest(reached: Column) -> Column:
        return F.min(F.when(reached, F.col("segundos")))

    middle = shortest(2 * F.col("ate") >= F.col("viagens")) + shortest(2 * F.col("ate") > F.col("viagens"))
    return ranked.groupBy(*group).agg(F.max("viagens").alias("viagens"), (middle / 120).alias("minutos_mediana"),
                                      (shortest(10 * F.col("ate") >= 9 * F.col("viagens")) / 60).alias("minutos_p90"))


def _band(km: Column) -> Column:
    """Numbers distances in bands that widen with the distance: 90 m at first, 1 km at a distance of 10 km."""
    return F.floor(8 * F.log2(1 + km))


def arrival_forecast(clean: DataFrame, days: int = 7, usual_kmh: float = 20.0) -> DataFrame:
    """Forecasts for the journeys of the last `days` dates, beside the minutes they took.

    A forecast is the median time of earlier journeys over a like distance,
    from the bus's position at departure to the nearest edge of the
    destination.  Only journeys that ended before the first of these dates
    are learnt from; distances that none of them covers are driven at
    `usual_kmh`.
    """
    def nearest(axis: str, position: str) -> Column:
        edge = F.col(f"destino_{axis}").cast("double")
        return F.greatest(edge, F.least(edge + 0.01, F.col(f"ponto.{position}")))

    km = distance_km(F.col("ponto.latitude"), F.col("ponto.longitude"), nearest("lat", "latitude"), nearest("lon", "longitude"))
    known = journeys(clean).withColumn("km", km).withColumn("faixa", _band(F.col("km"))).drop("ponto").checkpoint()
    last = known.agg(F.max(F.to_date("partida"))).first()[0] or datetime.date.max
    first = F.lit(last - datetime.timedelta(days=days - 1))
    usual = (known.where(F.to_date("chegada") < first).groupBy("faixa", "segundos").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("faixa").agg((F.percentile("segundos", 0.5, F.col("n")) / 60).alias("habitual")))
    return known.where(F.to_date("partida") >= first).join(usual, "faixa", "left").select(
        "linha_brt", "sentido_trajeto", "codigo_veiculo", "partida", *PLACES, (F.col("segundos") / 60).alias("minutos_reais"),
        F.coalesce("habitual", F.col("km") * 60 / usual_kmh).alias("minutos_previstos"))


def stop_places(clean: DataFrame, min_stays: int = 2, min_seconds: int = 60, gap_seconds: int = 600) -> DataFrame:
    """Places in the city where buses keep standing, with the usual standing time, busiest first.

    A stay is a vehicle's time at speed 0 in a map square of 0.001 degrees
    (about 100 m), without a gap over `gap_seconds`; those under `min_seconds`
    are traffic and left out.  A square with no fewer stays than each of its
    eight neighbours is a place (of equal neighbours only one is); stays in
    neighbouring squares count for the busiest place they touch.  Places with
    fewer than `min_stays` stays are left out.  `tipo` is GARAGEM (depot) where half of the stays last two hours
    or more, TERMINAL from ten minutes, and ESTACAO (station) below.
    """
    square = ["y", "x"]
    standing = (clean.where((F.col(SPEED) == 0) & ~outside_city(F.col("latitude"), F.col("longitude")))
                .withColumns({"y": F.floor(F.col("latitude") * 1000), "x": F.floor(F.col("longitude") * 1000)}))
    spot = ["codigo_veiculo", *square]
    stays = standing.groupBy(*spot, "data_gps", F.col("data_hora_gps").alias("inicio")).agg(
        F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon")).withColumn("fim", F.col("inicio"))
    for keys in ([*spot, "data_gps"], spot):
        stays = numbered(stays, keys, "inicio", "fim", gap_seconds).groupBy(*keys, "trecho").agg(
            F.min("inicio").alias("inicio"), F.max("fim").alias("fim"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon")).drop("trecho")
    stays = stays.where(F.unix_seconds("fim") - F.unix_seconds("inicio") >= min_seconds).checkpoint()
    squares = stays.groupBy(*square).agg(F.count(F.lit(1)).alias("n"))
    around = F.array(*[F.struct((F.col("y") + dy).alias("y"), (F.col("x") + dx).alias("x")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    busiest = squares.select(F.struct("n", *square).alias("vizinho"), F.inline(around)).groupBy(*square).agg(F.max("vizinho").alias("local"))
    peaks = busiest.where((F.col("local.y") == F.col("y")) & (F.col("local.x") == F.col("x")))
    reach = peaks.select("local", F.inline(around)).groupBy(*square).agg(F.max("local").alias("local"))
    minutes = (F.unix_seconds("fim") - F.unix_seconds("inicio")) / 60
    places = stays.withColumn("minutos", minutes).join(reach, square).groupBy("local").agg(
        F.avg("lat").alias("latitude"), F.avg("lon").alias("longitude"), F.count(F.lit(1)).alias("paradas"),
        F.count_distinct("codigo_veiculo").alias("veiculos"), F.median("minutos").alias("minutos_mediana")).where(F.col("paradas") >= min_stays)
    kind = F.when(F.col("minutos_mediana") >= 120, "GARAGEM").when(F.col("minutos_mediana") >= 10, "TERMINAL").otherwise("ESTACAO")
    return places.select("latitude", "longitude", kind.alias("tipo"), "paradas", "veiculos", "minutos_mediana").orderBy(
        F.desc("paradas"), "latitude", "longitude")
