"""The eight marts over clean pings.

Two families share table names but not columns or thresholds:

* the **full** marts (trips, lines, vehicles, hourly metrics) carry surrogate
  keys, rounded statistics, classes and a build stamp;
* the **compact** marts are smaller tables with plain MD5 keys and unrounded
  means, and feed the line report.

Every mart is one ``groupBy``: Spark runs a partial aggregate before the
shuffle, so even a vehicle or line holding a third of all pings only sends one
partial row per map task.  Exact distinct counts go through Catalyst's
distinct-aggregate rewrite (an ``Expand`` and a second aggregate keyed on
(group, value)), which never gathers a group's values in one task.  Arrays are
built only from small domains (the lines of a vehicle, the routes of a line).

Line and vehicle dimensions have no date.  They are rolled up from
``vehicle_days``, one row per day, vehicle, plate, line and route, which can
be stored day by day and merged: raw pings are read once for all four, and a
refresh reads only the new days and these small rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.functions import keys, labels
from frota.functions.measures import (
    day_span, elapsed_minutes, guarded_rate, round_half_away, safe_percent,
)

SPEED = "velocidade_kmh"


def build_stamp(as_of: _dt.datetime | str | None = None) -> Column:
    """The build time stamped on full marts; one value for a whole build."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def rounded_mean_2(col: str) -> Column:
    """Mean of a 2-place measure rounded to 2 places, halves away from zero.

    The sum runs over whole cents, so the mean is exact before the single
    rounding step and ties (a mean of exactly x.xx5) round the same way in
    every partitioning.
    """
    cents = F.round(F.col(col) * F.lit(100.0)).cast("long")
    return F.round(F.sum(cents) / F.count(cents)) / F.lit(100.0)


def rounded_percent_2(part: Column, whole: Column) -> Column:
    """part / whole * 100 rounded to 2 places from the exact ratio; NULL when whole is 0."""
    return F.round(F.try_divide(part * F.lit(10000.0), whole)) / F.lit(100.0)


def _count_label(col: str, label: str) -> Column:
    return F.count_if(F.col(col) == label)


# --------------------------------------------------------------------------- compact


def trips_compact(clean: DataFrame) -> DataFrame:
    """Pings, mean speed and time span per vehicle, line, date and clock hour."""
    grouped = clean.groupBy("codigo_veiculo", "linha_brt", "data_gps", "hora_gps").agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.avg(SPEED).alias("velocidade_media"),
        F.min("data_hora_gps").alias("inicio_viagem"),
        F.max("data_hora_gps").alias("fim_viagem"),
    )
    return grouped.select(
        keys.plain_key("codigo_veiculo", "linha_brt", F.date_format("data_gps", "yyyy-MM-dd"),
                       F.col("hora_gps").cast("string")).alias("id_viagem"),
        "codigo_veiculo", "linha_brt",
        F.col("data_gps").alias("data_viagem"),
        F.col("hora_gps").alias("hora_viagem"),
        "total_registros", "velocidade_media", "inicio_viagem", "fim_viagem",
        elapsed_minutes(F.col("inicio_viagem"), F.col("fim_viagem")).alias("duracao_minutos"),
    )


DAY_KEYS = ["data_gps", "codigo_veiculo", "placa_veiculo", "linha_brt", "descricao_trajeto"]


def vehicle_days(clean: DataFrame) -> DataFrame:
    """Figures per day, vehicle, plate, line and route that merge into those of any line or vehicle.

    Speeds are summed in whole cents (hundredths of km/h), so sums and sums of
    squares are exact in any order.
    """
    cents = F.round(F.col(SPEED) * F.lit(100.0)).cast("long")
    capacity = F.col("capacidade_total")
    return clean.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("registros"),
        F.sum(cents).alias("centesimos"), F.sum(cents * cents).alias("centesimos_quadrados"),
        F.min(SPEED).alias("velocidade_minima"), F.max(SPEED).alias("velocidade_maxima"),
        F.min("hodometro_km").alias("hodometro_min"), F.max("hodometro_km").alias("hodometro_max"),
        F.sum(capacity).alias("lugares"), F.count(capacity).alias("registros_lugares"),
        F.min(capacity).alias("capacidade_minima"), F.max(capacity).alias("capacidade_maxima"),
        _count_label("status_ignicao", labels.IGNITION_LABELS["L"]).alias("registros_ligado"),
        _count_label("status_ignicao", labels.IGNITION_LABELS["D"]).alias("registros_desligado"),
        F.min("data_hora_gps").alias("primeiro_evento"), F.max("data_hora_gps").alias("ultimo_evento"),
    )


def _different(col: str) -> Column:
    """Number of different values, from the few rows that a pre-aggregate leaves of a group."""
    return F.size(F.collect_set(col)).cast("long")


def _mean_speed() -> Column:
    return F.sum("centesimos") / F.sum("registros") / F.lit(100.0)


def _mean_speed_2() -> Column:
    return F.round(F.sum("centesimos") / F.sum("registros")) / F.lit(100.0)


def _speed_deviation() -> Column:
    """Sample standard deviation from exact sums; NULL for a single ping."""
    n, total, squares = (F.sum(c).cast("decimal(19,0)") for c in ("registros", "centesimos", "centesimos_quadrados"))
    spread = (n * squares - total * total).cast("double")
    count = F.sum("registros").cast("double")
    return F.when(count > 1, F.sqrt(spread / (count * (count - 1))) / F.lit(100.0))


def _mean_capacity() -> Column:
    return F.round(F.try_divide(F.sum("lugares"), F.sum("registros_lugares"))).cast("double")


def named_lines(rows: DataFrame) -> DataFrame:
    """Rows with a non-NULL, non-empty line."""
    line = F.col("linha_brt")
    return rows.filter(line.isNotNull() & (line != ""))


def lines_compact_of(days: DataFrame) -> DataFrame:
    grouped = named_lines(days).groupBy("linha_brt").agg(
        _different("codigo_veiculo").alias("total_veiculos"),
        F.sum("registros").alias("total_viagens"),
        _mean_speed().alias("velocidade_media"),
        F.min("primeiro_evento").alias("primeira_viagem"),
        F.max("ultimo_evento").alias("ultima_viagem"),
    )
    return grouped.select(
        keys.plain_key("linha_brt").alias("id_linha"),
        F.col("linha_brt").alias("codigo_linha"),
        "total_veiculos", "total_viagens", "velocidade_media", "primeira_viagem", "ultima_viagem",
    )


def lines_compact(clean: DataFrame) -> DataFrame:
    """Distinct vehicles, pings, mean speed and first and last ping per non-empty line."""
    return lines_compact_of(vehicle_days(clean))


def vehicles_compact_of(days: DataFrame, high_days: int = 5, medium_days: int = 2) -> DataFrame:
    grouped = days.filter(F.col("codigo_veiculo").isNotNull()).groupBy("codigo_veiculo").agg(
        F.max("placa_veiculo").alias("placa_veiculo"),
        _different("data_gps").alias("dias_ativos"),
        F.sum("registros").alias("total_registros"),
        _mean_speed().alias("velocidade_media"),
    )
    return grouped.select(
        keys.plain_key("codigo_veiculo").alias("id_veiculo"),
        "codigo_veiculo", "placa_veiculo", "dias_ativos", "total_registros", "velocidade_media",
        labels.activity_class(F.col("dias_ativos"), high_days, medium_days).alias("classificacao_atividade"),
    )


def vehicles_compact(clean: DataFrame, high_days: int = 5, medium_days: int = 2) -> DataFrame:
    """Greatest plate, active days, pings, mean speed and activity class per vehicle."""
    return vehicles_compact_of(vehicle_days(clean), high_days, medium_days)


def hourly_compact(clean: DataFrame) -> DataFrame:
    """Active vehicles and lines, pings, speed statistics and stopped pings per date and hour."""
    return clean.groupBy("data_gps", "hora_gps").agg(
        F.count_distinct("codigo_veiculo").alias("veiculos_ativos"),
        F.count_distinct("linha_brt").alias("linhas_ativas"),
        F.count(F.lit(1)).alias("total_registros"),
        F.avg(SPEED).alias("velocidade_media"),
        F.min(SPEED).alias("velocidade_minima"),
        F.max(SPEED).alias("velocidade_maxima"),
        F.stddev_samp(SPEED).alias("velocidade_desvio_padrao"),
        F.count_if(F.col(SPEED) == 0).alias("veiculos_parados"),
    )


def hourly_compact_columns() -> list[str]:
    return ["data_gps", "hora_gps", "veiculos_ativos", "linhas_ativas", "total_registros", "velocidade_media",
            "velocidade_minima", "velocidade_maxima", "velocidade_desvio_padrao", "veiculos_parados"]


# --------------------------------------------------------------------------- full

TRIP_KEYS = ["codigo_veiculo", "placa_veiculo", "linha_brt", "sentido_trajeto",
             "descricao_trajeto", "data_gps", "hora_gps", "dia_semana"]


def trips_full(clean: DataFrame, as_of=None, min_pings: int = 2, min_minutes: int = 1) -> DataFrame:
    """One row per vehicle, plate, line, direction, route and clock hour.

    Groups need ``min_pings`` pings and ``min_minutes`` whole minutes.  A trip
    never leaves its clock hour, so the longest class is unreachable.
    """
    grouped = clean.groupBy(*TRIP_KEYS).agg(
        F.count(F.lit(1)).alias("total_registros_gps"),
        F.min("data_hora_gps").alias("primeiro_registro"),
        F.max("data_hora_gps").alias("ultimo_registro"),
        F.min("latitude").alias("latitude_min"),
        F.max("latitude").alias("latitude_max"),
        F.avg("latitude").alias("latitude_media"),
        F.min("longitude").alias("longitude_min"),
        F.max("longitude").alias("longitude_max"),
        F.avg("longitude").alias("longitude_media"),
        F.avg(SPEED).alias("velocidade_media"),
        F.min(SPEED).alias("velocidade_minima"),
        F.max(SPEED).alias("velocidade_maxima"),
        F.stddev_samp(SPEED).alias("velocidade_desvio_padrao"),
        F.min("hodometro_km").alias("hodometro_inicial"),
        F.max("hodometro_km").alias("hodometro_final"),
        F.avg("capacidade_total").alias("capacidade_media"),
        _count_label("status_ignicao", labels.IGNITION_LABELS["L"]).alias("registros_ignicao_ligada"),
        _count_label("status_ignicao", labels.IGNITION_LABELS["D"]).alias("registros_ignicao_desligada"),
        F.min("data_hora_captura").alias("primeira_captura"),
        F.max("data_hora_captura").alias("ultima_captura"),
    )
    minutes = elapsed_minutes(F.col("primeiro_registro"), F.col("ultimo_registro"))
    distance = F.col("hodometro_final") - F.col("hodometro_inicial")
    kept = (grouped.withColumn("duracao_minutos", minutes)
            .filter((F.col("total_registros_gps") >= min_pings) & (F.col("duracao_minutos") >= min_minutes)))
    return kept.select(
        keys.surrogate_key(("codigo_veiculo", "string"), ("linha_brt", "string"), ("data_gps", "date"),
                           ("hora_gps", "long"), ("sentido_trajeto", "string")).alias("id_viagem"),
        "codigo_veiculo", "placa_veiculo", "linha_brt", "sentido_trajeto", "descricao_trajeto",
        F.col("data_gps").alias("data_viagem"),
        F.col("hora_gps").alias("hora_viagem"),
        "dia_semana",
        labels.day_type(F.col("dia_semana")).alias("tipo_dia"),
        "total_registros_gps", "primeiro_registro", "ultimo_registro", "duracao_minutos",
        "latitude_min", "latitude_max", "latitude_media",
        "longitude_min", "longitude_max", "longitude_media",
        "velocidade_media", "velocidade_minima", "velocidade_maxima", "velocidade_desvio_padrao",
        "hodometro_inicial", "hodometro_final",
        distance.alias("distancia_percorrida_km"),
        "capacidade_media", "registros_ignicao_ligada", "registros_ignicao_desligada",
        safe_percent(F.col("registros_ignicao_ligada"),
                     F.col("total_registros_gps")).alias("percentual_tempo_ligado"),
        "primeira_captura", "ultima_captura",
        guarded_rate(distance, F.col("duracao_minutos"), 60.0).alias("velocidade_media_calculada"),
        labels.duration_class(F.col("duracao_minutos")).alias("classificacao_duracao"),
        build_stamp(as_of).alias("dbt_updated_at"),
    )


def lines_full(clean: DataFrame, as_of=None, route_limit: int = 10) -> DataFrame:
    """Fleet, plates, routes, pings, speed, capacity, operating span and demand class per line.

    NULL lines are dropped; the empty line is kept.  ``trajetos_operados``
    holds the first ``route_limit`` distinct routes in code-point order.
    """
    return lines_full_of(vehicle_days(clean), as_of, route_limit)


def lines_full_of(days: DataFrame, as_of=None, route_limit: int = 10) -> DataFrame:
    grouped = days.filter(F.col("linha_brt").isNotNull()).groupBy("linha_brt").agg(
        _different("codigo_veiculo").alias("total_veiculos"),
        _different("placa_veiculo").alias("total_placas_unicas"),
        _different("descricao_trajeto").alias("total_trajetos_distintos"),
        F.sum("registros").alias("total_registros"),
        _mean_speed_2().alias("velocidade_media_kmh"),
        round_half_away(F.max("velocidade_maxima"), 2).alias("velocidade_maxima_kmh"),
        _mean_capacity().alias("capacidade_media"),
        F.min("capacidade_minima").alias("capacidade_minima"),
        F.max("capacidade_maxima").alias("capacidade_maxima"),
        F.min("data_gps").alias("primeira_data_registro"),
        F.max("data_gps").alias("ultima_data_registro"),
        F.slice(F.sort_array(F.collect_set("descricao_trajeto")), 1, route_limit).alias("trajetos_operados"),
    )
    return grouped.select(
        keys.surrogate_key(("linha_brt", "string")).alias("id_linha"),
        F.col("linha_brt").alias("codigo_linha"),
        "total_veiculos", "total_placas_unicas", "total_trajetos_distintos", "total_registros",
        "velocidade_media_kmh", "velocidade_maxima_kmh",
        "capacidade_media", "capacidade_minima", "capacidade_maxima",
        "primeira_data_registro", "ultima_data_registro",
        day_span(F.col("primeira_data_registro"), F.col("ultima_data_registro")).alias("dias_operacao"),
        labels.demand_class(F.col("total_veiculos")).alias("classificacao_demanda"),
        "trajetos_operados",
        build_stamp(as_of).alias("dbt_updated_at"),
    ).orderBy(F.desc("total_veiculos"), "codigo_linha")


def vehicles_full(clean: DataFrame, as_of=None, high_days: int = 20, medium_days: int = 10) -> DataFrame:
    """Lines, activity, speed, distance, capacity, ignition share and classes per vehicle and plate."""
    return vehicles_full_of(vehicle_days(clean), as_of, high_days, medium_days)


def vehicles_full_of(days: DataFrame, as_of=None, high_days: int = 20, medium_days: int = 10) -> DataFrame:
    grouped = days.filter(F.col("codigo_veiculo").isNotNull()).groupBy("codigo_veiculo", "placa_veiculo").agg(
        _different("linha_brt").alias("total_linhas_operadas"),
        F.sort_array(F.collect_set("linha_brt")).alias("linhas_operadas"),
        F.sum("registros").alias("total_registros"),
        _different("data_gps").alias("dias_ativos"),
        _mean_speed_2().alias("velocidade_media_kmh"),
        round_half_away(F.min("velocidade_minima"), 2).alias("velocidade_minima_kmh"),
        round_half_away(F.max("velocidade_maxima"), 2).alias("velocidade_maxima_kmh"),
        round_half_away(_speed_deviation(), 2).alias("velocidade_desvio_padrao_kmh"),
        (F.max("hodometro_max") - F.min("hodometro_min")).alias("distancia_bruta"),
        F.max("capacidade_maxima").alias("capacidade_maxima"),
        _mean_capacity().alias("capacidade_media"),
        F.min("data_gps").alias("primeira_data_registro"),
        F.max("data_gps").alias("ultima_data_registro"),
        F.sum("registros_ligado").alias("registros_ligado"),
        F.sum("registros_desligado").alias("registros_desligado"),
    )
    distance = F.col("distancia_bruta")
    return grouped.orderBy(F.desc_nulls_last("distancia_bruta"), "codigo_veiculo", "placa_veiculo").select(
        keys.surrogate_key(("codigo_veiculo", "string")).alias("id_veiculo"),
        "codigo_veiculo", "placa_veiculo", "total_linhas_operadas", "linhas_operadas",
        "total_registros", "dias_ativos",
        "velocidade_media_kmh", "velocidade_minima_kmh", "velocidade_maxima_kmh",
        "velocidade_desvio_padrao_kmh",
        round_half_away(distance, 2).alias("distancia_total_km"),
        round_half_away(guarded_rate(distance, F.col("dias_ativos")), 2).alias("distancia_media_diaria_km"),
        "capacidade_maxima", "capacidade_media",
        "primeira_data_registro", "ultima_data_registro",
        day_span(F.col("primeira_data_registro"), F.col("ultima_data_registro")).alias("dias_operacao_span"),
        "registros_ligado", "registros_desligado",
        rounded_percent_2(F.col("registros_ligado"), F.col("total_registros")).alias("percentual_tempo_ligado"),
        labels.activity_class(F.col("dias_ativos"), high_days, medium_days).alias("classificacao_atividade"),
        labels.usage_class(distance).alias("classificacao_uso"),
        build_stamp(as_of).alias("dbt_updated_at"),
    )


def speed_band_counts(speed: Column) -> dict[str, Column]:
    """Pings per speed band: stopped (0), slow (0.1-20), moderate (20.1-50), fast (> 50).

    Speeds strictly between 0 and 0.1 or 20 and 20.1 fall in no band.
    """
    return {
        "parados": F.count_if(speed == 0),
        "lento": F.count_if(speed.between(0.1, 20)),
        "moderado": F.count_if(speed.between(20.1, 50)),
        "rapido": F.count_if(speed > 50),
    }


def hourly_full(clean: DataFrame, as_of=None) -> DataFrame:
    """Pings, active fleet and lines, speed statistics, bands, ignition and capacity per date and hour.

    Band and ignition columns count pings but their shares divide by distinct
    vehicles, so a share can exceed 100.  Fleet capacity sums distinct
    capacity values.
    """
    bands = speed_band_counts(F.col(SPEED))
    grouped = clean.groupBy("data_gps", "hora_gps", "dia_semana").agg(
        F.count(F.lit(1)).alias("total_registros_gps"),
        F.count_distinct("codigo_veiculo").alias("total_veiculos_ativos"),
        F.count_distinct("linha_brt").alias("total_linhas_ativas"),
        rounded_mean_2(SPEED).alias("velocidade_media_kmh"),
        round_half_away(F.min(SPEED), 2).alias("velocidade_minima_kmh"),
        round_half_away(F.max(SPEED), 2).alias("velocidade_maxima_kmh"),
        round_half_away(F.stddev_samp(SPEED), 2).alias("velocidade_desvio_padrao"),
        *[bands[b].alias(f"veiculos_{b}") for b in ("parados", "lento", "moderado", "rapido")],
        _count_label("status_ignicao", labels.IGNITION_LABELS["L"]).alias("veiculos_ligados"),
        _count_label("status_ignicao", labels.IGNITION_LABELS["D"]).alias("veiculos_desligados"),
        F.sum_distinct("capacidade_total").alias("capacidade_total_frota"),
    )
    active = F.col("total_veiculos_ativos")
    return grouped.select(
        keys.surrogate_key(("data_gps", "date"), ("hora_gps", "long")).alias("id_metrica_hora"),
        F.col("data_gps").alias("data_analise"),
        F.col("hora_gps").alias("hora_analise"),
        "dia_semana",
        labels.day_type(F.col("dia_semana")).alias("tipo_dia"),
        labels.day_period(F.col("hora_gps")).alias("periodo_dia"),
        "total_registros_gps", "total_veiculos_ativos", "total_linhas_ativas",
        "velocidade_media_kmh", "velocidade_minima_kmh", "velocidade_maxima_kmh", "velocidade_desvio_padrao",
        "veiculos_parados", "veiculos_lento", "veiculos_moderado", "veiculos_rapido",
        *[rounded_percent_2(F.col(f"veiculos_{b}"), active).alias(f"pct_{b}")
          for b in ("parados", "lento", "moderado", "rapido")],
        "veiculos_ligados", "veiculos_desligados",
        rounded_percent_2(F.col("veiculos_ligados"), active).alias("pct_ligados"),
        F.col("capacidade_total_frota").cast("long").alias("capacidade_total_frota"),
        build_stamp(as_of).alias("dbt_updated_at"),
    )
