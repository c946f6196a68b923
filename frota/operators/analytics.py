"""Operational reports over raw and clean pings and over the full marts.

Each report is one or two aggregates.  Where a report needs the distinct
values of a group (plates of a vehicle, lines of a day), it first reduces to
one row per (group, value) and aggregates those, so no task ever holds more
than one group's distinct values.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.functions import labels
from frota.functions import times
from frota.functions.times import parse_time_lenient
from frota.operators import marts
from frota.operators.quality import outside_city

SPEED = marts.SPEED


# --------------------------------------------------------------------------- raw pings per landing file


def load_summary(landed: DataFrame) -> DataFrame:
    """Per landing file: rows, first and last capture time, elapsed seconds and rows per second."""
    cap = parse_time_lenient(F.col("timestamp_captura"))
    g = landed.groupBy("arquivo").agg(
        F.min(cap).alias("inicio"), F.max(cap).alias("fim"), F.count(F.lit(1)).alias("registros"))
    seconds = (F.unix_seconds("fim") - F.unix_seconds("inicio")).cast("long")
    return g.select(
        "arquivo", "inicio", "fim", seconds.alias("segundos"), "registros",
        F.when(seconds > 0, F.col("registros") / seconds).otherwise(F.lit(0.0)).alias("registros_por_segundo"),
    )


def capture_lag_report(landed: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Per landing file: rows, rows with both times, late rows (lag over
    ``late_seconds``), early rows (captured before the event), worst lag and
    earliest event."""
    ev = parse_time_lenient(F.col("dataHora"))
    cap = parse_time_lenient(F.col("timestamp_captura"))
    both = ev.isNotNull() & cap.isNotNull()
    lag = F.unix_seconds(cap) - F.unix_seconds(ev)
    return landed.groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("registros"),
        F.count_if(both).alias("com_tempos"),
        F.count_if(both & (lag > late_seconds)).alias("atrasados"),
        F.count_if(both & (lag < 0)).alias("adiantados"),
        F.max(F.when(both, lag)).cast("long").alias("max_atraso_s"),
        F.min(F.when(both, ev)).alias("evento_mais_antigo"),
    )


def latest_file(landed: DataFrame) -> Column:
    """Aggregate naming the most recently modified file (ties: greatest name)."""
    return F.max(F.struct("modificado_em", "arquivo"))["arquivo"]


def latest_snapshot(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the most recently modified landing file, and a one-row report of
    files kept and dropped.  The file name is resolved first (one small
    aggregate), so the row filter is a literal that reaches the scan."""
    stats = landed.agg(latest_file(landed).alias("arquivo"),
                       F.count_distinct("arquivo").alias("arquivos")).first()
    kept = landed.filter(F.col("arquivo") == F.lit(stats["arquivo"]))
    report = landed.sparkSession.createDataFrame(
        [(stats["arquivo"], 1 if stats["arquivo"] is not None else 0,
          max(stats["arquivos"] - 1, 0))],
        "arquivo string, mantidos bigint, descartados bigint")
    return kept, report


# --------------------------------------------------------------------------- vehicle state


def _valid_state_rows(landed: DataFrame) -> DataFrame:
    ev = parse_time_lenient(F.col("dataHora"))
    return (landed.filter(F.col("codigo").isNotNull())
            .withColumn("evento", ev).filter(F.col("evento").isNotNull())
            .withColumn("captura", parse_time_lenient(F.col("timestamp_captura"))))


STATE_COLUMNS = ["placa", "linha", "latitude", "longitude", "velocidade"]


def latest_state(rows: DataFrame) -> DataFrame:
    """Latest ping per raw vehicle code by event time, then capture time.

    ``max`` over a struct ordered (event, capture, ...) is an ordinary
    aggregate with a partial step, so a vehicle with a third of all rows costs
    one partial row per map task."""
    best = F.max(F.struct("evento", "captura", *STATE_COLUMNS))
    g = rows.groupBy("codigo").agg(best.alias("s"))
    return g.select("codigo", F.col("s.evento").alias("ultimo_evento"),
                    F.col("s.captura").alias("ultima_captura"), *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS])


def vehicle_latest_state(landed: DataFrame) -> DataFrame:
    """Current snapshot of every raw vehicle code (stored text, padding and case kept)."""
    return latest_state(_valid_state_rows(landed))


def vehicle_state_history(landed: DataFrame) -> DataFrame:
    """Versions of each vehicle's snapshot when a snapshot runs after every landing file.

    A run sees its file and all earlier ones (by modification time, then
    name).  A vehicle gets a version when its greatest event time so far grows.
    Per vehicle the work is a window over its per-file maxima, one row per
    file it appears in."""
    per_file = (_valid_state_rows(landed)
                .groupBy("codigo", "arquivo", "modificado_em").agg(F.max("evento").alias("max_evento")))
    order = F.struct("modificado_em", "arquivo")
    before = Window.partitionBy("codigo").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_file.withColumn("anterior", F.max("max_evento").over(before))
    versions = flagged.filter(F.col("anterior").isNull() | (F.col("max_evento") > F.col("anterior")))
    nxt = Window.partitionBy("codigo").orderBy("max_evento")
    return versions.select(
        "codigo", F.col("max_evento").alias("valido_de"),
        F.lead("max_evento").over(nxt).alias("valido_ate"), "arquivo")


# --------------------------------------------------------------------------- clean pings


def repeated_captures(clean: DataFrame) -> DataFrame:
    """Ping events served more than once: same vehicle, event time, position and
    speed captured at several capture times."""
    keys = ["codigo_veiculo", "data_hora_gps", "latitude", "longitude", SPEED]
    g = clean.groupBy(*keys).agg(
        F.count_distinct("data_hora_captura").alias("capturas"),
        F.count(F.lit(1)).alias("registros"),
        F.min("data_hora_captura").alias("primeira_captura"),
        F.max("data_hora_captura").alias("ultima_captura"),
    )
    return g.filter(F.col("capturas") > 1)


def _conflicts(pairs: DataFrame, key: str, other: str, kind: str) -> DataFrame:
    g = pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(other)).alias("valores"),
        F.sum("registros").alias("registros"))
    return g.filter(F.col("n") >= 2).select(
        F.lit(kind).alias("tipo"), F.col(key).alias("chave"), "valores", F.col("registros").cast("long"))


def plate_conflicts(clean: DataFrame) -> DataFrame:
    """Vehicles seen with several plates and plates seen on several vehicles."""
    pairs = clean.groupBy("codigo_veiculo", "placa_veiculo").agg(F.count(F.lit(1)).alias("registros"))
    return (_conflicts(pairs, "codigo_veiculo", "placa_veiculo", "veiculo")
            .unionByName(_conflicts(pairs, "placa_veiculo", "codigo_veiculo", "placa")))


TRAILING_COLUMNS = ["id_registro", "codigo_veiculo", "linha_brt", "data_hora_gps", "latitude", "longitude",
                    SPEED, "status_ignicao"]


def trailing_window(clean: DataFrame, minutes: int = 10) -> DataFrame:
    """Clean pings in the ``minutes`` before the latest event time (start excluded,
    end included).

    The latest date is found first, so of pings stored by date only the newest
    dates are read.
    """
    day = clean.agg(F.max("data_gps")).first()[0]
    if day is None:
        return clean.select(*TRAILING_COLUMNS).limit(0)
    end = clean.filter(F.col("data_gps") == F.lit(day)).agg(F.max("data_hora_gps")).first()[0]
    start = (end - datetime.timedelta(minutes=minutes)).date()
    in_window = times.trailing_window(F.col("data_hora_gps"), F.lit(end).cast("timestamp"), minutes)
    return clean.filter(F.col("data_gps").between(F.lit(start), F.lit(day)) & in_window).select(*TRAILING_COLUMNS)


def hourly_local_time(clean: DataFrame, zone: str = "America/Sao_Paulo") -> DataFrame:
    """Hourly fleet metrics by local date and hour in ``zone``."""
    local = times.to_local(F.col("data_hora_gps"), zone)
    with_local = clean.select(
        F.to_date(local).alias("data_local"), F.hour(local).cast("long").alias("hora_local"),
        "codigo_veiculo", "linha_brt", SPEED)
    g = with_local.groupBy("data_local", "hora_local").agg(
        F.count_distinct("codigo_veiculo").alias("veiculos_ativos"),
        F.count_distinct("linha_brt").alias("linhas_ativas"),
        F.count(F.lit(1)).alias("total_registros"),
        F.avg(SPEED).alias("velocidade_media"))
    return g.select("data_local", "hora_local", labels.day_period(F.col("hora_local")).alias("periodo_dia"),
                    "veiculos_ativos", "linhas_ativas", "total_registros", "velocidade_media")


ROLLUP_KEYS = ["data_gps", "codigo_veiculo", "placa_veiculo", "linha_brt", "descricao_trajeto"]


def vehicle_daily_rollup(clean: DataFrame) -> DataFrame:
    """Additive daily summary per vehicle, plate, line and route: sums, extremes
    and counts that roll up to vehicle and line dimensions without rereading pings."""
    return clean.groupBy(*ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("registros"),
        F.sum(SPEED).alias("soma_velocidade"),
        F.min(SPEED).alias("velocidade_minima"),
        F.max(SPEED).alias("velocidade_maxima"),
        F.min("hodometro_km").alias("hodometro_min"),
        F.max("hodometro_km").alias("hodometro_max"),
        F.min("data_hora_gps").alias("primeiro_evento"),
        F.max("data_hora_gps").alias("ultimo_evento"),
        F.count_if(F.col("status_ignicao") == labels.IGNITION_LABELS["L"]).alias("registros_ligado"),
        F.count_if(F.col("status_ignicao") == labels.IGNITION_LABELS["D"]).alias("registros_desligado"),
    )


def line_hourly_metrics(clean: DataFrame) -> DataFrame:
    """Pings, distinct vehicles, mean speed and stopped pings per line, date and hour."""
    return clean.filter(F.col("linha_brt").isNotNull()).groupBy("data_gps", "hora_gps", "linha_brt").agg(
        F.count(F.lit(1)).alias("registros"),
        F.count_distinct("codigo_veiculo").alias("veiculos"),
        F.avg(SPEED).alias("velocidade_media"),
        F.count_if(F.col(SPEED) == 0).alias("parados"),
    )


def day_type_profile(clean: DataFrame) -> DataFrame:
    """Pings per day and mean speed for each (day type, UTC hour)."""
    g = clean.withColumn("tipo_dia", labels.day_type(F.col("dia_semana"))).groupBy("tipo_dia", "hora_gps").agg(
        F.count_distinct("data_gps").alias("dias"),
        F.count(F.lit(1)).alias("registros"),
        F.avg(SPEED).alias("velocidade_media"))
    return g.select("tipo_dia", "hora_gps", labels.day_period(F.col("hora_gps")).alias("periodo_dia"),
                    "dias", "registros", (F.col("registros") / F.col("dias")).alias("registros_por_dia"),
                    "velocidade_media")


def speed_band_by_line(clean: DataFrame) -> DataFrame:
    """Speed band counts per line, with the pings that fall in no band."""
    bands = marts.speed_band_counts(F.col(SPEED))
    g = clean.filter(F.col("linha_brt").isNotNull()).groupBy("linha_brt").agg(
        F.count(F.lit(1)).alias("registros"),
        bands["parados"].alias("parados"), bands["lento"].alias("lentos"),
        bands["moderado"].alias("moderados"), bands["rapido"].alias("rapidos"))
    rest = F.col("registros") - F.col("parados") - F.col("lentos") - F.col("moderados") - F.col("rapidos")
    return g.withColumn("sem_faixa", rest)


def geofence_by_line(clean: DataFrame) -> DataFrame:
    """Share of each line's pings outside the city box (NULL line is its own group)."""
    out = outside_city(F.col("latitude"), F.col("longitude"))
    g = clean.groupBy("linha_brt").agg(F.count(F.lit(1)).alias("registros"), F.count_if(out).alias("fora"))
    return g.withColumn("pct_fora", F.col("fora") / F.col("registros") * F.lit(100.0))


def daily_fleet_summary(clean: DataFrame) -> DataFrame:
    """Per day: active vehicles and lines, pings, and odometer km (sum over the
    day's vehicles of max minus min reading)."""
    per_vehicle = clean.groupBy("data_gps", "codigo_veiculo").agg(
        F.count(F.lit(1)).alias("registros"),
        (F.max("hodometro_km") - F.min("hodometro_km")).alias("km"))
    days = per_vehicle.groupBy("data_gps").agg(
        F.count(F.lit(1)).alias("veiculos"), F.sum("registros").alias("registros"), F.sum("km").alias("km"))
    lines = (clean.filter(F.col("linha_brt").isNotNull()).groupBy("data_gps")
             .agg(F.count_distinct("linha_brt").alias("linhas")))
    joined = days.join(lines, "data_gps", "left")
    return joined.select("data_gps", "veiculos", F.coalesce("linhas", F.lit(0)).cast("long").alias("linhas"),
                         F.col("registros").cast("long"), "km")


def route_changes(clean: DataFrame) -> DataFrame:
    """Vehicle-hours on a line whose route description changes within the hour
    (detours and mid-run changes): the distinct routes in code-point order,
    pings, and first and last event time.  The full trip mart splits such an
    hour into one row per route; this report puts them back side by side."""
    keys = ["codigo_veiculo", "linha_brt", "data_gps", "hora_gps"]
    g = clean.filter(F.col("descricao_trajeto").isNotNull()).groupBy(*keys).agg(
        F.count_distinct("descricao_trajeto").alias("n_trajetos"),
        F.sort_array(F.collect_set("descricao_trajeto")).alias("trajetos"),
        F.count(F.lit(1)).alias("registros"),
        F.min("data_hora_gps").alias("primeiro_evento"),
        F.max("data_hora_gps").alias("ultimo_evento"))
    return g.filter(F.col("n_trajetos") > 1).select(*keys, "trajetos", "registros", "primeiro_evento",
                                                     "ultimo_evento")


# --------------------------------------------------------------------------- approximate aggregates


def approx_hourly_fleet(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Hourly pings (exact) with HyperLogLog++ estimates of active vehicles and lines."""
    return clean.groupBy("data_gps", "hora_gps").agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.approx_count_distinct("codigo_veiculo", rsd).alias("veiculos_aprox"),
        F.approx_count_distinct("linha_brt", rsd).alias("linhas_aprox"))


def daily_line_sketches(clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per non-empty line and day: exact pings and a mergeable HyperLogLog
    sketch of its vehicle codes.  Stored, these roll up to any span of days
    without rereading pings."""
    return marts.named_lines(clean).groupBy("linha_brt", "data_gps").agg(
        F.count(F.lit(1)).alias("registros"),
        F.hll_sketch_agg("codigo_veiculo", lg_k).alias("esboco"))


def approx_line_fleet(clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per non-empty line over all history: exact pings and an estimate of
    distinct vehicles, from the union of the line's daily sketches (relative
    standard error about 0.8% at ``lg_k`` 14; small sets are counted exactly)."""
    daily = daily_line_sketches(clean, lg_k)
    g = daily.groupBy("linha_brt").agg(
        F.sum("registros").alias("total_viagens"),
        F.hll_sketch_estimate(F.hll_union_agg("esboco", True)).alias("veiculos_aprox"))
    return g.select(F.col("linha_brt").alias("codigo_linha"), F.col("total_viagens").cast("long"),
                    F.col("veiculos_aprox").cast("long"))


def line_speed_percentiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per non-empty line: approximate median and 90th percentile of speed; the
    quantile sketch merges partial results, and its rank error is at most
    n / ``accuracy``."""
    g = marts.named_lines(clean).groupBy("linha_brt").agg(
        F.count(F.lit(1)).alias("registros"),
        F.percentile_approx(SPEED, [0.5, 0.9], accuracy).alias("q"))
    return g.select("linha_brt", "registros", F.col("q")[0].alias("mediana"), F.col("q")[1].alias("p90"))


# --------------------------------------------------------------------------- over the full marts


def trip_duration_mix(trips: DataFrame) -> DataFrame:
    """Full trips per line and duration class: trips, mean minutes and pings."""
    return trips.groupBy("linha_brt", "classificacao_duracao").agg(
        F.count(F.lit(1)).alias("viagens"),
        F.avg("duracao_minutos").alias("duracao_media"),
        F.sum("total_registros_gps").cast("long").alias("registros"))


def fleet_class_summary(vehicles: DataFrame) -> DataFrame:
    """Full vehicle rows per activity and usage class."""
    return vehicles.groupBy("classificacao_atividade", "classificacao_uso").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("codigo_veiculo").alias("veiculos"),
        F.sum("distancia_total_km").alias("distancia_total"),
        F.sum("total_registros").cast("long").alias("registros"))
